"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from salescope.llm import cover_tree, pivot_search
from salescope.llm.components import components

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


@pytest.fixture(scope="module")
def vectors():
    """Clusters of near copies, exact copies, ties and unusable vectors."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    x = np.concatenate([centres[rng.integers(0, 40, 500)] + rng.normal(size=(500, 8)) * 0.12, centres[:1].repeat(60, axis=0)])
    rows = [(i, v, 0, "x") for i, v in enumerate(x.astype(np.float32).tolist())]
    nothing = [None, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    return rows, [(1000 + 20 * i, v, 1, None) for i, v in enumerate(nothing)]


def test_top_scores_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(pivot_search, "ANNULUS", 16)
    monkeypatch.setattr(pivot_search, "TASK_ANNULI", 8)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 10)
    good, bad = vectors
    table = pivot_search.quantised(spark.createDataFrame(good + bad, SCHEMA))
    found = pivot_search.top_inner_products(table, table.where("id % 20 = 0")).collect()
    x = np.floor(np.array([v for _, v, _, _ in good], np.float32).astype(float) * 64).astype(int)
    want = []
    for q in range(0, len(x), 20):
        scores = x @ x[q]
        best = [j for j in np.lexsort((np.arange(len(x)), -scores)) if j != q][:20]
        want += [(q, rank + 1, j, scores[j]) for rank, j in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(want)
    few = pivot_search.quantised(spark.createDataFrame(good[:3], SCHEMA))
    assert pivot_search.top_inner_products(few, few).count() == 6
    none = table.where("false")
    assert pivot_search.top_inner_products(none, none).count() == 0


def test_near_vectors_equal_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 100)
    monkeypatch.setattr(cover_tree, "LEAF", 8)
    good, bad = vectors
    zero = [(2000, [0.0] * 8, 0, "x")]
    found = cover_tree.near_vectors(spark.createDataFrame(good + bad + zero, SCHEMA)).collect()
    x = np.array([v for _, v, _, _ in good], np.float32).astype(float)
    lengths = np.linalg.norm(x, axis=1)
    linked = (x @ x.T) / (lengths[:, None] * lengths[None, :]) >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.minimum(group, np.where(linked, group[None, :], len(x)).min(axis=1))
    want = [(i, int(n), int(g), i == g) for i, (n, g) in enumerate(zip(linked.sum(axis=1), group, strict=True))]
    want += [(r[0], 0, r[0], True) for r in bad + zero]
    assert sorted(map(tuple, found)) == sorted(want)
    assert cover_tree.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_balls_hold_their_points_and_are_measured_once(monkeypatch):
    rng = np.random.default_rng(3)
    wide = rng.normal(size=(1000, 64))  # too far apart for few balls of half the radius
    close = wide[:3].repeat(400, axis=0) + rng.normal(size=(1200, 64)) * 0.01
    norm, measured = np.linalg.norm, []
    for x, has_parts in ((wide, False), (close, True), (close[:1].repeat(600, axis=0), False)):
        unit = x / norm(x, axis=1)[:, None]
        measured.clear()
        monkeypatch.setattr(np.linalg, "norm", lambda *args, **how: measured.append(1) or norm(*args, **how))
        tree = cover_tree.cover(unit, np.arange(len(x)))
        monkeypatch.setattr(np.linalg, "norm", norm)
        balls = [tree]
        for ball in balls:
            assert norm(unit[ball.points] - ball.centre, axis=1).max() <= ball.radius
            if ball.parts:
                assert sorted(np.concatenate([part.points for part in ball.parts])) == sorted(ball.points)
            balls += ball.parts
        assert bool(tree.parts) == has_parts and len(measured) == len(balls)


def test_vectors_with_one_id_and_of_other_lengths(spark):
    rows = [(20, [1.0, 0.0], 0, "x"), (1, [0.5, 0.0], 0, "x"), (1, [1.0, 0.1], 0, "x"), (1, [1.0, 0.1], 0, "x"), (2, [0.25, 0.0], 0, "x"),
            (40, [], 0, "x"), (3, [9.0], 0, "x"), (60, [1.0, 0.0, 5.0], 0, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    whole = pivot_search.quantised(table)
    found = pivot_search.top_inner_products(whole, whole.where("id % 20 = 0")).orderBy("rank").collect()
    assert list(map(tuple, found)) == [(20, 1, 1, 4096), (20, 2, 1, 2048), (20, 3, 2, 1024)]
    near = {(r.vec_id, r.n_links, r.component_id) for r in cover_tree.near_vectors(table).collect()}
    assert near == {(20, 4, 1), (1, 4, 1), (2, 4, 1), (40, 0, 40), (3, 0, 3), (60, 0, 60)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
