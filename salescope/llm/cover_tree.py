"""Near-duplicate vectors found by traversing cover trees against each other.

A cover tree nests balls: every level covers the points of the one above with
balls of half the radius. Two balls whose centres are further apart than both
radii and the threshold distance hold no pair, which rules out all pairs below
them at once; where balls overlap, the larger one is opened, and at the leaves
all pairs are compared exactly.

The top level is a set of pivots for the whole table. Each vector belongs to its
nearest pivot's cell; cells are cut into blocks of bounded size, and a task gets
two blocks whose cells may hold a pair, builds the lower levels for both, and
traverses them. Equal vectors are one point with a count. Tasks return each
point's number of links and one link towards its group, not the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import stored
from salescope.llm.components import components
from salescope.llm.pivot_search import pick_pivots

#: Points of a cell that one task gets from one side.
BLOCK = 4096
#: Points in a leaf. A ball that would need more balls than this to cover it at half the radius stays a leaf.
LEAF = 256
MARGIN = 1e-6


@dataclass
class Ball:
    points: np.ndarray
    centre: np.ndarray
    radius: float
    parts: list[Ball] = field(default_factory=list)


def cover(x: np.ndarray, points: np.ndarray) -> Ball:
    """The cover tree of some rows of ``x``, which have length 1."""
    own, centre = x[points], x[points[0]]
    distances = np.linalg.norm(own - centre, axis=1)
    ball = Ball(points, centre, float(distances.max()))
    if len(points) <= LEAF or ball.radius < MARGIN:
        return ball
    nearest, least, centres = np.zeros(len(points), int), distances, 1
    while least.max() > ball.radius / 2:
        if centres > LEAF:
            return ball
        # Inner products are cheaper than differences, and exact enough to choose centres by.
        far = np.sqrt(np.maximum(2 - 2 * (own @ own[int(least.argmax())]), 0))
        closer = far < least
        nearest[closer], least = centres, np.minimum(least, far)
        centres += 1
    del own  # each part takes its own copy
    ball.parts = [cover(x, points[nearest == c]) for c in range(centres) if (nearest == c).any()]
    return ball


def leaf_pairs(a: Ball, b: Ball, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves of two trees (or of one with itself) that may hold points within ``reach``; each pair of leaves once."""
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        if a is b:
            if not a.parts:
                yield a.points, a.points
            todo += [(p, q) for i, p in enumerate(a.parts) for q in a.parts[i:]]
        elif np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + reach + MARGIN:
            continue
        elif a.parts and (a.radius >= b.radius or not b.parts):
            todo += [(p, b) for p in a.parts]
        elif b.parts:
            todo += [(a, q) for q in b.parts]
        else:
            yield a.points, b.points


def _groups(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches through ``linked``."""
    none = np.iinfo(np.int64).max
    while True:
        rows = np.minimum(a, np.where(linked, b[None, :], none).min(axis=1))
        columns = np.minimum(b, np.where(linked, rows[:, None], none).min(axis=0))
        if (rows == a).all() and (columns == b).all():
            return a, b
        a, b = rows, columns


def _compare(ids: np.ndarray, copies: np.ndarray, side: np.ndarray, x: np.ndarray, cosine: float) -> tuple[np.ndarray, ...]:
    lengths = np.linalg.norm(x, axis=1)
    unit = x / lengths[:, None]
    first = np.flatnonzero(~side)
    trees = [cover(unit, first), cover(unit, np.flatnonzero(side))] if side.any() and len(first) else [cover(unit, np.arange(len(x)))] * 2
    if side.any() and not len(first):
        return ids[:0], ids[:0], ids[:0]
    found: list[tuple[np.ndarray, ...]] = []
    for a, b in leaf_pairs(*trees, math.sqrt(2 - 2 * cosine)):
        for at in range(0, len(a), 1024):
            part = a[at : at + 1024]
            linked = (x[part] @ x[b].T) / (lengths[part][:, None] * lengths[b][None, :]) >= cosine
            linked &= part[:, None] != b[None, :]
            if linked.any():
                rows, columns = _groups(linked, ids[part], ids[b])
                some = linked.any(axis=1)
                found.append((ids[part][some], (linked @ copies[b])[some], rows[some]))
                if a is not b:
                    some = linked.any(axis=0)
                    found.append((ids[b][some], (copies[part] @ linked)[some], columns[some]))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (ids[:0], ids[:0], ids[:0])


def _cells(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).astype(float)
            x /= np.linalg.norm(x, axis=1)[:, None]
            distances = np.stack([np.linalg.norm(x - p, axis=1) for p in pivots], axis=1)
            cell = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(distances[np.arange(len(x)), cell])],
                names=[*batch.schema.names, "cell", "distance"],
            )

    return run


def _comparisons(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        x = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1).astype(float)
        ids, copies, side = (np.array(table.column(c)) for c in ("id", "copies", "side"))
        return pa.table(dict(zip(("id", "links", "least"), map(pa.array, _compare(ids, copies, side, x, cosine)), strict=True)))

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.95, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Each vector's links (cosine of at least ``cosine``) and the group they form.

    Columns: the key, ``n_links``, ``component_id`` (smallest key reachable by
    links, its own included) and ``kept`` (true for that smallest key). Vectors
    that are null or zero or hold null or non-finite parts link with nothing.
    So do vectors of another length than most. Repeated rows count as copies of each other; keys may
    repeat. Other
    columns are not read.
    """
    v = F.col(vector)
    usable = (
        v.isNotNull() & F.col(key).isNotNull() & F.forall(v, lambda p: p.isNotNull() & ~F.isnan(p) & (F.abs(p) < float("inf")))
        & F.exists(v, lambda p: p != 0)
    )
    rows = vectors.select(F.col(key).cast("long").alias("_key"), F.when(usable, v.cast("array<double>")).alias("vector"))
    points = stored(
        rows.where("vector is not null").groupBy("vector").agg(F.min("_key").alias("least_key"), F.count(F.lit(1)).alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()), "vectors",
    )
    pivots = pick_pivots(points)
    if len(pivots):
        points = points.where(F.size("vector") == pivots.shape[1])
        pivots /= np.linalg.norm(pivots, axis=1)[:, None]
    fields = "vector array<double>, least_key long, copies long, id long, cell int, distance double"
    placed = stored(points.mapInArrow(_cells(pivots), fields), "cells")
    # One row for each pivot comes to the driver.
    cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()}
    blocks, first = {c: -(-r["n"] // BLOCK) for c, r in cells.items()}, {}
    for c in sorted(cells):
        first[c] = sum(blocks[o] for o in first)
    reach = math.sqrt(2 - 2 * cosine) + MARGIN

    def partners(c: int) -> list[int]:
        near = [o for o in cells if np.linalg.norm(pivots[c] - pivots[o]) <= cells[c]["radius"] + cells[o]["radius"] + reach]
        return [first[o] + k for o in near for k in range(blocks[o])]

    spark = vectors.sparkSession
    table = spark.createDataFrame([(c, first[c], blocks[c], partners(c)) for c in cells], "cell int, _first int, _blocks int, _with array<int>")
    own = F.col("_first") + F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    tasks = (
        placed.join(F.broadcast(table), "cell").select("vector", "id", "copies", own.alias("_own"), F.explode("_with").alias("_other"))
        .select(
            "vector", "id", "copies", F.least("_own", "_other").alias("one"), F.greatest("_own", "_other").alias("other"),
            (F.col("_own") > F.col("_other")).alias("side"),
        )
    )
    links = stored(tasks.groupBy("one", "other").applyInArrow(_comparisons(cosine), "id long, links long, least long"), "vector-links")
    reached = components(links.select(F.col("id").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("_links"))
    by_point = placed.select("vector", "id", "least_key", "copies").join(counts, "id", "left").join(reached, "id", "left").select(
        "vector", "least_key", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    groups = by_point.groupBy("component").agg(F.min("least_key").alias("_group"))
    result = rows.join(by_point.join(groups, "component"), "vector", "left").withColumn("component_id", F.coalesce("_group", "_key"))
    return result.select(
        F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("_key").eqNullSafe(F.col("component_id")).alias("kept"),
    )
