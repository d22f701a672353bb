"""Exact search for the highest inner products through a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, and sorted by
that key, so a block of the index is an annulus around one pivot. For a query at
distance d from a pivot, the triangle inequality keeps a vector of an annulus
(r1, r2) at least max(d - r2, r1 - d, 0) away; with the largest length in the
block that bounds its inner product with the query. Each task searches the
annuli it holds from the most promising one on, and leaves out a query as soon
as the bound falls below the scores it has.

Distances are in double precision with a margin for rounding; scores are exact
integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.common import numbered, stored

#: Pivots, picked from a sample of this many vectors by farthest-first steps.
PIVOTS = 32
PIVOT_SAMPLE = 2048
#: Vectors in an annulus, annuli in a task, and queries searched together.
ANNULUS = 512
TASK_ANNULI = 16
QUERY_BLOCK = 2048


def quantised(vectors: DataFrame, scale: int = 64, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Each component x as floor(``scale`` * x), as (``id``, ``vector``); vectors with null or non-finite parts are left out."""
    x = F.col(vector)
    whole = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    parts = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return vectors.where(whole & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), parts.alias("vector"))


def pick_pivots(vectors: DataFrame) -> np.ndarray:
    """Vectors that lie far from each other, from a bounded sample; any choice gives right results.

    They have the sample's commonest length (the greater of equally common ones).
    """
    rows = vectors.where(F.size("vector") > 0).orderBy(F.xxhash64("id"), "id", "vector").limit(PIVOT_SAMPLE).collect()
    if not rows:
        return np.zeros((0, 0))
    _, width = max((n, length) for length, n in Counter(len(r["vector"]) for r in rows).items())
    sample = np.array([r["vector"] for r in rows if len(r["vector"]) == width], float)
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(PIVOTS, len(sample)):
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
        if not far.max() > 0:
            break
        chosen.append(int(far.argmax()))
    return sample[chosen]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _keyed(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("vector"))
            distances = np.stack([np.linalg.norm(x - p, axis=1) for p in pivots], axis=1)
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(nearest, pa.int32()), pa.array(distances[np.arange(len(x)), nearest])],
                names=["id", "vector", "pivot", "distance"],
            )

    return run


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row, ties to smaller ids."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        width = int((scores >= least[:, None]).sum(axis=1).max())
        if width < scores.shape[1]:  # ties at the border stay in
            part = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            scores, ids = np.take_along_axis(scores, part, 1), np.take_along_axis(ids, part, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _searched(pivots: np.ndarray, k: int):
    nothing = -(2.0**62)

    def search(queries: np.ndarray, query_ids: np.ndarray, index: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        scores = np.full((len(queries), k), nothing)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        lengths = (queries**2).sum(axis=1)
        bounds = []
        for pivot, inner, outer, longest, _, _ in index:
            d = np.linalg.norm(queries - pivots[pivot], axis=1)
            away = np.maximum(np.maximum(d - outer, inner - d) - 1e-6, 0)
            bounds.append((lengths + longest - away**2) / 2 + 1e-3)  # 2qx = |q|^2 + |x|^2 - |q - x|^2
        for at in np.argsort([-b.max() for b in bounds]):
            open_queries = np.flatnonzero(bounds[at] >= scores[:, -1])
            if not len(open_queries):
                continue
            _, _, _, _, x, x_ids = index[at]
            found = queries[open_queries] @ x.T
            found[query_ids[open_queries][:, None] == x_ids[None, :]] = nothing
            scores[open_queries], ids[open_queries] = _best(
                np.hstack([scores[open_queries], found]), np.hstack([ids[open_queries], np.tile(x_ids, (len(open_queries), 1))]), k
            )
        return scores, ids

    def run(key: tuple, table: pa.Table) -> pa.Table:
        is_query = np.array(table.column("is_query"))
        x, ids = _matrix(table.column("vector").combine_chunks()), np.array(table.column("id"))
        pivot, distance = np.array(table.column("pivot")), np.array(table.column("distance"))
        rows = np.flatnonzero(~is_query)
        rows = rows[np.lexsort((distance[rows], pivot[rows]))]
        index = []
        for p in np.unique(pivot[rows]):
            ring = rows[pivot[rows] == p]
            for part in np.array_split(ring, -(-len(ring) // ANNULUS)):
                index.append((p, distance[part[0]], distance[part[-1]], (x[part] ** 2).sum(axis=1).max(), x[part], ids[part]))
        asked = np.flatnonzero(is_query)
        scores, found = search(x[asked], ids[asked], index) if len(asked) and index else (np.zeros((0, k)), np.zeros((0, k), int))
        query, place = np.nonzero(scores > nothing)
        return pa.table({
            "query_id": pa.array(ids[asked][query] if len(asked) else [], pa.int64()),
            "vec_id": pa.array(found[query, place], pa.int64()), "score": pa.array(scores[query, place].astype(np.int64), pa.int64()),
        })

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all ``vectors`` but those with its own id.

    Both tables have ``id`` and ``vector``, an array of whole numbers below
    2**20. Gives (``query_id``, ``rank``, ``vec_id``, ``score``)
    with ties to smaller ids, all partners if there are fewer than ``k``, and no
    rows for empty tables. Repeated rows are searched once; different vectors under
    one id are all found, but of several queries under one id only the least vector asks.
    Empty vectors and those of another length than most take no part. Queries go, in blocks,
    to every part of the index; only their best scores from each part are
    shuffled.
    """
    pivots = pick_pivots(vectors)
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not len(pivots):
        return empty
    fields = "id long, vector array<long>, pivot int, distance double"
    alike = F.size("vector") == pivots.shape[1]
    keyed = vectors.where(alike).distinct().mapInArrow(_keyed(pivots), fields)
    index = numbered(keyed, [F.col("pivot"), F.col("distance"), F.col("id"), F.col("vector")], "pivot-index", "_at")
    single = queries.where(alike).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = stored(single.mapInArrow(_keyed(pivots), fields), "pivot-queries")
    in_part = ANNULUS * TASK_ANNULI
    parts, blocks = max(1, -(-index.count() // in_part)), max(1, -(-asked.count() // QUERY_BLOCK))
    placed = index.withColumns({"part": F.floor(F.col("_at") / in_part).cast("int"), "is_query": F.lit(False)}).drop("_at")
    spread = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    questions = asked.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "is_query": F.lit(True)})
    questions = questions.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = spread.unionByName(questions).groupBy("part", "block").applyInArrow(
        _searched(pivots, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
