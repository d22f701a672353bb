"""Texts that share most of their word shingles, found by chosen paths.

Each run splits the corpus on shared shingles: a text's first choice is the
shingle that comes first in the run's random order of all shingles. Texts with
the same choice share a bucket; a bucket that is still large is split again by
a second and third choice. Texts with Jaccard similarity s make the same choice
with probability s, so one run finds a pair with at least s to the power of the
depth, and runs are repeated until the target recall. Within a bucket all pairs
are compared on their whole shingle sets. Buckets that stay large after the
last split, such as thousands of edited copies, are compared block by block in
many tasks.

Texts with equal shingle sets are one node of the search, however many copies
there are. A pair that meets in several runs counts in the first one. Tasks
return, for each node, its number of links and one link towards its group, not
the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.common import stored
from salescope.llm.components import components
from salescope.llm.shingles import shingle_sets

DEPTH = 3
#: Buckets of up to this many texts are compared at once, larger ones are split while choices are left.
BUCKET = 64
#: Largest number of texts on each side of a comparison in a bucket that can't be split.
BLOCK = 512


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``, at the full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**DEPTH))


def _sets(choices: int, exact_single: bool):
    factors = np.random.default_rng(17).integers(1, 1 << 32, (2, choices), dtype=np.uint32)
    factors[0] |= 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = shingle_sets(part.column("_text").to_pylist(), exact_single)
                keys = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
                chosen = [
                    (s[None, :] * factors[0][:, None] + factors[1][:, None]).min(axis=1).view(np.int32) if len(s) else None
                    for s in sets
                ]
                rest = [i for i, name in enumerate(part.schema.names) if name != "_text"]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in rest]
                    + [pa.array(keys, pa.int64()), pa.array(chosen, pa.list_(pa.int32())), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=[part.schema.names[i] for i in rest] + ["_set", "_choices", "_shingles"],
                )

    return run


def _buckets(nodes: DataFrame, runs: int) -> DataFrame:
    """The bucket of each node in each run, for buckets of two and more: (node, run, bucket, members)."""
    split = nodes.select("node", "_choices", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).select(
        "node", "run", F.slice("_choices", F.col("run") * DEPTH + 1, F.lit(DEPTH)).alias("_path"),
        F.xxhash64("run", F.element_at("_choices", F.col("run") * DEPTH + 1)).alias("bucket"),
    )
    found = None
    for level in range(1, DEPTH + 1):
        members = split.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        split = stored(split.join(members, "bucket"), "paths")
        small = split if level == DEPTH else split.where(F.col("members") <= BUCKET)
        small = small.select("node", "run", "bucket", "members")
        found = small if found is None else found.union(small)
        if level < DEPTH:
            split = split.where(F.col("members") > BUCKET).select(
                "node", "run", "_path", F.xxhash64("bucket", F.element_at("_path", level + 1)).alias("bucket")
            )
    return found


def _linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets have at least the similarity, as a symmetric matrix."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column)[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        holds = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - first)), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    either = sizes[:, None] + sizes[None, :] - common
    linked = common >= similarity * either - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _compare(rows: dict[str, list], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of one comparison with links, the copies newly linked to each, and the smallest node of its group."""
    nodes, copies, side = (np.array(rows[k]) for k in ("node", "copies", "side"))
    linked = _linked([np.frombuffer(s, np.uint32) for s in rows["_shingles"]], similarity)
    if side.any():  # two blocks of one bucket: only pairs across
        linked &= side[:, None] != side[None, :]
    if not linked.any():
        return nodes[:0], nodes[:0], nodes[:0]
    met = np.array(rows["_met"])
    earlier = np.zeros_like(linked)
    for k in range(rows["run"][0]):
        earlier |= (met[:, k, None] == met[None, :, k]) & (met[:, k, None] != 0)
    links = (linked & ~earlier) @ copies
    group = nodes
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == group).all():
            break
        group = least
    some = linked.any(axis=1)
    return nodes[some], links[some], group[some]


def _comparisons(similarity: float):
    columns = ["node", "copies", "run", "side", "_met", "_shingles"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, {c: [] for c in columns}

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(list(map(pa.array, _compare(rows, similarity))), names=["node", "links", "least"])

        for batch in batches:
            values = {c: batch.column(c).to_pylist() for c in columns}
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("bucket", "one", "other")), strict=True))
            borders = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for a, b in zip(borders, borders[1:], strict=False):
                if keys[a : a + 1] != [now] and rows["node"]:
                    yield done()
                    rows = {c: [] for c in columns}
                now = keys[a] if a < b else now
                for c in columns:
                    rows[c] += values[c][a:b]
        if rows["node"]:
            yield done()

    return run


def jaccard_groups(
    docs: DataFrame, similarity: float = 0.8, recall: float = 0.995, text: str = "text", key: str = "doc_id",
    carry_rows: bool = False,
) -> DataFrame:
    """Each document's group and number of links to documents with at least ``similarity``.

    Columns: the key, ``class_id`` (smallest key that links reach), ``n_links``
    (other documents linked directly, copies included) and ``first`` (true for
    one document of each group); with ``carry_rows`` the input row as struct
    ``row``. Similarity is that of the sets of five-word shingles; a text of
    fewer words is one shingle. Null texts and texts without words link with
    nothing. Repeated rows count as copies; keys may repeat or be null. Extra
    columns don't matter.
    """
    runs = runs_needed(similarity, recall)
    rows = docs.select(
        F.col(key).cast("long").alias("_key"), F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"),
        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if carry_rows else []),
    )
    made = (("_set", T.LongType()), ("_choices", T.ArrayType(T.IntegerType())), ("_shingles", T.BinaryType()))
    fields = T.StructType([f for f in rows.schema if f.name != "_text"] + [T.StructField(*m) for m in made])
    # Above one half, a text with a single shingle is linked to none with more.
    sets = stored(rows.mapInArrow(_sets(runs * DEPTH, similarity > 0.5), fields), "shingles")
    nodes = stored(
        sets.where("_set is not null").groupBy("_set").agg(
            F.min(F.struct("_row", "_choices")).alias("_one"), F.min("_key").alias("_least_key"), F.count(F.lit(1)).alias("copies")
        ).select("_set", F.col("_one._row").alias("node"), "_one._choices", "_least_key", "copies"), "nodes",
    )
    buckets = stored(_buckets(nodes, runs), "buckets")
    met = F.map_from_entries(F.collect_list(F.struct("run", F.struct("bucket", "members"))))
    places = buckets.groupBy("node").agg(met.alias("_runs")).join(nodes.select("node", "copies"), "node")
    with_sets = places.join(sets.select(F.col("_row").alias("node"), "_shingles"), "node").withColumn(
        "_met", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.col("_runs")[r]["bucket"], F.lit(0)))
    )
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    compared = (
        with_sets.select("node", "copies", "_shingles", "_met", F.explode("_runs").alias("run", "_in"))
        .select("node", "copies", "_shingles", "_met", "run", "_in.bucket", "_in.members")
        .withColumns({"_own": F.when(blocks > 1, F.pmod(F.xxhash64("node"), blocks).cast("int")).otherwise(0), "_blocks": blocks})
        .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .select(
            "node", "copies", "_shingles", "_met", "run", "bucket", F.least("_own", "_with").alias("one"),
            F.greatest("_own", "_with").alias("other"), (F.col("_own") > F.col("_with")).alias("side"),
        )
    )
    links = stored(
        compared.repartition("bucket", "one", "other").sortWithinPartitions("bucket", "one", "other")
        .mapInArrow(_comparisons(similarity), "node long, links long, least long"), "links",
    )
    reached = components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("_links"))
    grouped = (
        nodes.select("_set", "node", "_least_key", "copies").join(counts, "node", "left").join(reached, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    classes = grouped.groupBy("component").agg(F.min("_least_key").alias("_class"))
    by_set = grouped.join(classes, "component").select(
        "_set", "component", "_class", (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("_links")
    )
    alone = F.col("_links").isNull()
    return sets.drop("_choices", "_shingles").join(by_set, "_set", "left").select(
        F.col("_key").alias(key), F.when(alone, F.col("_key")).otherwise(F.col("_class")).alias("class_id"),
        F.coalesce("_links", F.lit(0)).alias("n_links"), (alone | (F.col("component") == F.col("_row"))).alias("first"),
        *(["row"] if carry_rows else []),
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates."""
    return jaccard_groups(docs, carry_rows=True, **options).where("first").select("row.*")
