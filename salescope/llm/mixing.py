"""Mixing sources to target weights by systematic sampling.

Every source gets its share of the corpus by weight, up to a number of repeats
of its own text. Within a source each document is expected to appear equally
often; the prefix sum of these expectations plus one offset crosses an integer
each time a document is emitted. Documents are passed in falling order of size,
so that long ones are spread evenly, and each source uses the offset of a few
that brings its words nearest to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.common import numbered

WORD = r"[^\x20\x09-\x0D]++"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Targets for rows of (source, source_size): shares by weight, none above ``max_repeats`` times its size.

    Weights repeat over the sources in code-point order, null last. What a full
    source can't take goes to the others by weight, which ends at one common
    level: full sources are those whose limit for each unit of weight lies
    below it. The windows run over one row for each source.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
    weighed = weighed.withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    full_before, all_rows = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_limit").over(full_before), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levelled = weighed.withColumn("_level", level)
    open_level = F.max(F.when(F.col("_limit") / F.col("_weight") > F.col("_level"), F.col("_level"))).over(all_rows)
    share = F.least("_limit", F.coalesce(open_level, F.lit(float("inf"))) * F.col("_weight"))
    return levelled.select("source", "source_size", share.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, offsets: int = 32,
    text: str = "text", source: str = "source", key: str = "doc_id", carry_rows: bool = False,
) -> DataFrame:
    """How often each document enters the mix, with its source's size and target in words.

    Columns: the key, ``source``, ``size``, ``source_size``, ``target``, ``copies``
    and ``taken`` (words with repeats), and with ``carry_rows`` the whole input row
    as struct ``row``. Null texts have size 0; a source without words has target 0
    and gives nothing. The same rows give the same mix in every run; fully equal
    rows can stand for each other. Extra columns don't matter.
    """
    columns = [
        F.col(key).alias("_key"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ]
    if carry_rows:
        columns.append(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = docs.select(*columns)
    order = [F.col("source").asc_nulls_last(), F.col("size").desc(), F.xxhash64("_key"), F.col("_key"), F.rand(5)]
    placed = numbered(rows, order, "mix", "_at")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_at").alias("_first"))
    targets = source_targets(sources.select("source", "source_size"), weights, max_repeats)
    targets = targets.join(
        sources.select(F.col("source").alias("_source"), "_first"), F.col("source").eqNullSafe(F.col("_source"))
    ).select(F.col("source").alias("_source"), "source_size", "target", "_first")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    index = F.col("_at") - F.col("_first")

    def copies(offset: Column) -> Column:
        crossed = F.floor(expected * (index + 1) + offset) - F.floor(expected * index + offset)
        return F.least(crossed, F.lit(max_repeats)).cast("long")

    with_targets = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    tried = [(k + 0.5) / offsets for k in range(offsets)]
    misses = with_targets.groupBy("_source", "target").agg(*[
        F.sum(copies(F.lit(o)) * F.col("size")).alias(f"_{k}") for k, o in enumerate(tried)
    ])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"_{k}") - F.col("target")).alias("miss"), F.lit(o).alias("offset")) for k, o in enumerate(tried)
    ]))
    chosen = misses.select(F.col("_source").alias("_of"), nearest["offset"].alias("_offset"))
    return (
        with_targets.join(chosen, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("copies", copies(F.col("_offset")))
        .select(
            F.col("_key").alias(key), "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"), *(["row"] if carry_rows else []),
        )
    )


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it."""
    taken = mix_sources(docs, carry_rows=True, **options).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
