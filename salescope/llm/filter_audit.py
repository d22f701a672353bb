"""What each quality filter removes, alone, in every order, and together with the others.

Each document is first reduced to a mask: one bit for each filter that it fails.
Filters in any order only act on masks, so documents are counted by part and mask
once. A recursive query then extends every order of filters by each filter not yet used,
carries the bits applied so far, and says at each level what that step does to each mask.
Its size depends on the number of filters alone: 326 orders begun, for five filters, times the masks
that occur.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import stored

#: What stands between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

ORDERS_SQL = """
WITH RECURSIVE orders (mask, applied, bit, filters, step, removed, redundant, kept) AS (
    SELECT mask, 0, 0, '', 0, false, false, true FROM {masks}
    UNION ALL
    SELECT mask, applied | next.bit, next.bit, concat(filters, next.letter), step + 1,
           (mask & next.bit) != 0 AND (mask & applied) = 0,
           (mask & next.bit) != 0 AND (mask & applied) != 0,
           (mask & (applied | next.bit)) = 0
    FROM orders JOIN {letters} AS next ON (applied & next.bit) = 0
)
SELECT mask, filters, step, removed, redundant, kept, mask = bit AS unique_fail FROM orders WHERE step > 0
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: few words, repeated words, capitals, symbols of markup or code."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.char_length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def _mask(failures: Mapping[str, Column]) -> Column:
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())]
    return sum(bits[1:], bits[0])


def document_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's part (its language), the bits of the filters it fails, and whether it is labelled good or toxic.

    The fifth filter, E, removes a text that a document with a smaller ``doc_id`` has
    too; of the ids, null counts as the greatest. A null text is empty, a null
    language the part ''. Documents without a label are neither good nor toxic; of
    several labels one suffices.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    rows = stored(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        _mask(failures).alias("mask"),
    ), "filter-masks")
    # A join on text and id: however many copies a text has, no key stands for more than one of them.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    is_first = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    marked = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copy = F.when(F.col("first_digest").isNull(), 1 << len(failures)).otherwise(0)
    return rows.join(first, is_first, "left").join(marked, "doc_id", "left").select(
        "part", (F.col("mask") + copy).alias("mask"), F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def audit_filters(masks: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """One row for each part, order of all filters and step, with what the step's filter does there.

    ``masks`` has a row for each document: ``part``, ``mask`` with bit i set if the
    document fails the filter of the i-th letter, ``good`` and ``toxic``. Counts are of the
    part's documents; zeros are given too. Without documents there are no rows.
    The number of orders is the factorial of the number of filters.
    """
    spark = masks.sparkSession
    cells = stored(masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    ), "filter-cells")
    bits = ", ".join(f"('{letter}', {1 << i})" for i, letter in enumerate(letters))
    begun = stored(spark.sql(
        ORDERS_SQL, masks=cells.select("mask").distinct(), letters=spark.sql(f"VALUES {bits} AS letters(letter, bit)")
    ), "filter-orders")

    def count(of: str, where: str) -> Column:
        return F.sum(F.when(F.col(where), F.col(of)).otherwise(0))

    steps = cells.join(begun, "mask").groupBy("part", "filters", "step").agg(
        count("n", "kept").alias("kept"), count("n", "removed").alias("removed"), count("n", "redundant").alias("redundant"),
        count("n", "unique_fail").alias("unique_fails"), count("good", "removed").alias("good_lost"),
        count("toxic", "removed").alias("toxic_lost"),
    )
    full = begun.where(F.col("step") == len(letters)).select(F.col("filters").alias("filter_order")).distinct()
    every = full.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    every = every.withColumn("filters", F.substring("filter_order", F.lit(1), F.col("step")))
    audit = steps.join(every, ["filters", "step"])
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    removed = audit.groupBy("part", letter.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return audit.withColumn("letter", letter).join(removed, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
