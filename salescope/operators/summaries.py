"""Stored summaries of days that answer for any range of dates.

A summary holds sketches: one for distinct orders, one for the distribution of revenue. Sketches
of neighbouring days merge into those of 2, 4, 8 ... days, so a range of any length is put
together from a few stored summaries and no sales row is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import finite, iso_date

#: Distinct counts are off by less than 1 % on average, ranks by less than 0.5 %.
ORDER_PRECISION = 14
REVENUE_PRECISION = 1000
QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
#: The longest stored blocks have 2 ** TOP days.
TOP = 12


def day_number(date: Column) -> Column:
    """Days since the first of January of year 0, never negative for a date of four digits."""
    return F.datediff(date, F.lit("0000-01-01").cast("date"))


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One row for each dataset and ISO order date: ``value_count`` finite revenues and both sketches."""
    revenue = finite("total_revenue")
    return sales.select("dataset_id", iso_date("order_date").alias("day"), "order_id", revenue.alias("revenue")).where(
        "day is not null"
    ).groupBy("dataset_id", "day").agg(
        F.count("revenue").alias("value_count"), F.hll_sketch_agg("order_id", ORDER_PRECISION).alias("orders"),
        F.kll_sketch_agg_double("revenue", REVENUE_PRECISION).alias("revenues"),
    )


def _merged() -> list[Column]:
    return [F.sum("value_count").alias("value_count"), F.hll_union_agg("orders").alias("orders"),
            F.kll_merge_agg_double("revenues", REVENUE_PRECISION).alias("revenues")]


def summary_blocks(days: DataFrame) -> DataFrame:
    """Summaries of all blocks of 1, 2, 4 ... days: ``block`` b of ``level`` n has the days from b * 2**n on."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(TOP))).alias("level")
    placed = days.select("*", day_number(F.col("day")).alias("n"), levels)
    return placed.groupBy("dataset_id", "level", F.expr("shiftright(n, level)").alias("block")).agg(*_merged())


def covering_blocks(first: Column, last: Column) -> Column:
    """The fewest stored blocks that hold the days from ``first`` to ``last``: at most two of a level below the top."""
    def of_level(level: Column) -> Column:
        size = F.pow(F.lit(2.0), level)
        start, end = F.ceil(first / size).cast("int"), F.floor((last + 1) / size).cast("int")
        inside = start < end
        ends = F.array_compact(F.array(F.when(inside & (start % 2 == 1), start), F.when(inside & (end % 2 == 1), end - 1)))
        every = F.when(inside, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.when(level == TOP, every).otherwise(ends), lambda b: F.struct(level.alias("level"), b.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(TOP)), of_level))


def range_figures(ranges: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct orders and revenue quantiles for each distinct (``dataset_id``, ``start_date``, ``end_date``); null bounds are open.

    Ranges without rows have ``value_count`` and ``orders`` 0 and no quantiles.
    """
    keys = ["dataset_id", "start_date", "end_date"]
    span = blocks.where("level = 0").groupBy("dataset_id").agg(F.min("block").alias("from"), F.max("block").alias("to"))
    known = ranges.select(*keys).distinct().join(span, "dataset_id", "left").select(
        *keys, F.greatest(day_number(F.col("start_date")), "from").alias("from"), F.least(day_number(F.col("end_date")), "to").alias("to")
    )
    needed = known.where(F.col("from") <= F.col("to")).select(*keys, F.inline(covering_blocks(F.col("from"), F.col("to"))))
    merged = needed.join(blocks, ["dataset_id", "level", "block"]).groupBy(*keys).agg(*_merged())
    figures = merged.select(
        *keys, "value_count", F.hll_sketch_estimate("orders").alias("orders"),
        *(F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("revenues", F.lit(q))).alias(name) for name, q in QUANTILES.items()),
    ).withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return known.join(figures, same, "left").select(
        *keys, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("value_count", "orders")), *QUANTILES
    )
