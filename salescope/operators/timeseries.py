"""Period-over-period operators on aggregated series.

Windows here run over one row per (dataset, period) -- the aggregated series,
never over raw rows -- and are partitioned by dataset, so their size is the
number of observed periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import finite
from salescope.operators.sales import period_values


def _by_dataset():
    return Window.partitionBy("dataset_id").orderBy("period_start")


def growth_rate(sales: DataFrame, granularity: str = "quarterly") -> DataFrame:
    """(value - previous) / |previous| * 100 between adjacent observed periods.

    The first period of each dataset has no previous one and is omitted.
    """
    series = period_values(sales, granularity, F.sum(finite("total_revenue")))
    prev = F.lag("value").over(_by_dataset())
    return (
        series.withColumn("previous_value", prev)
        .withColumn("_idx", F.row_number().over(_by_dataset()))
        .filter(F.col("_idx") > 1)
        .select(
            "dataset_id",
            "period",
            "value",
            "previous_value",
            F.when(F.col("previous_value") != 0, (F.col("value") - F.col("previous_value")) / F.abs(F.col("previous_value")) * 100).alias("growth_percent"),
        )
    )


def pct_change(sales: DataFrame, granularity: str = "monthly") -> DataFrame:
    """(value - previous) / previous * 100; null for the first period."""
    series = period_values(sales, granularity, F.sum(finite("total_revenue")))
    prev = F.lag("value").over(_by_dataset())
    return series.select(
        "dataset_id",
        "period",
        "value",
        F.when(prev != 0, (F.col("value") - prev) / prev * 100).alias("pct_change"),
    )


def cumulative(sales: DataFrame, granularity: str = "monthly") -> DataFrame:
    """Units per period and the running total up to each period."""
    series = period_values(sales, granularity, F.sum("units_sold"), "units")
    running = F.sum("units").over(_by_dataset().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return series.select("dataset_id", "period", "units", running.alias("cumulative"))
