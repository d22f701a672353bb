"""Sales KPIs and sales time series over raw sales rows.

Every function takes the raw sales DataFrame (the ``sales_records`` layout)
and returns a lazy DataFrame. Aggregations are plain ``groupBy().agg()`` so
Spark does a map-side partial aggregation before the shuffle; the shuffled
volume is one row per group and map task, whatever the skew of the keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import (
    DIMENSIONS,
    finite,
    iso_date,
    kpi_columns,
    kpi_sums,
    period_label,
    period_start,
)
from salescope.operators.filters import categorical_filter, date_range_filter

#: What ``kpi_sums`` gives.
SUMMED = ("revenue", "cost", "profit", "units")


def canonical_sales(sales: DataFrame) -> DataFrame:
    """The canonical analysis frame: parsed dates, finite metrics, raw dimensions.

    One output row per input row; nothing is deduplicated, trimmed or derived.
    """
    return sales.select(
        "order_id",
        "dataset_id",
        iso_date("order_date").alias("order_date"),
        iso_date("ship_date").alias("ship_date"),
        "region",
        "country",
        "item_type",
        "sales_channel",
        finite("total_revenue").alias("revenue"),
        finite("total_cost").alias("cost"),
        finite("total_profit").alias("profit"),
        F.col("units_sold").alias("units"),
        "received_at",
    )


def kpi_totals(sales: DataFrame, keys: Iterable[str] = ("dataset_id",)) -> DataFrame:
    """Revenue, cost, profit (derived when missing), units and margin per key."""
    keys = list(keys)
    return sales.groupBy(*keys).agg(*kpi_sums()).select(*keys, *kpi_columns())


def filtered_kpis(
    sales: DataFrame,
    value_lists: dict[str, list[str]] | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """KPI totals per dataset over rows kept by value lists and a date range.

    Empty value lists are ignored; the date range is inclusive and applies to
    the parsed order date, so invalid dates never pass.
    """
    kept = sales.filter(categorical_filter(value_lists or {}) & date_range_filter("order_date", start_date, end_date))
    return (
        kept.groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("rows"), *kpi_sums())
        .select("dataset_id", "rows", *kpi_columns())
    )


def grouped_kpis(sales: DataFrame, dimensions: Iterable[str] = DIMENSIONS, keys=("dataset_id",)) -> DataFrame:
    """KPIs per key, dimension and raw dimension value, all dimensions in one pass.

    Rows are first summed by all dimensions together; only these sums are then
    spread over the single dimensions and summed again. Null values are their own group.
    """
    dims = list(dimensions)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("group_value")) for d in dims])
    )
    finest = sales.groupBy(*dict.fromkeys([*keys, *dims])).agg(*kpi_sums())
    long = finest.select(*keys, pairs.alias("_d"), *SUMMED).select(*keys, "_d.dimension", "_d.group_value", *SUMMED)
    return (
        long.groupBy(*keys, "dimension", "group_value")
        .agg(*[F.sum(m).alias(m) for m in SUMMED])
        .select(*keys, "dimension", "group_value", *kpi_columns())
    )


def dated_sales(sales: DataFrame, granularity: str | Column = "monthly") -> DataFrame:
    """Rows with a valid ISO order date, tagged with their period start."""
    d = iso_date("order_date")
    return sales.withColumn("_order_date", d).filter(F.col("_order_date").isNotNull()).withColumn(
        "period_start", period_start(F.col("_order_date"), granularity)
    )


def sales_time_series(sales: DataFrame, granularity: str = "monthly", keys=("dataset_id",)) -> DataFrame:
    """KPI series per key and period of the order date (only periods with rows).

    Rows are first summed by the text of their date, so each text is parsed once for a key.
    """
    by_text = sales.groupBy(*dict.fromkeys([*keys, "order_date"])).agg(*kpi_sums())
    return (
        dated_sales(by_text, granularity)
        .groupBy(*keys, "period_start")
        .agg(*[F.sum(m).alias(m) for m in SUMMED])
        .select(
            *keys,
            "period_start",
            period_label("period_start", granularity).alias("period"),
            *kpi_columns(),
        )
    )


def monthly_series(sales: DataFrame) -> DataFrame:
    return sales_time_series(sales, "monthly")


def date_group(sales: DataFrame, granularity: str = "weekly") -> DataFrame:
    """Row count and units per dataset and calendar period of the order date."""
    return (
        dated_sales(sales, granularity)
        .groupBy("dataset_id", "period_start")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("units_sold").alias("units"))
        .select(
            "dataset_id",
            "period_start",
            period_label("period_start", granularity).alias("period"),
            "rows",
            "units",
        )
    )


def period_values(sales: DataFrame, granularity: str, value: Column, name: str = "value") -> DataFrame:
    """One aggregate per dataset and observed period, for growth style operators."""
    return (
        dated_sales(sales, granularity)
        .groupBy("dataset_id", "period_start")
        .agg(value.alias(name))
        .withColumn("period", period_label("period_start", granularity))
    )
