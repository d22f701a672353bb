"""Profiling and data-quality operators.

Each profile is computed in as few passes as possible: one aggregation for
all per-column counters instead of one query per statistic, and a single
long (column, value) frame for exact distinct counts and samples so no
column's values ever gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import finite, is_nonfinite, iso_date, pearson
from salescope.operators.ordering import ranks_within

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, NUMERIC_TYPES):
        return "number"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "time"
    return "text"


def column_profile(df: DataFrame, samples: int = 5) -> DataFrame:
    """One row per column: type, nulls, exact distinct count, min/max, a few samples."""
    fields = df.schema.fields
    # Pass 1: null counts and typed min/max for every column in one aggregation.
    stats = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        stats += [F.count_if(c.isNull()).alias(f"{f.name}__nulls"), F.min(c).alias(f"{f.name}__min"), F.max(c).alias(f"{f.name}__max")]
    wide = df.agg(*stats)
    entries = []
    for f in fields:
        kind = _kind(f.dataType)
        mn, mx = F.col(f"`{f.name}__min`"), F.col(f"`{f.name}__max`")
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"`{f.name}__nulls`").cast("bigint").alias("null_count"),
                (mn.cast("double") if kind == "number" else F.lit(None).cast("double")).alias("min_number"),
                (mx.cast("double") if kind == "number" else F.lit(None).cast("double")).alias("max_number"),
                (mn.cast("string") if kind == "text" else F.lit(None).cast("string")).alias("min_text"),
                (mx.cast("string") if kind == "text" else F.lit(None).cast("string")).alias("max_text"),
                (mn.cast("timestamp_ntz") if kind == "time" else F.lit(None).cast("timestamp_ntz")).alias("min_time"),
                (mx.cast("timestamp_ntz") if kind == "time" else F.lit(None).cast("timestamp_ntz")).alias("max_time"),
            )
        )
    basics = wide.select(F.inline(F.array(*entries)))
    # Pass 2: exact distinct values through one long (column, value) frame.
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").cast("string").alias("value")) for f in fields])).alias("_e")
    ).select("_e.column_name", "_e.value").filter(F.col("value").isNotNull())
    distinct_values = long.distinct()
    counts = distinct_values.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    w = Window.partitionBy("column_name").orderBy("value")
    # row_number <= k lets Spark cut each partition to k rows per column before the shuffle.
    sample_rows = distinct_values.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= samples)
    sampled = sample_rows.groupBy("column_name").agg(F.sort_array(F.collect_list("value")).alias("sample_values"))
    return (
        basics.join(counts, "column_name", "left")
        .join(sampled, "column_name", "left")
        .select(
            "column_name", "data_type", "null_count",
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            "min_number", "max_number", "min_text", "max_text", "min_time", "max_time",
            F.coalesce("sample_values", F.array().cast("array<string>")).alias("sample_values"),
        )
    )


def missing_analysis(df: DataFrame) -> DataFrame:
    """Nulls per column and their share of rows, rounded half away from zero."""
    fields = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in fields])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("missing")) for c in fields])
    return wide.select("__rows", F.inline(entries)).select(
        "column_name",
        "missing",
        F.when(F.col("__rows") > 0, F.round(F.lit(100.0) * F.col("missing") / F.col("__rows"), 2)).otherwise(F.lit(0.0)).alias("missing_percent"),
    )


def descriptive_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long-form count, non-finite count, mean, sample std, min, max and sum of finite values."""
    aggs = []
    for c in columns:
        v = finite(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.count_if(is_nonfinite(F.col(c).cast("double"))).alias(f"{c}__nonfinite"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.sum(v).alias(f"{c}__sum"),
        ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__count").cast("bigint").alias("count"),
                F.col(f"{c}__nonfinite").cast("bigint").alias("nonfinite_count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
                F.col(f"{c}__sum").alias("sum"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(entries))


def duplicate_analysis(df: DataFrame, key: str = "dataset_id") -> DataFrame:
    """Rows, distinct rows over all columns and exact repeats per key.

    Grouping on every column treats nulls as equal and NaN as equal to NaN.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(key).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(key, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def outlier_summary(df: DataFrame, value: str = "total_revenue", key: str = "dataset_id") -> DataFrame:
    """Exact discrete quartiles, IQR fences and the count of values outside them.

    Quartiles come from exact ranks computed with one distributed sort, so a
    large dataset never has to fit in one task.
    """
    vals = df.select(key, finite(value).alias("v")).filter(F.col("v").isNotNull())
    ranked = ranks_within(vals, [key], "v")
    k1 = F.ceil(F.col("n") * F.lit(0.25))
    k3 = F.ceil(F.col("n") * F.lit(0.75))
    quart = ranked.filter((F.col("rank") == k1) | (F.col("rank") == k3)).groupBy(key).agg(
        F.max("n").alias("value_count"),
        F.max(F.when(F.col("rank") == k1, F.col("v"))).alias("q1"),
        F.max(F.when(F.col("rank") == k3, F.col("v"))).alias("q3"),
    )
    fences = quart.select(
        key, "value_count", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")
    ).select("*", (F.col("q1") - 1.5 * F.col("iqr")).alias("lower"), (F.col("q3") + 1.5 * F.col("iqr")).alias("upper"))
    outside = vals.join(fences.select(key, "lower", "upper"), key).groupBy(key).agg(
        F.count_if((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))).alias("outlier_count")
    )
    return fences.join(outside, key).select(key, F.col("value_count").cast("bigint"), "q1", "q3", "iqr", "lower", "upper", F.col("outlier_count").cast("bigint"))


def correlation(df: DataFrame, x: str = "units_sold", y: str = "total_revenue", key: str = "dataset_id") -> DataFrame:
    """Pearson correlation per key over rows where both values are usable."""
    xv = F.col(x).cast("double")
    yv = finite(y)
    pair = xv.isNotNull() & yv.isNotNull()
    return df.groupBy(key).agg(
        F.count_if(pair).alias("pairs"),
        pearson(F.when(pair, xv), F.when(pair, yv)).alias("correlation"),
    )


def date_field_stats(df: DataFrame, fields=("order_date", "ship_date"), key: str = "dataset_id") -> DataFrame:
    """Valid/invalid ISO dates and their range for each date field, per key."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for f in fields:
        d = iso_date(f)
        aggs += [F.count(d).alias(f"{f}__valid"), F.min(d).alias(f"{f}__min"), F.max(d).alias(f"{f}__max")]
    wide = df.groupBy(key).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("date_field"),
                F.col("__total").alias("total"),
                F.col(f"{f}__valid").alias("valid"),
                (F.col("__total") - F.col(f"{f}__valid")).alias("invalid"),
                F.col(f"{f}__min").alias("min_date"),
                F.col(f"{f}__max").alias("max_date"),
            )
            for f in fields
        ]
    )
    return wide.select(key, F.inline(entries))


def dataset_quality_summary(df: DataFrame) -> DataFrame:
    """One data-quality line per dataset.

    One shuffle by order id finds superseded versions; one shuffle over all
    columns collapses exact repeats; the rest are counters of the per-dataset
    aggregation.
    """
    latest = F.max("received_at").over(Window.partitionBy("order_id"))
    flagged = df.withColumn("_superseded", F.col("received_at") < latest)
    per_row = flagged.groupBy(*[F.col(f"`{c}`") for c in df.columns], "_superseded").agg(F.count(F.lit(1)).alias("_copies"))
    rev = F.col("total_revenue")
    fin = finite(rev)
    consistent_inputs = fin.isNotNull() & finite("total_cost").isNotNull() & finite("total_profit").isNotNull()
    mismatch = consistent_inputs & (F.abs(F.col("total_profit") - (rev - F.col("total_cost"))) > 0.01)
    c = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(0))

    return per_row.groupBy("dataset_id").agg(
        F.sum(c).alias("rows"),
        (F.sum(c) - F.count(F.lit(1))).alias("exact_repeats"),
        weighted(F.col("_superseded")).alias("superseded_rows"),
        weighted(iso_date("order_date").isNull()).alias("invalid_order_dates"),
        weighted(rev.isNull()).alias("null_revenue"),
        weighted(is_nonfinite(rev)).alias("nonfinite_revenue"),
        weighted(fin < 0).alias("negative_revenue"),
        weighted(mismatch).alias("profit_mismatch"),
    ).select("dataset_id", *[F.col(n).cast("bigint") for n in ("rows", "exact_repeats", "superseded_rows", "invalid_order_dates", "null_revenue", "nonfinite_revenue", "negative_revenue", "profit_mismatch")])


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates for many columns in one pass."""
    wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in columns])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("approx_distinct")) for c in columns])))


def approx_quantiles(df: DataFrame, key: str, value: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles of finite values per key, one pass.

    ``percentile_approx`` keeps a mergeable sketch per key, so a hot key is
    combined map-side like any other aggregate; its rank error is at most
    count / accuracy.
    """
    v = finite(value)
    q = F.percentile_approx(v, list(probs), accuracy)
    return (
        df.filter(v.isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("value_count"), q.alias("_q"))
        .select(key, F.col("value_count").cast("bigint"), *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def filtered_row_count(df: DataFrame, predicate, key: str = "dataset_id") -> DataFrame:
    """Rows passing a predicate per key, zero for keys where none passes."""
    return df.groupBy(key).agg(F.count_if(F.coalesce(predicate, F.lit(False))).alias("row_count"))
