"""Descriptive insights computed from aggregated sales.

Inputs are aggregates -- KPI totals, group totals and period series -- turned
into a long ``(keys..., metric, value)`` layout so one query serves every
metric and every series. Windows are partitioned by series (dataset and
metric, or dataset and dimension), whose size is bounded by the number of
periods or group values, never by raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import KPI_METRICS, iso_date, month_label

TREND_MIN_POINTS = 4
TREND_STRONG_POINTS = 6
VOLATILE_CV = 0.35
VOLATILE_MAX_SLOPE = 0.08
TREND_SLOPE = 0.02
MAD_MIN_POINTS = 5
MAD_SCALE = 0.6745
MAD_THRESHOLD = 3.5
MAD_MAX_RESULTS = 10
SEASON_MIN_MONTHS = 36
SEASON_MIN_MAD = 0.01


def to_long(df: DataFrame, keys: Sequence[str], metrics: Sequence[str] = KPI_METRICS, extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot metric columns into ``(keys..., extra..., metric, ordinal, value)``."""
    entries = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(i + 1).alias("ordinal"), F.col(m).cast("double").alias("value"))
            for i, m in enumerate(metrics)
        ]
    )
    return df.select(*keys, *extra, F.explode(entries).alias("_m")).select(*keys, *extra, "_m.metric", "_m.ordinal", "_m.value")


def kpi_overview(totals: DataFrame, keys=("dataset_id",)) -> DataFrame:
    """One row per available (non-null) headline metric."""
    return to_long(totals, keys).filter(F.col("value").isNotNull()).select(
        *keys, "metric", F.col("ordinal").cast("int"), "value"
    )


def compare_values(current: Column, previous: Column):
    """Absolute change, percentage change on |previous| and a direction label."""
    change = current - previous
    pct = F.when(previous != 0, change / F.abs(previous) * 100)
    direction = F.when(change > 0, "increased").when(change < 0, "decreased").when(change == 0, "unchanged").otherwise("unknown")
    return change, pct, direction


def latest_period_comparison(series: DataFrame, keys=("dataset_id",), metrics=KPI_METRICS) -> DataFrame:
    """Last two periods with a value, per series: change, percentage and direction."""
    long = to_long(series, keys, metrics, extra=("period_start", "period")).filter(F.col("value").isNotNull())
    w = Window.partitionBy(*keys, "metric").orderBy(F.col("period_start").desc())
    last2 = long.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    paired = last2.groupBy(*keys, "metric").agg(
        F.max(F.when(F.col("_rn") == 2, F.col("period"))).alias("previous_period"),
        F.max(F.when(F.col("_rn") == 1, F.col("period"))).alias("current_period"),
        F.max(F.when(F.col("_rn") == 2, F.col("value"))).alias("previous_value"),
        F.max(F.when(F.col("_rn") == 1, F.col("value"))).alias("current_value"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") == 2)
    change, pct, direction = compare_values(F.col("current_value"), F.col("previous_value"))
    return paired.select(
        *keys, "metric", "previous_period", "current_period", "previous_value", "current_value",
        change.alias("absolute_change"), pct.alias("percentage_change"), direction.alias("direction"),
    )


def classify_trends(points: DataFrame, keys: Sequence[str], order: str = "period_start") -> DataFrame:
    """Trend label of each series of non-null ``value`` ordered by ``order``.

    Least-squares slope against the index 0..n-1 (``regr_slope``), normalised
    by the mean absolute value; coefficient of variation from the population
    standard deviation. All aggregates are algebraic, so no series is ever
    collected.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    indexed = points.filter(F.col("value").isNotNull()).withColumn("_i", (F.row_number().over(w) - 1).cast("double"))
    stats = indexed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("periods"),
        F.regr_slope("value", "_i").alias("_slope"),
        F.avg(F.abs("value")).alias("_mean_abs"),
        F.stddev_pop("value").alias("_std"),
    )
    return stats


def _label_trends(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    n = F.coalesce(F.col("periods"), F.lit(0))
    enough = n >= TREND_MIN_POINTS
    scale = F.greatest(F.col("_mean_abs"), F.lit(1e-12))
    ns = F.when(enough, F.col("_slope") / scale)
    cv = F.when(enough, F.col("_std") / scale)
    label = (
        F.when(~enough, "insufficient_data")
        .when((cv >= VOLATILE_CV) & (F.abs(ns) < VOLATILE_MAX_SLOPE), "volatile")
        .when(ns > TREND_SLOPE, "increasing")
        .when(ns < -TREND_SLOPE, "decreasing")
        .otherwise("stable")
    )
    strength = F.when(~enough, "weak").when(n >= TREND_STRONG_POINTS, "strong").otherwise("moderate")
    return stats.select(
        *keys, n.cast("int").alias("periods"), ns.alias("normalized_slope"), cv.alias("cv"),
        label.alias("classification"), strength.alias("strength"),
    )


def trend_classification(series: DataFrame, keys=("dataset_id",), metrics=KPI_METRICS) -> DataFrame:
    """Trend of every metric's series; a row per (key, metric) even with no values."""
    long = to_long(series, keys, metrics, extra=("period_start",))
    stats = classify_trends(long, [*keys, "metric"])
    base = series.select(*keys).distinct().select(*keys, F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    return _label_trends(base.join(stats, [*keys, "metric"], "left"), [*keys, "metric"])


def series_trends(points: DataFrame, keys: Sequence[str], order: str = "period_start") -> DataFrame:
    """Trend labels for arbitrary series given as ``(keys..., order, value)`` rows."""
    return _label_trends(classify_trends(points, keys, order), keys)


def series_median(points: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact median per series: the middle value, or the mean of the two middle ones."""
    w = Window.partitionBy(*keys).orderBy(value)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    ranked = points.select(*keys, value).withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
    middle = (F.col("_rn") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_rn") == F.floor(F.col("_n") / 2) + 1)
    return ranked.filter(middle).groupBy(*keys).agg(F.avg(value).alias(name))


def mad_outliers(points: DataFrame, keys: Sequence[str], label: str, tie_order: Sequence[Column]) -> DataFrame:
    """Robust z-score outliers per series of ``(keys..., label, value)`` points.

    Needs at least 5 points and a non-zero median absolute deviation; keeps
    points with |z| >= 3.5, at most 10 per series by largest |z|.
    """
    pts = points.filter(F.col("value").isNotNull())
    counts = pts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= MAD_MIN_POINTS)
    pts = pts.join(counts.select(*keys), list(keys), "left_semi")
    med = series_median(pts, keys, "value", "median")
    with_med = pts.join(med, list(keys)).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mad = series_median(with_med, keys, "_dev", "mad").filter(F.col("mad") != 0)
    scored = with_med.join(mad, list(keys)).withColumn(
        "robust_z", F.lit(MAD_SCALE) * (F.col("value") - F.col("median")) / F.col("mad")
    ).filter(F.abs("robust_z") >= MAD_THRESHOLD)
    w = Window.partitionBy(*keys).orderBy(F.abs("robust_z").desc(), *tie_order)
    return scored.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= MAD_MAX_RESULTS).select(
        *keys, label, "value", "median", "mad", "robust_z"
    )


def mad_anomalies(series: DataFrame, keys=("dataset_id",), metrics=KPI_METRICS) -> DataFrame:
    """Unusual periods of each metric's monthly series."""
    long = to_long(series, keys, metrics, extra=("period_start", "period"))
    return mad_outliers(long, [*keys, "metric"], "period", [F.col("period_start").asc()])


def grouped_mad_anomalies(groups: DataFrame, metric: str = "revenue", keys=("dataset_id",)) -> DataFrame:
    """Dimension values whose metric is unusual against the dimension's other values."""
    pts = groups.select(*keys, "dimension", "group_value", F.col(metric).cast("double").alias("value"))
    return mad_outliers(pts, [*keys, "dimension"], "group_value", [F.col("group_value").asc_nulls_last()])


def seasonal_anomalies(months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Months whose revenue is unusual once trend and yearly season are taken out.

    ``months`` has a ``revenue`` for each key and ``month`` that occurs; months
    between the first and the last one count as 0. The trend is the mean over a
    year around a month, so the first and last six months of a series get none.
    Windows hold one row for each month of a series.
    """
    every = months.groupBy(*keys).agg(F.min("month").alias("_first"), F.max("month").alias("_last")).where(
        F.months_between("_last", "_first") >= SEASON_MIN_MONTHS - 1
    ).select(*keys, F.explode(F.expr("sequence(_first, _last, interval 1 month)")).alias("month"), F.lit(0.0).alias("revenue"))
    series = months.select(*keys, "month", "revenue").unionByName(every).groupBy(*keys, "month").agg(F.sum("revenue").alias("revenue"))
    one = Window.partitionBy(*keys)
    by_month = one.orderBy("month")
    around = by_month.rowsBetween(-6, 6)
    ends = F.lag("revenue", 6).over(by_month) + F.lead("revenue", 6).over(by_month)
    trend = series.withColumns({
        "trend": (F.sum("revenue").over(around) - ends / 2) / 12, "_months": F.count(F.lit(1)).over(one),
    }).where((F.col("_months") >= SEASON_MIN_MONTHS) & F.col("trend").isNotNull())
    calendar = Window.partitionBy(*keys, F.month("month"))
    seasons = trend.withColumn("_season", F.avg(F.col("revenue") - F.col("trend")).over(calendar))
    # Each of the twelve calendar months weighs the same, however often it occurs.
    once = F.lit(1.0) / F.count(F.lit(1)).over(calendar)
    level = seasons.withColumn("_share", once).withColumn("_level", F.sum(F.col("_season") * F.col("_share")).over(one) / 12)
    residual = level.withColumn("expected", F.col("trend") + F.col("_season") - F.col("_level")).withColumn("_residual", F.col("revenue") - F.col("expected"))
    deviation = residual.withColumn("_off", F.col("_residual") - F.median("_residual").over(one))
    scored = deviation.withColumn("_mad", F.median(F.abs("_off")).over(one)).where(F.col("_mad") >= SEASON_MIN_MAD)
    return scored.withColumn("robust_z", F.lit(MAD_SCALE) * F.col("_off") / F.col("_mad")).where(F.abs("robust_z") >= MAD_THRESHOLD).select(
        *keys, month_label("month").alias("period"), "revenue", "expected", "robust_z"
    )


def dimension_leaders(groups: DataFrame, metrics=("revenue", "profit", "units", "margin"), keys=("dataset_id",)) -> DataFrame:
    """Greatest group per (key, dimension, metric); ties to the smaller value, null last."""
    long = to_long(groups, [*keys, "dimension", "group_value"], metrics).filter(F.col("value").isNotNull())
    part = Window.partitionBy(*keys, "dimension", "metric")
    w = part.orderBy(F.col("value").desc(), F.col("group_value").asc_nulls_last())
    return (
        long.withColumn("_rn", F.row_number().over(w))
        .withColumn("groups_compared", F.count(F.lit(1)).over(part).cast("int"))
        .withColumn("_total", F.sum("value").over(part))
        .filter(F.col("_rn") == 1)
        .select(*keys, "dimension", "metric", "group_value", "value", "groups_compared", "_total")
    )


def leader_contribution(groups: DataFrame, metrics=("revenue", "profit", "units"), keys=("dataset_id",)) -> DataFrame:
    """The leader's share of its dimension's total (undefined when the total is 0)."""
    leaders = dimension_leaders(groups, metrics, keys)
    return leaders.filter(F.col("_total") != 0).select(
        *keys, "dimension", "metric", "group_value", "value",
        F.col("_total").alias("denominator"),
        (F.lit(100.0) * F.col("value") / F.col("_total")).alias("share"),
    )


def revenue_cost_profit_relation(series: DataFrame, keys=("dataset_id",)) -> DataFrame:
    """Label how revenue, cost and profit moved between the last two periods."""
    w = Window.partitionBy(*keys).orderBy(F.col("period_start").desc())
    last2 = series.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
    cols = []
    for m in ("revenue", "cost", "profit"):
        cols += [
            F.max(F.when(F.col("_rn") == 1, F.col(m))).alias(f"{m}_last"),
            F.max(F.when(F.col("_rn") == 2, F.col(m))).alias(f"{m}_prior"),
        ]
    paired = last2.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.when(F.col("_rn") == 1, F.col("period"))).alias("period"), *cols
    ).filter(F.col("_n") == 2)

    def change(m):
        last, prior = F.col(f"{m}_last"), F.col(f"{m}_prior")
        return F.when(prior != 0, (last - prior) / F.abs(prior) * 100)

    out = paired.select(*keys, "period", change("revenue").alias("revenue_change"), change("cost").alias("cost_change"), change("profit").alias("profit_change"))
    r, c, p = F.col("revenue_change"), F.col("cost_change"), F.col("profit_change")
    relation = (
        F.when((r > 0) & (p < 0), "profit_declined_despite_revenue_growth")
        .when(c > r, "costs_faster")
        .when(r > c, "revenue_faster")
        .otherwise("same_rate")
    )
    return out.filter(r.isNotNull() & c.isNotNull() & p.isNotNull()).withColumn("relation", relation)


def dataset_limitations(sales: DataFrame, series: DataFrame, totals: DataFrame, datasets: DataFrame) -> DataFrame:
    """Limitation codes per dataset from row checks, the monthly series and totals."""
    day = iso_date("order_date")
    dates = sales.groupBy("dataset_id").agg(F.count_if(day.isNull()).alias("undated"), F.count(day).alias("dated"))
    return limitations(dates, series, totals, datasets.select("dataset_id", "currency"), "dataset_id")


def limitations(dates: DataFrame, series: DataFrame, totals: DataFrame, currencies: DataFrame, key: str) -> DataFrame:
    """Limitation codes of each ``key`` in ``totals``; ``dates`` counts its ``dated`` and ``undated`` rows."""
    months = series.groupBy(key).agg(F.count(F.lit(1)).alias("_months"), *[F.count(m).alias(f"_{m}_n") for m in KPI_METRICS])
    flags = totals.join(dates, key, "left").join(months, key, "left").join(currencies, key, "left")
    codes = [
        F.when(F.col("undated") > 0, F.lit("invalid_dates")),
        F.when(F.coalesce("dated", F.lit(0)) == 0, F.lit("no_time_series")),
        F.when(F.col("_months") == 1, F.lit("no_previous_period")),
        *[F.when(F.col(f"_{m}_n").between(1, 3), F.lit(f"short_{m}_trend")) for m in KPI_METRICS],
        F.when(F.col("revenue") == 0, F.lit("zero_revenue_margin")),
        F.when(
            F.col("currency").isNull() & (F.col("revenue").isNotNull() | F.col("cost").isNotNull() | F.col("profit").isNotNull()),
            F.lit("currency_unknown"),
        ),
        F.lit("causality_not_established"),
    ]
    return flags.select(key, F.explode(F.array_distinct(F.array_compact(F.array(*codes)))).alias("code"))


def insight_id(*parts: Column) -> Column:
    """Stable identifier: SHA-256 over the insight's defining fields."""
    return F.substring(F.sha2(F.concat_ws(":", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256), 1, 32)
