"""Insight jobs over each dataset's aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.columns import finite, iso_date
from salescope.operators import insights as ins
from salescope.operators import sales as ops
from salescope.operators.all_insights import all_insights
from salescope.session import work_dir
from salescope.sources.tables import read_table, sales


def _series(spark, root):
    return ops.monthly_series(sales(spark, root))


def kpi_overview(spark: SparkSession, root: str) -> DataFrame:
    return ins.kpi_overview(ops.kpi_totals(sales(spark, root)))


def latest_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    return ins.latest_period_comparison(_series(spark, root))


def trend_classification(spark: SparkSession, root: str) -> DataFrame:
    return ins.trend_classification(_series(spark, root))


def mad_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ins.mad_anomalies(_series(spark, root))


def grouped_mad_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return ins.grouped_mad_anomalies(ops.grouped_kpis(sales(spark, root)))


def dimension_leaders(spark: SparkSession, root: str) -> DataFrame:
    return ins.dimension_leaders(ops.grouped_kpis(sales(spark, root))).drop("_total")


def leader_contribution(spark: SparkSession, root: str) -> DataFrame:
    return ins.leader_contribution(ops.grouped_kpis(sales(spark, root)))


def revenue_cost_profit_relation(spark: SparkSession, root: str) -> DataFrame:
    return ins.revenue_cost_profit_relation(_series(spark, root))


def per_country_trends(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue trend of every (country, item type) pair across datasets."""
    rows = sales(spark, root)
    points = (
        rows.withColumn("_d", iso_date("order_date"))
        .filter(F.col("_d").isNotNull())
        .groupBy("country", "item_type", F.trunc("_d", "month").alias("period_start"))
        .agg(F.sum(finite("total_revenue")).alias("value"))
    )
    # Series whose months all lack revenue still get a row (insufficient data).
    stats = ins.classify_trends(points, ["country", "item_type"])
    base = points.select(F.col("country").alias("_c"), F.col("item_type").alias("_t")).distinct()
    cond = [base._c.eqNullSafe(stats.country), base._t.eqNullSafe(stats.item_type)]
    joined = base.join(stats, cond, "left").select(
        F.col("_c").alias("country"), F.col("_t").alias("item_type"), "periods", "_slope", "_mean_abs", "_std"
    )
    return ins._label_trends(joined, ["country", "item_type"])


def seasonal_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Months with unusual revenue for a dataset's country, apart from its yearly peaks."""
    dated = sales(spark, root).withColumn("month", F.trunc(iso_date("order_date"), "month")).where("month IS NOT NULL")
    months = dated.groupBy("dataset_id", "country", "month").agg(F.coalesce(F.sum(finite("total_revenue")), F.lit(0.0)).alias("revenue"))
    return ins.seasonal_anomalies(months, ["dataset_id", "country"])


def dataset_limitations(spark: SparkSession, root: str) -> DataFrame:
    rows = sales(spark, root)
    return ins.dataset_limitations(rows, ops.monthly_series(rows), ops.kpi_totals(rows), read_table(spark, root, "datasets"))


def insights_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every insight of every dataset in one schema, with a stable id and a priority."""
    rows = sales(spark, root)
    totals, series = ops.kpi_totals(rows), ops.monthly_series(rows)
    codes = ins.dataset_limitations(rows, series, totals, read_table(spark, root, "datasets"))
    return all_insights(totals, series, ops.grouped_kpis(rows), codes, "dataset_id")


def business_insights(spark: SparkSession, root: str) -> DataFrame:
    """Write one insight document per dataset (JSON) and return the insight rows."""
    flat = insights_frame(spark, root)
    docs = flat.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("insight_count"),
        F.sort_array(F.collect_list(F.struct(*[c for c in flat.columns if c != "dataset_id"]))).alias("insights"),
    )
    path = work_dir(spark, "business_insights")
    docs.write.mode("overwrite").json(path)
    written = spark.read.schema(docs.schema).json(path)
    return written.select("dataset_id", F.explode("insights").alias("i")).select("dataset_id", "i.*")


# Reference SQL (DuckDB dialect) for the insight jobs, used by the tests.
_MONTHLY = (
    "(SELECT dataset_id, CAST(date_trunc('month', d) AS DATE) AS period_start, strftime(date_trunc('month', d), '%Y-%m') AS period, "
    "SUM(CASE WHEN isfinite(total_revenue) THEN total_revenue END) AS revenue, SUM(CASE WHEN isfinite(total_cost) THEN total_cost END) AS cost, "
    "SUM(CASE WHEN isfinite(total_profit) THEN total_profit END) AS profit0, SUM(units_sold) AS units "
    "FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS d "
    "FROM sales_records) WHERE d IS NOT NULL GROUP BY ALL)"
)
_SERIES = (
    f"(SELECT dataset_id, period_start, period, revenue, cost, COALESCE(profit0, revenue - cost) AS profit, CAST(units AS DOUBLE) AS units, "
    f"CASE WHEN revenue <> 0 THEN 100.0 * COALESCE(profit0, revenue - cost) / revenue END AS margin FROM {_MONTHLY})"
)
_LONG = (
    f"(SELECT dataset_id, period_start, period, metric, value FROM {_SERIES} "
    "UNPIVOT INCLUDE NULLS (value FOR metric IN (revenue, cost, profit, units, margin)))"
)

TREND_CLASSIFICATION_SQL = f"""
WITH pts AS (SELECT dataset_id, metric, value, ROW_NUMBER() OVER (PARTITION BY dataset_id, metric ORDER BY period_start) - 1 AS i
             FROM {_LONG} WHERE value IS NOT NULL),
st AS (SELECT dataset_id, metric, COUNT(*) AS n, regr_slope(value, i) AS slope, AVG(abs(value)) AS mabs, stddev_pop(value) AS sd
       FROM pts GROUP BY ALL),
base AS (SELECT DISTINCT dataset_id, unnest(['revenue','cost','profit','units','margin']) AS metric FROM {_MONTHLY}),
j AS (SELECT base.dataset_id, base.metric, COALESCE(n, 0) AS n,
             CASE WHEN n >= 4 THEN slope / greatest(mabs, 1e-12) END AS ns, CASE WHEN n >= 4 THEN sd / greatest(mabs, 1e-12) END AS cv
      FROM base LEFT JOIN st USING (dataset_id, metric))
SELECT dataset_id, metric, CAST(n AS INTEGER) AS periods, ns AS normalized_slope, cv,
       CASE WHEN n < 4 THEN 'insufficient_data' WHEN cv >= 0.35 AND abs(ns) < 0.08 THEN 'volatile'
            WHEN ns > 0.02 THEN 'increasing' WHEN ns < -0.02 THEN 'decreasing' ELSE 'stable' END AS classification,
       CASE WHEN n < 4 THEN 'weak' WHEN n >= 6 THEN 'strong' ELSE 'moderate' END AS strength
FROM j
"""

MAD_ANOMALIES_SQL = f"""
WITH pts AS (SELECT * FROM {_LONG} WHERE value IS NOT NULL),
m AS (SELECT dataset_id, metric, median(value) AS med, COUNT(*) AS n FROM pts GROUP BY ALL HAVING COUNT(*) >= 5),
d AS (SELECT pts.*, med FROM pts JOIN m USING (dataset_id, metric)),
a AS (SELECT dataset_id, metric, median(abs(value - med)) AS mad FROM d GROUP BY ALL HAVING median(abs(value - med)) <> 0),
z AS (SELECT d.dataset_id, d.metric, period, period_start, value, med AS median, mad, 0.6745 * (value - med) / mad AS robust_z
      FROM d JOIN a USING (dataset_id, metric)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dataset_id, metric ORDER BY abs(robust_z) DESC, period_start) AS rn
      FROM z WHERE abs(robust_z) >= 3.5)
SELECT dataset_id, metric, period, value, median, mad, robust_z FROM r WHERE rn <= 10
"""

LATEST_PERIOD_COMPARISON_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dataset_id, metric ORDER BY period_start DESC) AS rn
           FROM {_LONG} WHERE value IS NOT NULL),
p AS (SELECT c.dataset_id, c.metric, p.period AS previous_period, c.period AS current_period,
             p.value AS previous_value, c.value AS current_value
      FROM r c JOIN r p ON c.dataset_id = p.dataset_id AND c.metric = p.metric AND c.rn = 1 AND p.rn = 2)
SELECT *, current_value - previous_value AS absolute_change,
       CASE WHEN previous_value <> 0 THEN (current_value - previous_value) / abs(previous_value) * 100 END AS percentage_change,
       CASE WHEN current_value > previous_value THEN 'increased' WHEN current_value < previous_value THEN 'decreased' ELSE 'unchanged' END AS direction
FROM p
"""

_GROUP_LONG = " UNION ALL ".join(
    f"""SELECT dataset_id, '{d}' AS dimension, {d} AS group_value,
        SUM(CASE WHEN isfinite(total_revenue) THEN total_revenue END) AS revenue,
        SUM(CASE WHEN isfinite(total_cost) THEN total_cost END) AS cost,
        SUM(CASE WHEN isfinite(total_profit) THEN total_profit END) AS profit0,
        SUM(units_sold) AS units FROM sales_records GROUP BY dataset_id, {d}"""
    for d in ("region", "country", "item_type", "sales_channel")
)
_GROUPS = (
    f"(SELECT dataset_id, dimension, group_value, revenue, COALESCE(profit0, revenue - cost) AS profit, CAST(units AS DOUBLE) AS units, "
    f"CASE WHEN revenue <> 0 THEN 100.0 * COALESCE(profit0, revenue - cost) / revenue END AS margin FROM ({_GROUP_LONG}))"
)

DIMENSION_LEADERS_SQL = f"""
WITH l AS (SELECT dataset_id, dimension, group_value, metric, value FROM {_GROUPS}
           UNPIVOT (value FOR metric IN (revenue, profit, units, margin))),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dataset_id, dimension, metric ORDER BY value DESC, group_value ASC NULLS LAST) AS rn,
             COUNT(*) OVER (PARTITION BY dataset_id, dimension, metric) AS groups_compared FROM l)
SELECT dataset_id, dimension, metric, group_value, value, CAST(groups_compared AS INTEGER) AS groups_compared FROM r WHERE rn = 1
"""

LEADER_CONTRIBUTION_SQL = f"""
WITH l AS (SELECT dataset_id, dimension, group_value, metric, value FROM {_GROUPS}
           UNPIVOT (value FOR metric IN (revenue, profit, units))),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dataset_id, dimension, metric ORDER BY value DESC, group_value ASC NULLS LAST) AS rn,
             SUM(value) OVER (PARTITION BY dataset_id, dimension, metric) AS denominator FROM l)
SELECT dataset_id, dimension, metric, group_value, value, denominator, 100.0 * value / denominator AS share
FROM r WHERE rn = 1 AND denominator <> 0
"""

REVENUE_COST_PROFIT_RELATION_SQL = f"""
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY dataset_id ORDER BY period_start DESC) AS rn FROM {_SERIES}),
p AS (SELECT c.dataset_id, c.period,
             CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue) / abs(p.revenue) * 100 END AS revenue_change,
             CASE WHEN p.cost <> 0 THEN (c.cost - p.cost) / abs(p.cost) * 100 END AS cost_change,
             CASE WHEN p.profit <> 0 THEN (c.profit - p.profit) / abs(p.profit) * 100 END AS profit_change
      FROM r c JOIN r p ON c.dataset_id = p.dataset_id AND c.rn = 1 AND p.rn = 2)
SELECT *, CASE WHEN revenue_change > 0 AND profit_change < 0 THEN 'profit_declined_despite_revenue_growth'
               WHEN cost_change > revenue_change THEN 'costs_faster' WHEN revenue_change > cost_change THEN 'revenue_faster'
               ELSE 'same_rate' END AS relation
FROM p WHERE revenue_change IS NOT NULL AND cost_change IS NOT NULL AND profit_change IS NOT NULL
"""

SEASONAL_ANOMALIES_SQL = """
WITH m AS (SELECT dataset_id, country, CAST(date_trunc('month', d) AS DATE) AS month, coalesce(sum(CASE WHEN isfinite(total_revenue) THEN total_revenue END), 0) AS revenue
           FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS d FROM sales_records)
           WHERE d IS NOT NULL GROUP BY ALL),
c AS (SELECT dataset_id, country, CAST(unnest(months) AS DATE) AS month
      FROM (SELECT dataset_id, country, generate_series(min(month), max(month), INTERVAL 1 MONTH) AS months FROM m GROUP BY dataset_id, country)),
s AS (SELECT c.*, coalesce(revenue, 0) AS revenue, count(*) OVER (PARTITION BY c.dataset_id, c.country) AS n
      FROM c LEFT JOIN m ON c.dataset_id = m.dataset_id AND c.month = m.month AND c.country IS NOT DISTINCT FROM m.country),
t AS (SELECT x.dataset_id, x.country, x.month, any_value(x.revenue) AS revenue,
             sum(y.revenue * CASE WHEN abs(datediff('month', x.month, y.month)) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend
      FROM s x JOIN s y ON x.dataset_id = y.dataset_id AND x.country IS NOT DISTINCT FROM y.country AND abs(datediff('month', x.month, y.month)) <= 6
      WHERE x.n >= 36 GROUP BY ALL HAVING count(*) = 13),
k AS (SELECT dataset_id, country, month(month) AS k, avg(revenue - trend) AS season FROM t GROUP BY ALL),
l AS (SELECT dataset_id, country, avg(season) AS level FROM k GROUP BY ALL),
e AS (SELECT t.*, trend + season - level AS expected FROM t
      JOIN k ON t.dataset_id = k.dataset_id AND t.country IS NOT DISTINCT FROM k.country AND month(t.month) = k
      JOIN l ON t.dataset_id = l.dataset_id AND t.country IS NOT DISTINCT FROM l.country),
o AS (SELECT *, revenue - expected - median(revenue - expected) OVER (PARTITION BY dataset_id, country) AS off FROM e),
z AS (SELECT *, median(abs(off)) OVER (PARTITION BY dataset_id, country) AS mad FROM o)
SELECT dataset_id, country, strftime(month, '%Y-%m') AS period, revenue, expected, 0.6745 * off / mad AS robust_z
FROM z WHERE mad >= 0.01 AND abs(0.6745 * off / mad) >= 3.5
"""
