"""Sales jobs: each reads the raw tables below ``root`` and returns a DataFrame.

Jobs are thin: they pick the table, the parameters a dashboard or request
would pass, and the operator that does the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import aggregates as agg
from salescope.operators import filters as flt
from salescope.operators import quality as qual
from salescope.operators import sales as ops
from salescope.operators import timeseries as ts
from salescope.sources.tables import SALES_COLUMNS, sales


def canonical_sales(spark: SparkSession, root: str) -> DataFrame:
    return ops.canonical_sales(sales(spark, root))


def kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.kpi_totals(sales(spark, root))


def filtered_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ops.filtered_kpis(
        sales(spark, root),
        {"country": ["Calveria", "Ostrelund"], "region": []},
        start_date="2024-01-01",
        end_date="2024-12-31",
    )


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    df = sales(spark, root)
    filters = [
        ("item_type", "in", ["Electronics", "Furniture", "Toys"]),
        ("sales_channel", "ne", "Offline"),
        ("order_priority", "not_in", ["L"]),
        ("country", "contains", "ar"),
        ("region", "ends_with", "h"),
        ("total_revenue", "between", [1000, 50000]),
        ("ship_date", "not_null", None),
    ]
    return df.filter(flt.typed_filter(filters, df.schema)).select(
        "order_id", "dataset_id", "country", "item_type", "sales_channel", "total_revenue", "received_at"
    )


def filtered_row_count(spark: SparkSession, root: str) -> DataFrame:
    df = sales(spark, root)
    pred = flt.typed_filter([("sales_channel", "eq", "Online"), ("units_sold", "gte", 100)], df.schema)
    return qual.filtered_row_count(df, pred)


def scalar_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return agg.scalar_aggregates(sales(spark, root))


def grouped_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return agg.grouped_aggregates(sales(spark, root))


def multi_groupby(spark: SparkSession, root: str) -> DataFrame:
    return agg.multi_groupby(sales(spark, root))


def pct_share(spark: SparkSession, root: str) -> DataFrame:
    return agg.pct_share(sales(spark, root))


def pivot_table(spark: SparkSession, root: str) -> DataFrame:
    return agg.pivot_table(sales(spark, root))


def ranked_group(spark: SparkSession, root: str) -> DataFrame:
    return agg.ranked_group(sales(spark, root))


def top_n_rows(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_n_rows(sales(spark, root), descending=True)


def bottom_n_rows(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_n_rows(sales(spark, root), descending=False)


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    return agg.sort_rows(sales(spark, root))


def top_n_groups(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_n_groups(sales(spark, root))


def date_group(spark: SparkSession, root: str) -> DataFrame:
    return ops.date_group(sales(spark, root), "weekly")


def sales_time_series(spark: SparkSession, root: str) -> DataFrame:
    return ops.sales_time_series(sales(spark, root), "monthly")


def growth_rate(spark: SparkSession, root: str) -> DataFrame:
    return ts.growth_rate(sales(spark, root), "quarterly")


def cumulative_series(spark: SparkSession, root: str) -> DataFrame:
    return ts.cumulative(sales(spark, root), "monthly")


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    return ts.pct_change(sales(spark, root), "monthly")


def grouped_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ops.grouped_kpis(sales(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return qual.column_profile(sales(spark, root))


def missing_analysis(spark: SparkSession, root: str) -> DataFrame:
    return qual.missing_analysis(sales(spark, root))


def descriptive_stats(spark: SparkSession, root: str) -> DataFrame:
    cols = ["units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit"]
    return qual.descriptive_stats(sales(spark, root), cols)


def duplicate_analysis(spark: SparkSession, root: str) -> DataFrame:
    return qual.duplicate_analysis(sales(spark, root).select(*SALES_COLUMNS))


def outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    return qual.outlier_summary(sales(spark, root))


def correlation(spark: SparkSession, root: str) -> DataFrame:
    return qual.correlation(sales(spark, root))


def date_field_stats(spark: SparkSession, root: str) -> DataFrame:
    return qual.date_field_stats(sales(spark, root))


def dataset_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return qual.dataset_quality_summary(sales(spark, root).select(*SALES_COLUMNS))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    cols = ["order_id", "dataset_id", "order_date", "region", "country", "item_type", "sales_channel"]
    return qual.approx_distinct_counts(sales(spark, root), cols)


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return qual.approx_quantiles(
        sales(spark, root), "dataset_id", "total_revenue", [0.25, 0.5, 0.75, 0.95], ["q25", "q50", "q75", "q95"]
    )


def approx_median_by_country(spark: SparkSession, root: str) -> DataFrame:
    return qual.approx_quantiles(sales(spark, root), "country", "total_revenue", [0.5], ["approx_median"])


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by
# the tests as an independent check over the same tables.
_FINITE = "CASE WHEN isfinite({c}) THEN {c} END"
_ISO = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
_KPI_SUMS = ", ".join(
    [
        f"SUM({_FINITE.format(c='total_revenue')}) AS revenue",
        f"SUM({_FINITE.format(c='total_cost')}) AS cost",
        f"SUM({_FINITE.format(c='total_profit')}) AS profit0",
        "SUM(units_sold) AS units",
    ]
)
_KPI_OUT = (
    "revenue, cost, COALESCE(profit0, revenue - cost) AS profit, units, "
    "CASE WHEN revenue <> 0 THEN 100.0 * COALESCE(profit0, revenue - cost) / revenue END AS margin"
)

KPI_TOTALS_SQL = f"SELECT dataset_id, {_KPI_OUT} FROM (SELECT dataset_id, {_KPI_SUMS} FROM sales_records GROUP BY dataset_id)"

FILTERED_KPIS_SQL = f"""
SELECT dataset_id, rows, {_KPI_OUT} FROM (
  SELECT dataset_id, COUNT(*) AS rows, {_KPI_SUMS} FROM sales_records
  WHERE country IN ('Calveria', 'Ostrelund')
    AND {_ISO.format(c='order_date')} BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  GROUP BY dataset_id)
"""

FILTER_ROWS_SQL = """
SELECT order_id, dataset_id, country, item_type, sales_channel, total_revenue, received_at
FROM sales_records
WHERE item_type IN ('Electronics', 'Furniture', 'Toys') AND sales_channel <> 'Offline'
  AND order_priority NOT IN ('L') AND strpos(country, 'ar') > 0 AND suffix(region, 'h')
  AND NOT isnan(total_revenue) AND total_revenue BETWEEN 1000 AND 50000 AND ship_date IS NOT NULL
"""

FILTERED_ROW_COUNT_SQL = """
SELECT dataset_id, COUNT(*) FILTER (WHERE sales_channel = 'Online' AND units_sold >= 100) AS row_count
FROM sales_records GROUP BY dataset_id
"""

SCALAR_AGGREGATES_SQL = """
SELECT dataset_id, SUM(units_sold) AS units_sold_sum, AVG(units_sold) AS units_sold_mean,
       MIN(units_sold) AS units_sold_min, MAX(units_sold) AS units_sold_max,
       COUNT(units_sold) AS units_sold_count, COUNT(DISTINCT units_sold) AS units_sold_distinct_count
FROM sales_records GROUP BY dataset_id
"""

GROUPED_AGGREGATES_SQL = """
SELECT item_type, SUM(units_sold) AS units_sold_sum, AVG(units_sold) AS units_sold_mean,
       MEDIAN(units_sold) AS units_sold_median, MIN(units_sold) AS units_sold_min, MAX(units_sold) AS units_sold_max,
       COUNT(units_sold) AS units_sold_count, COUNT(DISTINCT units_sold) AS units_sold_distinct_count,
       STDDEV_SAMP(units_sold) AS units_sold_std, VAR_SAMP(units_sold) AS units_sold_var,
       ARG_MIN(units_sold, (received_at, order_id)) FILTER (WHERE units_sold IS NOT NULL) AS units_sold_first,
       ARG_MAX(units_sold, (received_at, order_id)) FILTER (WHERE units_sold IS NOT NULL) AS units_sold_last
FROM sales_records GROUP BY item_type
"""

MULTI_GROUPBY_SQL = f"""
SELECT region, sales_channel, COUNT(*) AS rows, SUM({_FINITE.format(c='total_revenue')}) AS total_revenue_sum,
       AVG(units_sold) AS units_sold_mean
FROM sales_records GROUP BY region, sales_channel
"""

PCT_SHARE_SQL = """
SELECT country, value, CASE WHEN SUM(value) OVER () <> 0 THEN 100.0 * value / SUM(value) OVER () END AS percentage
FROM (SELECT country, SUM(total_revenue) AS value FROM sales_records WHERE isfinite(total_revenue) GROUP BY country)
"""

PIVOT_TABLE_SQL = """
SELECT item_type, SUM(units_sold) FILTER (WHERE sales_channel = 'Online') AS "Online",
       SUM(units_sold) FILTER (WHERE sales_channel = 'Offline') AS "Offline"
FROM sales_records GROUP BY item_type
"""

RANKED_GROUP_SQL = f"""
SELECT country, total_profit_sum, CAST(rank AS INTEGER) AS rank FROM (
  SELECT country, total_profit_sum,
         ROW_NUMBER() OVER (ORDER BY total_profit_sum DESC NULLS LAST, country ASC NULLS LAST) AS rank
  FROM (SELECT country, SUM({_FINITE.format(c='total_profit')}) AS total_profit_sum FROM sales_records GROUP BY country))
WHERE rank <= 10
"""

_ROW_COLUMNS = (
    "order_id, dataset_id, order_date, ship_date, region, country, item_type, sales_channel, order_priority, "
    "units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit, received_at"
)
TOP_N_ROWS_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, {_ROW_COLUMNS} FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_revenue DESC, order_id, received_at) AS position
  FROM sales_records WHERE isfinite(total_revenue)) WHERE position <= 10
"""
BOTTOM_N_ROWS_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, {_ROW_COLUMNS} FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total_revenue ASC, order_id, received_at) AS position
  FROM sales_records WHERE isfinite(total_revenue)) WHERE position <= 10
"""

SORT_ROWS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY country ASC NULLS LAST, total_revenue DESC NULLS LAST, order_id, received_at) AS position,
       order_id, country, total_revenue, received_at
FROM sales_records
"""

TOP_N_GROUPS_SQL = f"""
SELECT dataset_id, CAST(rank AS INTEGER) AS rank, item_type, revenue FROM (
  SELECT dataset_id, item_type, revenue,
         ROW_NUMBER() OVER (PARTITION BY dataset_id ORDER BY revenue DESC NULLS LAST, item_type ASC NULLS LAST) AS rank
  FROM (SELECT dataset_id, item_type, SUM({_FINITE.format(c='total_revenue')}) AS revenue
        FROM sales_records GROUP BY dataset_id, item_type))
WHERE rank <= 3
"""

_DATED = f"(SELECT *, {_ISO.format(c='order_date')} AS d FROM sales_records) WHERE d IS NOT NULL"

DATE_GROUP_SQL = f"""
SELECT dataset_id, CAST(date_trunc('week', d) AS DATE) AS period_start,
       strftime(date_trunc('week', d), '%Y-%m-%d') AS period, COUNT(*) AS rows, SUM(units_sold) AS units
FROM {_DATED} GROUP BY ALL
"""

SALES_TIME_SERIES_SQL = f"""
SELECT dataset_id, period_start, strftime(period_start, '%Y-%m') AS period, {_KPI_OUT} FROM (
  SELECT dataset_id, CAST(date_trunc('month', d) AS DATE) AS period_start, {_KPI_SUMS}
  FROM {_DATED} GROUP BY ALL)
"""

GROWTH_RATE_SQL = f"""
SELECT dataset_id, period, value, previous_value,
       CASE WHEN previous_value <> 0 THEN (value - previous_value) / abs(previous_value) * 100 END AS growth_percent
FROM (
  SELECT dataset_id, strftime(q, '%Y') || '-Q' || quarter(q) AS period, value,
         LAG(value) OVER (PARTITION BY dataset_id ORDER BY q) AS previous_value,
         ROW_NUMBER() OVER (PARTITION BY dataset_id ORDER BY q) AS idx
  FROM (SELECT dataset_id, date_trunc('quarter', d) AS q, SUM({_FINITE.format(c='total_revenue')}) AS value
        FROM {_DATED} GROUP BY ALL))
WHERE idx > 1
"""

CUMULATIVE_SERIES_SQL = f"""
SELECT dataset_id, strftime(m, '%Y-%m') AS period, units,
       SUM(units) OVER (PARTITION BY dataset_id ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM (SELECT dataset_id, date_trunc('month', d) AS m, SUM(units_sold) AS units FROM {_DATED} GROUP BY ALL)
"""

PCT_CHANGE_SQL = f"""
SELECT dataset_id, strftime(m, '%Y-%m') AS period, value,
       CASE WHEN LAG(value) OVER w <> 0 THEN (value - LAG(value) OVER w) / LAG(value) OVER w * 100 END AS pct_change
FROM (SELECT dataset_id, date_trunc('month', d) AS m, SUM({_FINITE.format(c='total_revenue')}) AS value
      FROM {_DATED} GROUP BY ALL)
WINDOW w AS (PARTITION BY dataset_id ORDER BY m)
"""

_GROUPED_SUMS = ", ".join(
    [
        f"SUM({_FINITE.format(c='total_revenue')}) AS revenue",
        f"SUM({_FINITE.format(c='total_cost')}) AS cost",
        f"SUM({_FINITE.format(c='total_profit')}) AS profit0",
        "SUM(units_sold) AS units",
    ]
)
GROUPED_KPIS_SQL = " UNION ALL ".join(
    f"SELECT dataset_id, '{d}' AS dimension, group_value, {_KPI_OUT} FROM "
    f"(SELECT dataset_id, {d} AS group_value, {_GROUPED_SUMS} FROM sales_records GROUP BY dataset_id, {d})"
    for d in ("region", "country", "item_type", "sales_channel")
)

MISSING_ANALYSIS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS missing, "
    f"CASE WHEN COUNT(*) > 0 THEN round(100.0 * COUNT(*) FILTER (WHERE \"{c}\" IS NULL) / COUNT(*), 2) ELSE 0.0 END AS missing_percent "
    "FROM sales_records"
    for c in SALES_COLUMNS
)

DUPLICATE_ANALYSIS_SQL = """
SELECT dataset_id, SUM(copies) AS rows, COUNT(*) AS distinct_rows, SUM(copies) - COUNT(*) AS duplicate_rows
FROM (SELECT dataset_id, COUNT(*) AS copies FROM sales_records GROUP BY ALL) GROUP BY dataset_id
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(SALES_COLUMNS))

OUTLIER_SUMMARY_SQL = """
WITH v AS (SELECT dataset_id, total_revenue AS v FROM sales_records WHERE isfinite(total_revenue)),
q AS (SELECT dataset_id, COUNT(*) AS value_count, quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.75) AS q3 FROM v GROUP BY dataset_id),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.dataset_id, value_count, q1, q3, iqr, lower, upper,
       (SELECT COUNT(*) FROM v WHERE v.dataset_id = f.dataset_id AND (v.v < f.lower OR v.v > f.upper)) AS outlier_count
FROM f
"""

CORRELATION_SQL = """
SELECT dataset_id, COUNT(*) FILTER (WHERE ok) AS pairs,
       CASE WHEN COUNT(*) FILTER (WHERE ok) >= 2 AND var_pop(x) FILTER (WHERE ok) > 0 AND var_pop(y) FILTER (WHERE ok) > 0
            THEN corr(y, x) FILTER (WHERE ok) END AS correlation
FROM (SELECT dataset_id, CAST(units_sold AS DOUBLE) AS x, total_revenue AS y,
             units_sold IS NOT NULL AND isfinite(total_revenue) AS ok FROM sales_records)
GROUP BY dataset_id
"""

DATE_FIELD_STATS_SQL = " UNION ALL ".join(
    f"SELECT dataset_id, '{f}' AS date_field, COUNT(*) AS total, COUNT({_ISO.format(c=f)}) AS valid, "
    f"COUNT(*) - COUNT({_ISO.format(c=f)}) AS invalid, MIN({_ISO.format(c=f)}) AS min_date, MAX({_ISO.format(c=f)}) AS max_date "
    "FROM sales_records GROUP BY dataset_id"
    for f in ("order_date", "ship_date")
)
