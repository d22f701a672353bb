"""Streaming jobs run to completion over the tables below ``root``.

Each call runs the stream with an available-now trigger in a fresh folder
below the session's checkpoint root and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.columns import kpi_columns
from salescope.session import work_dir
from salescope.sources.tables import read_stream, sales
from salescope.streaming import sales_cube as cube
from salescope.streaming import sales_streams as st


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sales_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "sales_bronze")
    _run(st.ingest_sales(read_stream(spark, root, "sales_records"), f"{base}/table", f"{base}/_progress"))
    return st.read_bronze(spark, f"{base}/table")


def sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole sales table into a fresh current table (batch upsert)."""
    base = work_dir(spark, "sales_current")
    st.merge_into_current(sales(spark, root), f"{base}/table")
    return st.read_current(spark, f"{base}/table")


def streaming_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "sales_current_stream")
    _run(st.upsert_sales(read_stream(spark, root, "sales_records"), f"{base}/table", f"{base}/_progress"))
    return st.read_current(spark, f"{base}/table")


def monthly_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Keep current sales by dataset, month and all dimensions while rows arrive."""
    base = work_dir(spark, "sales_cube")
    stream = read_stream(spark, root, "sales_records")
    _run(cube.cube_stream(stream, f"{base}/orders", f"{base}/cube", f"{base}/_progress"))
    return cube.read_cube(spark, f"{base}/cube")


def streaming_kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "kpi_totals_stream")
    _run(st.kpi_totals_stream(read_stream(spark, root, "sales_records"), f"{base}/table", f"{base}/_progress"))
    return spark.read.parquet(f"{base}/table").select("dataset_id", *kpi_columns())


def streaming_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "monthly_revenue_stream")
    _run(st.monthly_revenue_stream(read_stream(spark, root, "sales_records"), f"{base}/out", f"{base}/_progress"))
    return st.monthly_totals(spark.read.parquet(f"{base}/out/partials")).drop("_deadline")


def streaming_question_classification(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "question_stream")
    _run(st.classify_questions_stream(read_stream(spark, root, "questions"), f"{base}/table", f"{base}/_progress"))
    return spark.read.parquet(f"{base}/table").drop("batch")


def streaming_answer_checks(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "answer_check_stream")
    _run(st.answer_checks_stream(read_stream(spark, root, "answers"), f"{base}/verdicts", f"{base}/_progress"))
    return spark.read.parquet(f"{base}/verdicts").select("answer_id", "valid", "reasons")


# Reference SQL (DuckDB dialect) for the cube, used by the tests.
MONTHLY_SALES_CUBE_SQL = """
SELECT dataset_id,
       CAST(date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END) AS DATE) AS month,
       region, country, item_type, sales_channel, count(*) AS orders,
       sum(CASE WHEN isfinite(total_revenue) THEN total_revenue END) AS revenue,
       sum(CASE WHEN isfinite(total_cost) THEN total_cost END) AS cost,
       sum(CASE WHEN isfinite(total_profit) THEN total_profit END) AS profit, CAST(sum(units_sold) AS BIGINT) AS units
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) AS n FROM sales_records) WHERE n = 1 GROUP BY ALL
"""
