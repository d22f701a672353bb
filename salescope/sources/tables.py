"""Reading the service's raw tables.

Every table is one Parquet dataset named ``<root>/<table>.parquet``. Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters into the
Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("order_priority", T.StringType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("total_profit", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SALES_COLUMNS = tuple(f.name for f in SALES_SCHEMA.fields)

FACT_TYPE = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("period", T.StringType()),
    ]
)

ANSWERS_SCHEMA = T.StructType(
    [
        T.StructField("answer_id", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("produced_at", T.TimestampNTZType()),
        T.StructField("mode", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("facts", T.ArrayType(FACT_TYPE)),
        T.StructField("evidence_values", T.ArrayType(T.DoubleType())),
    ]
)

QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
        T.StructField("intent_label", T.StringType()),
    ]
)

SCHEMAS = {"sales_records": SALES_SCHEMA, "answers": ANSWERS_SCHEMA, "questions": QUESTIONS_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_records")


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    A table is one file or a folder of part files named ``<name>*.parquet``
    below ``root``. Files that match later become later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that a job is filling; empty as long as nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
