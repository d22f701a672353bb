"""Shared steps of the corpus operators: written intermediate tables and numbered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from the written files, so a lost executor costs only
    its own tasks. Unlike a checkpoint the files are compressed by column.
    """
    path = work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: Sequence[Column], job: str, name: str) -> DataFrame:
    """Add ``name``, the 0-based place of each row in ``order`` over all rows.

    A distributed sort gives each row its place within its partition; one row
    per partition, the only part that is broadcast, holds what lies before it.
    """
    row_bits = F.lit((1 << 33) - 1)
    placed = df.orderBy(*order).withColumns(
        {"_sorted_part": F.spark_partition_id(), "_sorted_row": F.monotonically_increasing_id().bitwiseAND(row_bits)}
    )
    placed = stored(placed, job)
    before = Window.orderBy("_sorted_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_sorted_part").agg(F.count(F.lit(1)).alias("_sorted_rows"))
    parts = parts.select("_sorted_part", F.coalesce(F.sum("_sorted_rows").over(before), F.lit(0)).alias("_sorted_before"))
    return (
        placed.join(F.broadcast(parts), "_sorted_part")
        .withColumn(name, F.col("_sorted_before") + F.col("_sorted_row"))
        .drop("_sorted_part", "_sorted_row", "_sorted_before")
    )
