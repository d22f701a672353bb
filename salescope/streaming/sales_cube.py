"""A summary of current sales by dataset, month and all dimensions, kept up to date batch by batch.

The cube is stored as versions of its groups, and readers take the newest one.
A batch reads the versions of all orders once, and writes only the groups again
that its orders are in or were in before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.columns import DIMENSIONS, iso_date, kpi_sums
from salescope.sources.tables import SALES_SCHEMA, read_written
from salescope.streaming.sales_streams import merge_into_current, start, with_batch, write_batch

GROUP = ("dataset_id", "month", *DIMENSIONS)
AMOUNTS = ("orders", "revenue", "cost", "profit", "units")
CUBE_TYPES = (
    T.LongType(), T.DateType(), *[T.StringType() for _ in DIMENSIONS],
    T.LongType(), T.DoubleType(), T.DoubleType(), T.DoubleType(), T.LongType(),
)
CUBE_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in zip((*GROUP, *AMOUNTS), CUBE_TYPES, strict=True)])


def update_cube(batch: DataFrame, current: str, cube: str, batch_id: int) -> None:
    """Merge a batch into the orders at ``current`` and bring the cube up to date.

    An order that moves leaves its old group, which is summed again, too. A group
    left empty is written with 0 orders. The same batch again changes nothing.
    """
    merge_into_current(batch, current, batch_id)
    versions = read_written(batch.sparkSession, current, with_batch(SALES_SCHEMA)).where("order_id is not null")
    versions = versions.withColumn("month", F.trunc(iso_date("order_date"), "month"))
    # One pass finds the newest version of each order and the groups that the batch's orders are or were in.
    newest_first = Window.partitionBy("order_id").orderBy(F.col("received_at").desc())
    whole = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = versions.withColumns({
        "_now": F.row_number().over(newest_first) == 1, "_touched": F.max(F.col("batch") == batch_id).over(whole)
    })
    amounts = (F.when(F.col("_now"), F.col(c)) for c in ("total_revenue", "total_cost", "total_profit", "units_sold"))
    sums = marked.groupBy(*GROUP).agg(F.count_if("_now").alias("orders"), *kpi_sums(*amounts), F.max("_touched").alias("_touched"))
    write_batch(sums.where("_touched").select(*GROUP, *AMOUNTS), cube, batch_id)


def read_cube(spark: SparkSession, cube: str) -> DataFrame:
    """The newest version of each group that has orders."""
    versions = read_written(spark, cube, with_batch(CUBE_SCHEMA))
    newest = versions.groupBy(*GROUP).agg(*(F.max_by(a, "batch").alias(a) for a in AMOUNTS))
    return newest.where("orders > 0")


def cube_stream(stream: DataFrame, current: str, cube: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        update_cube(batch, current, cube, batch_id)

    return start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)
