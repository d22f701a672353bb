"""Structured Streaming jobs over arriving sales rows, questions and answers.

Sources are file streams with declared schemas. Progress lives in each
query's checkpoint folder, so a stopped job resumes where it stopped. What a
batch writes lies in partitions or folders named by the batch: replaying it
after a failure rewrites them and never adds rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.columns import finite, iso_date, kpi_sums, month_label
from salescope.operators import faithfulness as fa
from salescope.operators import questions as q
from salescope.sources.tables import SALES_COLUMNS, SALES_SCHEMA, read_written

LATE_AFTER_DAYS = 30


def start(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType())])


def write_batch(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write a batch's rows into partitions of its own; a replay replaces them."""
    writer = rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch").parquet(path)


def ingest_sales(stream: DataFrame, bronze: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct sales row once to a bronze table partitioned by dataset.

    However late a row comes, it is compared with the rows already written.
    Repeats share their arrival time, so only the datasets and arrival times
    that a batch touches are read again. The first batch, often a long history,
    has nothing to be compared with; it is written in few files for each dataset.
    """
    schema = with_batch(SALES_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates()
        if batch_id == 0:
            write_batch(batch.hint("rebalance", "dataset_id"), bronze, batch_id, "dataset_id")
            return
        batch.persist()
        try:
            first, last = batch.agg(F.min("received_at"), F.max("received_at")).first()
            written = read_written(batch.sparkSession, bronze, schema).where(F.col("batch") < batch_id)
            if first is not None:
                written = written.where(F.col("received_at").isNull() | F.col("received_at").between(F.lit(first), F.lit(last)))
            same = [batch[c].eqNullSafe(written[c]) for c in SALES_COLUMNS]
            write_batch(batch.join(written, same, "left_anti"), bronze, batch_id, "dataset_id")
        finally:
            batch.unpersist()

    return start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    return read_written(spark, bronze, with_batch(SALES_SCHEMA)).select(*SALES_COLUMNS)


def latest_per_order(df: DataFrame) -> DataFrame:
    """One row per order id: the greatest ``received_at`` wins."""
    w = Window.partitionBy("order_id").orderBy(F.col("received_at").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_into_current(updates: DataFrame, current: str, batch_id: int = 0) -> None:
    """Add a batch's latest version of each order to the table of versions at ``current``.

    A batch writes only its own rows. ``read_current`` takes the latest version
    of each order, so an older one that arrives later never wins, and merging
    the same batch again changes nothing.
    """
    write_batch(latest_per_order(updates.select(*SALES_COLUMNS)), current, batch_id)


def read_current(spark: SparkSession, current: str) -> DataFrame:
    """One row per order: its latest version over all batches.

    A batch holds each order once, so a single one is read as it is.
    """
    written = read_written(spark, current, with_batch(SALES_SCHEMA))
    first, last = written.agg(F.min("batch"), F.max("batch")).first()
    rows = written.select(*SALES_COLUMNS)
    return rows if first == last else latest_per_order(rows)


def compact_current(spark: SparkSession, current: str, compacted: str) -> None:
    """Write the latest versions as one batch of a new table, from which later reads and merges go on."""
    merge_into_current(read_current(spark, current), compacted, -1)


def upsert_sales(stream: DataFrame, current: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(batch, current, batch_id)

    return start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def kpi_totals_stream(stream: DataFrame, totals: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running per-dataset KPI sums; the small totals table is replaced each batch."""
    agg = stream.groupBy("dataset_id").agg(*kpi_sums())

    def write(batch: DataFrame, _id: int) -> None:
        batch.write.mode("overwrite").parquet(totals)

    writer = agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, available_now)


def monthly_revenue_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Monthly on-time revenue per dataset; late rows set aside; closed months emitted once.

    A row is late when it arrives 30 days or more after the end of its order
    month. Each batch writes its late rows and its partial sums under its
    batch id; a month is closed (written to ``closed``) once the arrival
    clock -- the latest ``received_at`` seen -- has passed its deadline.
    """
    d = iso_date("order_date")
    rows = stream.withColumn("_d", d).filter(F.col("_d").isNotNull())
    deadline = F.date_add(F.add_months(F.trunc("_d", "month"), 1), LATE_AFTER_DAYS).cast("timestamp_ntz")
    tagged = rows.withColumn("_deadline", deadline).withColumn("_late", F.col("received_at") >= F.col("_deadline"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.filter("_late").select(*SALES_COLUMNS).write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
        partial = batch.groupBy("dataset_id", F.trunc("_d", "month").alias("month"), "_deadline").agg(
            F.count_if(~F.col("_late")).alias("on_time_rows"),
            F.count_if(F.col("_late")).alias("late_rows"),
            F.sum(F.when(~F.col("_late"), finite("total_revenue"))).alias("revenue"),
            F.max("received_at").alias("clock"),
        )
        partial.write.mode("overwrite").parquet(f"{out}/partials/batch={batch_id}")
        totals = monthly_totals(spark.read.parquet(f"{out}/partials"))
        clock = spark.read.parquet(f"{out}/partials").agg(F.max("clock")).first()[0]
        try:
            done = spark.read.parquet(f"{out}/closed").filter(F.col("batch") < batch_id).select("dataset_id", "period")
        except Exception:  # nothing closed yet
            done = None
        closing = totals.filter(F.col("_deadline") <= F.lit(clock))
        if done is not None:
            closing = closing.join(done, ["dataset_id", "period"], "left_anti")
        closing.drop("_deadline").write.mode("overwrite").parquet(f"{out}/closed/batch={batch_id}")

    writer = tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, available_now)


def monthly_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("dataset_id", "month", "_deadline").agg(
        F.sum("on_time_rows").alias("on_time_rows"), F.sum("late_rows").alias("late_rows"), F.sum("revenue").alias("revenue")
    ).select("dataset_id", month_label("month").alias("period"), "on_time_rows", "late_rows", "revenue", "_deadline")


def classify_questions_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Classify each question once, however late it or a repeat of it arrives."""
    known = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("batch", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        done = read_written(batch.sparkSession, out, known).where(F.col("batch") < batch_id).select("question_id")
        new = batch.dropDuplicates(["question_id"]).join(done, "question_id", "left_anti")
        write_batch(q.classify(q.question_features(new)).select(*q.CLASSIFY_COLUMNS), out, batch_id)

    return start(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def answer_checks_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Faithfulness verdicts appended per batch under the batch id (replay-safe)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        fa.verdicts(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start(writer, available_now)
