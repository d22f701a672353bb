"""Streams that get their files out of order, with repeats and a stop in between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salescope.plans.streams import MONTHLY_SALES_CUBE_SQL
from salescope.sources.tables import SALES_COLUMNS, read_stream, sales
from salescope.streaming import sales_cube as cube
from salescope.streaming import sales_streams as st
from tests.frames import assert_same, duck


def feed(rows, order: str, folder: str, pieces: int) -> list[str]:
    """``rows`` as ``pieces`` tables below ``folder`` by quantiles of ``order``, the newest first and each with a repeated row."""
    cuts = rows.select(F.unix_micros(F.col(order).cast("timestamp")).alias("t")).approxQuantile("t", [i / pieces for i in range(pieces + 1)], 0.0)
    time, paths = F.unix_micros(F.col(order).cast("timestamp")), []
    for i in reversed(range(pieces)):
        part = rows.where((time >= cuts[i]) & ((time < cuts[i + 1]) if i < pieces - 1 else F.lit(True)))
        part = part.union(rows.orderBy(order).limit(3)).coalesce(1)
        paths.append(f"{folder}/part{i}.parquet")
        part.write.parquet(paths[-1])
    return paths


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_and_upsert_keep_late_rows(spark, sf0001, scratch):
    rows = sales(spark, sf0001)
    paths = feed(rows, "received_at", scratch, 4)
    root = f"{scratch}/in"
    os.mkdir(root)
    for i, half in enumerate((paths[:2], paths[2:])):  # the second half comes after a restart
        for path in half:
            os.rename(path, f"{root}/sales_records_{os.path.basename(path)}")
        run(st.ingest_sales(read_stream(spark, root, "sales_records", 1), f"{scratch}/bronze", f"{scratch}/a"))
        run(st.upsert_sales(read_stream(spark, root, "sales_records", 1), f"{scratch}/current", f"{scratch}/b"))
    bronze = st.read_bronze(spark, f"{scratch}/bronze")
    want = rows.select(*SALES_COLUMNS).distinct()
    assert bronze.count() == want.count() and bronze.exceptAll(want).count() == 0
    current = st.read_current(spark, f"{scratch}/current")
    latest = {r.order_id: r.t for r in rows.groupBy("order_id").agg(F.max("received_at").alias("t")).collect()}
    assert {r.order_id: r.received_at for r in current.select("order_id", "received_at").collect()} == latest
    assert current.count() == len(latest)
    st.compact_current(spark, f"{scratch}/current", f"{scratch}/compacted")
    assert st.read_current(spark, f"{scratch}/compacted").exceptAll(current).count() == 0


def test_first_batch_is_written_without_a_comparison(spark, sf0001, scratch, monkeypatch):
    some = sales(spark, sf0001).select(*SALES_COLUMNS).limit(20)
    odd = some.limit(1).withColumns({c: F.lit(None).cast(some.schema[c].dataType) for c in SALES_COLUMNS})
    odd = odd.union(odd.withColumn("total_revenue", F.lit(float("nan"))))
    root, plans = f"{scratch}/in", []
    os.mkdir(root)

    def write_batch(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *args)

    write = st.write_batch
    monkeypatch.setattr(st, "write_batch", write_batch)
    for i, rows in enumerate((some.limit(10).union(odd).union(odd), some.union(odd))):
        rows.coalesce(1).write.parquet(f"{scratch}/part{i}")
        os.rename(f"{scratch}/part{i}", f"{root}/sales_records_{i}.parquet")
        run(st.ingest_sales(read_stream(spark, root, "sales_records"), f"{scratch}/bronze", f"{scratch}/a"))
    assert "Join" not in plans[0] and "InMemory" not in plans[0] and "Join" in plans[1]
    want = some.union(odd).distinct()
    bronze = st.read_bronze(spark, f"{scratch}/bronze")
    assert bronze.count() == want.count() and bronze.exceptAll(want).count() == 0


def test_late_questions_are_classified_once(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/questions.parquet")
    root = f"{scratch}/in"
    os.mkdir(root)
    for path in feed(rows, "asked_at", scratch, 4):
        os.rename(path, f"{root}/questions_{os.path.basename(path)}")
        run(st.classify_questions_stream(read_stream(spark, root, "questions"), f"{scratch}/out", f"{scratch}/c"))
    found = [r.question_id for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert len(found) == len(set(found)) and set(found) == {r.question_id for r in rows.collect()}


def test_cube_follows_corrections_in_any_order(spark, odd, scratch):
    want = duck(odd, MONTHLY_SALES_CUBE_SQL)
    batches = [spark.read.parquet(p) for p in feed(sales(spark, odd), "received_at", scratch, 3)]
    for i in (0, 1, 2, 1):  # the second one runs again
        cube.update_cube(batches[i], f"{scratch}/orders", f"{scratch}/cube", i)
    assert_same(cube.read_cube(spark, f"{scratch}/cube"), want)


def test_cube_drops_a_group_that_its_only_order_leaves(spark, sf0001, scratch):
    first = sales(spark, sf0001).limit(1)
    moved = first.withColumns({"region": F.lit(None).cast("string"), "received_at": F.expr("received_at + interval 1 day")})
    for i, batch in enumerate((first, moved)):
        cube.update_cube(batch, f"{scratch}/orders", f"{scratch}/cube", i)
    assert [(r.region, r.orders) for r in cube.read_cube(spark, f"{scratch}/cube").collect()] == [(None, 1)]


def test_cube_reads_its_orders_once_for_a_batch(spark, sf0001, scratch, monkeypatch):
    one = sales(spark, sf0001).limit(1).withColumns({"order_id": F.lit(1).cast("long"), "region": F.lit("a"), "total_revenue": F.lit(5.0)})
    nobody = one.withColumn("order_id", F.lit(None).cast("long"))
    first = one.union(one).union(one.withColumn("order_id", F.lit(2).cast("long"))).union(one.withColumns({"order_id": F.lit(3).cast("long"), "region": F.lit("b")}))
    later = first.where("order_id < 3").withColumns({"total_revenue": F.lit(float("nan")), "received_at": F.expr("received_at + interval 1 day")})
    plans = []

    def write_batch(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *args)

    write = cube.write_batch
    monkeypatch.setattr(cube, "write_batch", write_batch)
    for i, batch in enumerate((first.union(nobody), later.union(nobody), first.limit(0))):
        cube.update_cube(batch, f"{scratch}/orders", f"{scratch}/cube", i)
    assert [plan.count("FileScan parquet") for plan in plans] == [1, 1, 1]
    found = {(r.region, r.orders, r.revenue) for r in cube.read_cube(spark, f"{scratch}/cube").collect()}
    assert found == {("a", 2, None), ("b", 1, 5.0)}  # rows without an order id belong to no order
    written = spark.read.parquet(f"{scratch}/cube").select("region", "batch").collect()
    assert sorted((r.region, r.batch) for r in written) == [("a", 0), ("a", 1), ("b", 0)]
