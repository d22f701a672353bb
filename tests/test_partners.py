"""Rows without a partner stay out of shuffles."""

from __future__ import annotations
from salescope.sources.tables import sales
from salescope.streaming.sales_streams import merge_into_current, read_current


def test_one_batch_of_current_orders_is_read_without_a_shuffle(spark, odd, scratch):
    rows = sales(spark, odd)
    merge_into_current(rows, f"{scratch}/current")
    current = read_current(spark, f"{scratch}/current")
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    assert current.count() == rows.select("order_id").distinct().count()
    merge_into_current(rows.where("order_id % 2 = 0"), f"{scratch}/current", 1)
    assert read_current(spark, f"{scratch}/current").count() == current.count()
