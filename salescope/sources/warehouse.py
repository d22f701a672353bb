"""One flat sales table from a warehouse's tables of orders, lines, parts, customers and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import finite


def flat_sales(lines: DataFrame, orders: DataFrame, parts: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """One row for each order line; what a missing or unknown key should have given is null.

    Customers are placed before orders are joined, so the lines take part in two joins only.
    """
    places = nations.join(regions, nations["n_regionkey"] == regions["r_regionkey"], "left").select("n_nationkey", "n_name", "r_name")
    buyers = customers.join(places, customers["c_nationkey"] == places["n_nationkey"], "left").select("c_custkey", "c_mktsegment", "n_name", "r_name")
    sold = orders.select("o_orderkey", "o_custkey", "o_orderdate").join(buyers, F.col("o_custkey") == F.col("c_custkey"), "left")
    rows = lines.join(sold, F.col("l_orderkey") == F.col("o_orderkey"), "left").join(
        parts.select("p_partkey", "p_type", "p_retailprice"), F.col("l_partkey") == F.col("p_partkey"), "left"
    )
    units = finite("l_quantity")
    revenue = finite(finite("l_extendedprice") * (1 - finite("l_discount")))
    cost = finite(units * finite("p_retailprice"))
    return rows.select(
        F.col("l_orderkey").alias("order_id"), F.col("l_linenumber").alias("line_number"), F.to_date("o_orderdate").alias("order_date"),
        F.to_date("l_shipdate").alias("ship_date"), F.col("r_name").alias("region"), F.col("n_name").alias("country"),
        F.col("p_type").alias("item_type"), F.col("c_mktsegment").alias("sales_channel"), units.alias("units"),
        revenue.alias("revenue"), cost.alias("cost"), finite(revenue - cost).alias("profit"),
    )
