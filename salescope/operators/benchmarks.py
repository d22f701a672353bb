"""A dataset's margin and sales mix for each item type, beside those of other datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import safe_ratio_pct
from salescope.sources.uploads import stripped


def with_median_of_others(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the median of ``value`` over the other rows of each ``group``; nulls don't count.

    Leaving a row out moves the middle by one place at most, so a group keeps only the few
    values around its middle.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(value))
    number = F.count(F.lit(1)).over(Window.partitionBy(group))
    ranked = df.where(F.col(value).isNotNull()).select(group, value, place.alias("_place"), number.alias("_n"))
    middle = ranked.where(F.abs(F.col("_place") * 2 - F.col("_n") - 1) <= 3).groupBy(group).agg(
        F.first("_n").alias("_n"), F.map_from_entries(F.collect_list(F.struct("_place", value))).alias("_middle")
    )
    own = F.count(value).over(Window.partitionBy(group).orderBy(F.col(value).asc_nulls_last(), "dataset_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = df.withColumn("_own", F.when(F.col(value).isNotNull(), own)).join(middle, group, "left")
    others = F.col("_n") - F.col("_own").isNotNull().cast("int")

    def at(place: Column) -> Column:
        return F.col("_middle")[(place + F.coalesce(place >= F.col("_own"), F.lit(False)).cast("int")).cast("int")]

    median = (at(F.floor((others + 1) / 2)) + at(F.floor(others / 2) + 1)) / 2
    return placed.withColumn(name, F.when(others > 0, median)).drop("_own", "_n", "_middle")


def item_benchmarks(rows: DataFrame) -> DataFrame:
    """Margin and share of sales per dataset and item type of canonical ``rows``, with the medians of its peers.

    Peers are the other datasets that sell the item type; each weighs the same. Item types
    are compared in lower case without white space around them.
    """
    item = F.lower(stripped(F.col("item_type")))
    sums = rows.where("revenue is not null and cost is not null").select("dataset_id", item.alias("item_type"), "revenue", "cost").where(
        "item_type != ''"
    ).groupBy("dataset_id", "item_type").agg(F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"))
    whole = F.sum("revenue").over(Window.partitionBy("dataset_id"))
    peers = F.count(F.lit(1)).over(Window.partitionBy("item_type")) - 1
    own = sums.select(
        "dataset_id", "item_type", safe_ratio_pct(F.col("revenue") - F.col("cost"), "revenue").alias("margin"),
        safe_ratio_pct(F.col("revenue"), whole).alias("share"), peers.cast("int").alias("peers"),
    )
    compared = with_median_of_others(own, "item_type", "margin", "peer_margin")
    return with_median_of_others(compared, "item_type", "share", "peer_share").select(
        "dataset_id", "item_type", "margin", "share", "peers", "peer_margin", "peer_share"
    )
