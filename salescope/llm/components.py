"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``links`` (columns ``a`` and ``b``), as (``node``, ``component``).

    Each round points every node at the smallest node among its neighbours and
    links those neighbours to it, first the larger ones, then the smaller ones.
    Chains halve each round, so few rounds are needed; a round's links are
    written, not collected. Links of a node with itself give no neighbours.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smallest.select("a", F.col("least").alias("b"))
        )
        links = stored(smaller.where("a != b").distinct(), "links")
        # A star forest keeps its links; equal sums of hashes in two rounds mean equal links.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
