"""Comparing two deliveries of a table row by row.

Both deliveries are first counted by a hash of the row, which is short. Only rows whose hash the
deliveries don't hold equally often are then shuffled whole and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.partners import PLACES, with_possible_partner


def differing_rows(earlier: DataFrame, later: DataFrame, parts: int = PLACES) -> DataFrame:
    """Each distinct row that the deliveries don't hold equally often, with ``earlier_copies`` and ``later_copies``.

    Null equals null and NaN equals NaN; text has to match exactly. Both deliveries have the same columns.
    Rows fall into ``parts`` by their hash; a part is compared row by row if anything in it differs.
    """
    columns = earlier.columns
    both = earlier.select("*", F.lit(1).alias("_earlier"), F.lit(0).alias("_later")).unionByName(
        later.select("*", F.lit(0).alias("_earlier"), F.lit(1).alias("_later"))
    ).withColumn("_hash", F.xxhash64(*columns))
    differ = both.groupBy("_hash").agg(F.sum(F.col("_later") - F.col("_earlier")).alias("_more")).where("_more != 0")
    counted = with_possible_partner(both, differ, ["_hash"], parts).groupBy(*columns).agg(
        F.sum("_earlier").alias("earlier_copies"), F.sum("_later").alias("later_copies")
    )
    return counted.where("earlier_copies != later_copies")
