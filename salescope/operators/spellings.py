"""One spelling for dimension values that differ only in case or white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import DIMENSIONS


def tidied(text: Column) -> Column:
    """``text`` without white space of any kind at its ends and with one blank for each run within."""
    return F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def clean_values(sales: DataFrame) -> DataFrame:
    """Every raw value of each dimension, its number of rows and the commonest tidy spelling of the same value.

    Of equally common spellings the first in code-point order counts. A value of white
    space alone has no clean value. Null values have no row.
    """
    counts = sales.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("rows"))
    values = F.inline(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("raw_value")) for d in DIMENSIONS)))
    raw = counts.select(values, "rows").where("raw_value is not null").groupBy("dimension", "raw_value").agg(F.sum("rows").alias("rows"))
    raw = raw.withColumn("tidy", tidied(F.col("raw_value"))).withColumn("same", F.lower("tidy"))
    spelt = raw.groupBy("dimension", "same", "tidy").agg(F.sum("rows").alias("n"))
    best = spelt.groupBy("dimension", "same").agg(F.min(F.struct(-F.col("n"), "tidy"))["tidy"].alias("best"))
    return raw.join(best, ["dimension", "same"]).select("dimension", "raw_value", F.nullif("best", F.lit("")).alias("clean_value"), "rows")


def with_clean_values(sales: DataFrame, values: DataFrame) -> DataFrame:
    """``sales`` with the clean value of each dimension in place of the raw one.

    Whole combinations of values are replaced at once, so rows are joined a single time.
    """
    combinations = sales.select(*DIMENSIONS).distinct()
    for d in DIMENSIONS:
        own = values.where(F.col("dimension") == d).select(F.col("raw_value").alias(d), F.col("clean_value").alias(f"_{d}"))
        combinations = combinations.join(own, d, "left")
    known = combinations.withColumnsRenamed({d: f"_raw_{d}" for d in DIMENSIONS})
    same = [sales[d].eqNullSafe(known[f"_raw_{d}"]) for d in DIMENSIONS]
    return sales.join(known, same, "left").select(*(F.col(f"_{c}").alias(c) if c in DIMENSIONS else sales[c] for c in sales.columns))
