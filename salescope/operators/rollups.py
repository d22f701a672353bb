"""KPIs of every combination of dimensions, each level summed from the level below it.

Raw rows are read once, for the finest level. A coarser level is summed from the smallest
finished level that has all its columns, so the work of fifteen further levels
depends on the number of groups and not on the number of rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import DIMENSIONS, kpi_columns, kpi_sums
from salescope.session import stored_table

SUMS = ("rows", "revenue", "cost", "profit", "units")


def level_name(columns: tuple[str, ...]) -> str:
    return "+".join(columns)


def _level(sums: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One level in the layout of all: the columns that it doesn't have are null."""
    return sums.select("dataset_id", F.lit(level_name(columns)).alias("level"), *(
        F.col(d) if d in columns else F.lit(None).cast("string").alias(d) for d in DIMENSIONS
    ), *SUMS)


def sales_rollups(sales: DataFrame) -> DataFrame:
    """Rows and KPIs per dataset for each subset of the dimensions, '' being the whole dataset.

    Null is a value of its own; the columns outside a level are null too. Profit is derived
    only where no row of a group states it.
    """
    finest = sales.groupBy("dataset_id", *DIMENSIONS).agg(F.count(F.lit(1)).alias("rows"), *kpi_sums())
    done = [stored_table(_level(finest, DIMENSIONS), "rollup-4")]
    sizes = {DIMENSIONS: 0}
    for n in reversed(range(len(DIMENSIONS))):
        levels = []
        for columns in combinations(DIMENSIONS, n):
            parent = min((p for p in sizes if set(columns) < set(p)), key=sizes.__getitem__)
            rows = done[-1].where(F.col("level") == level_name(parent))
            levels.append(_level(rows.groupBy("dataset_id", *columns).agg(*(F.sum(s).alias(s) for s in SUMS)), columns))
        done.append(stored_table(reduce(DataFrame.union, levels), f"rollup-{n}"))
        found = {r.level: r["count"] for r in done[-1].groupBy("level").count().collect()}
        sizes = {columns: found.get(level_name(columns), 0) for columns in combinations(DIMENSIONS, n)}
    return reduce(DataFrame.union, done).select("dataset_id", "level", *DIMENSIONS, "rows", *kpi_columns())
