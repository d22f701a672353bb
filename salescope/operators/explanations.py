"""Where a change of revenue came from: the combinations of dimension values that carry it.

The search goes from single values to combinations of two, three and four. The change of a
combination can't exceed what its cells that moved the same way add up to, and that bound only
shrinks as more values are fixed. So a combination is looked at only if each
part of it could still explain the change.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import DIMENSIONS, finite, iso_date, month_label
from salescope.session import cut_lineage


def revenue_cells(sales: DataFrame, comparison: DataFrame) -> DataFrame:
    """Each dataset's change of revenue by all dimensions between the months that ``comparison`` names.

    ``change`` is the cell's own, ``total`` its dataset's; ``bound`` is what it adds in the direction of the total.
    """
    moved = comparison.where("metric = 'revenue' and absolute_change != 0").select(
        "dataset_id", "previous_period", "current_period", F.col("absolute_change").alias("total")
    )
    rows = sales.select("dataset_id", *DIMENSIONS, month_label(iso_date("order_date")).alias("month"), finite("total_revenue").alias("revenue"))
    sums = rows.where("month is not null and revenue is not null").groupBy("dataset_id", "month", *DIMENSIONS).agg(F.sum("revenue").alias("revenue"))
    sign = F.when(F.col("month") == F.col("current_period"), 1).when(F.col("month") == F.col("previous_period"), -1)
    cells = sums.join(moved, "dataset_id").withColumn("sign", sign).where("sign is not null").groupBy(
        "dataset_id", "total", F.col("current_period").alias("period"), *DIMENSIONS
    ).agg(F.sum(F.col("revenue") * F.col("sign")).alias("change"))
    return cells.withColumn("bound", F.greatest(F.col("change") * F.signum("total"), F.lit(0.0)))


def _same(columns: Iterable[str], a: DataFrame, b: DataFrame) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in columns])


def _of_level(fixed: tuple[str, ...]) -> list[Column]:
    """The level's name and its dimensions; those that it leaves free are null."""
    return [F.lit("+".join(fixed)).alias("level"), *(F.col(d) if d in fixed else F.lit(None).cast("string").alias(d) for d in DIMENSIONS)]


def explaining_combinations(cells: DataFrame, least_share: float = 10.0) -> DataFrame:
    """The most specific combinations of one to four values with at least ``least_share`` per cent of their dataset's change.

    Null is a value like any other; dimensions that a combination leaves free are null and not named in ``level``.
    """
    cells, least = cut_lineage(cells), F.abs("total") * least_share / 100
    live: dict[tuple[str, ...], DataFrame] = {}
    for n in range(1, len(DIMENSIONS) + 1):
        for fixed in combinations(DIMENSIONS, n):
            possible = cells
            for part in combinations(fixed, n - 1) if n > 1 else ():
                known = live[part].select("dataset_id", *part)
                possible = possible.join(known, _same(["dataset_id", *part], possible, known), "left_semi")
            sums = possible.groupBy("dataset_id", "total", "period", *fixed).agg(F.sum("change").alias("change"), F.sum("bound").alias("bound"))
            # The bound is let through a little below the limit, since sums of doubles depend on their order.
            live[fixed] = cut_lineage(sums.where(F.col("bound") >= least * (1 - 1e-9)))
    share = F.lit(100.0) * F.col("change") / F.col("total")
    found = cut_lineage(reduce(DataFrame.union, (
        part.select("dataset_id", *_of_level(fixed), "period", "change", share.alias("share")).where(F.col("share") >= least_share)
        for fixed, part in live.items()
    )))
    own = F.split("level", r"\+")
    parts = F.array(*(
        F.when((F.size(own) > len(part)) & (F.size(F.array_intersect(own, F.array(*map(F.lit, part)))) == len(part)), F.struct(*_of_level(part)))
        for part in live
    ))
    more_general = found.select("dataset_id", F.inline(F.array_compact(parts))).distinct()
    return found.join(more_general, _same(["dataset_id", "level", *DIMENSIONS], found, more_general), "left_anti")
