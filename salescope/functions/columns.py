"""Column expressions shared by every job.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation and never leave
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical metric order used by KPI blocks and insights.
KPI_METRICS = ("revenue", "cost", "profit", "units", "margin")

# Business dimensions of the sales table, in the order reports use them.
DIMENSIONS = ("region", "country", "item_type", "sales_channel")

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number; null for null, NaN and +/-Infinity."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def is_nonfinite(c: str | Column) -> Column:
    """True for NaN and +/-Infinity, false for finite values and null."""
    c = col(c)
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(False))


def iso_date(c: str | Column) -> Column:
    """Parse text written exactly as an ISO calendar date ``YYYY-MM-DD``.

    Anything else, including impossible dates such as ``2023-02-30``, blank
    text and other layouts, becomes null. ``try_to_date`` never raises under
    ANSI mode.
    """
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def safe_ratio_pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den; null when either side is null or den is 0."""
    num, den = col(num), col(den)
    return F.when(den != 0, F.lit(100.0) * num / den)


def derived_profit(revenue: str | Column, cost: str | Column, profit: str | Column) -> Column:
    """Profit as summed; revenue - cost only when profit is null and both exist."""
    return F.coalesce(col(profit), col(revenue) - col(cost))


def margin(revenue: str | Column, profit: str | Column) -> Column:
    """100 * profit / revenue; null when revenue is null or 0, or profit is null."""
    return safe_ratio_pct(profit, revenue)


def kpi_sums(revenue="total_revenue", cost="total_cost", profit="total_profit", units="units_sold"):
    """Aggregate expressions for the four summed KPIs over raw sales columns."""
    return [
        F.sum(finite(revenue)).alias("revenue"),
        F.sum(finite(cost)).alias("cost"),
        F.sum(finite(profit)).alias("profit"),
        F.sum(col(units)).alias("units"),
    ]


def kpi_columns() -> list[Column]:
    """Final KPI columns after ``kpi_sums``: derived profit and margin."""
    profit = derived_profit("revenue", "cost", "profit")
    return [
        F.col("revenue").cast("double").alias("revenue"),
        F.col("cost").cast("double").alias("cost"),
        profit.cast("double").alias("profit"),
        F.col("units").cast("bigint").alias("units"),
        margin(F.col("revenue"), profit).cast("double").alias("margin"),
    ]


def month_label(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM")


def quarter_label(d: str | Column) -> Column:
    d = col(d)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def period_start(d: str | Column, granularity: str | Column) -> Column:
    """First day of the period holding ``d`` for a granularity name.

    Works with a literal granularity or a per-row column (report requests
    carry their own granularity).
    """
    d, g = col(d), F.lit(granularity) if isinstance(granularity, str) else granularity
    return (
        F.when(g == "daily", d)
        .when(g == "weekly", F.to_date(F.date_trunc("week", d)))
        .when(g == "monthly", F.trunc(d, "month"))
        .when(g == "quarterly", F.trunc(d, "quarter"))
        .when(g == "yearly", F.trunc(d, "year"))
    )


def period_label(start: str | Column, granularity: str | Column) -> Column:
    s, g = col(start), F.lit(granularity) if isinstance(granularity, str) else granularity
    return (
        F.when(g.isin("daily", "weekly"), F.date_format(s, "yyyy-MM-dd"))
        .when(g == "monthly", month_label(s))
        .when(g == "quarterly", quarter_label(s))
        .when(g == "yearly", F.year(s).cast("string"))
    )


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is null (not an error) for zero variance."""
    x, y = col(x), col(y)
    den = F.sqrt(F.var_pop(x)) * F.sqrt(F.var_pop(y))
    return F.when(F.count(x) >= 2, F.try_divide(F.covar_pop(x, y), den))
