"""Monthly series helpers: gap filling, year-over-year growth and the month spine.

The window functions here have no partition key on purpose: their input is
one row per calendar month (a few hundred rows for decades of data), so a
single ordered partition is the cheapest correct plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions import ratio

def one_month() -> Column:
    """A one-month step for ``sequence`` over dates."""
    return F.expr("INTERVAL 1 MONTH")


def fill_month_gaps(monthly: DataFrame, month_col: str, values: list[str]) -> DataFrame:
    """Insert 0-valued rows for months missing between the first and last month.

    ``monthly`` holds one row per month, keyed by the month's first day. Each
    row is expanded up to the month before its successor, so the series is
    filled in one pass without a second read of the input to find its bounds.
    """
    following = monthly.withColumn("_next", F.lead(month_col).over(Window.orderBy(month_col)))
    upto = F.coalesce(F.add_months("_next", -1), F.col(month_col))
    expanded = following.withColumn(
        "_month", F.explode(F.sequence(F.col(month_col), upto, one_month()))
    )
    same = F.col("_month") == F.col(month_col)
    return expanded.select(
        F.col("_month").alias(month_col),
        *[F.when(same, F.coalesce(F.col(v), F.lit(0))).otherwise(F.lit(0)).alias(v) for v in values],
    )


def year_over_year(series: DataFrame, month_col: str, value: str, out: str = "YoY") -> DataFrame:
    """(value - value 12 rows earlier) / value 12 rows earlier on a gap-free monthly series.

    The first twelve months have no row; a month where both values are 0 has
    no row; a zero base with a non-zero value gives a null growth.
    """
    previous = F.lag(value, 12).over(Window.orderBy(month_col))
    with_prev = series.withColumn("_prev", previous).where(F.col("_prev").isNotNull())
    both_zero = (F.col(value) == 0) & (F.col("_prev") == 0)
    return with_prev.where(~both_zero).select(
        month_col, ratio(F.col(value) - F.col("_prev"), F.col("_prev")).alias(out)
    )


def calendar_bounds(dim_date: DataFrame) -> tuple[Column, Column]:
    """First and last calendar Date as scalar subqueries (evaluated once per query)."""
    first = dim_date.select(F.min("Date")).scalar()
    last = dim_date.select(F.max("Date")).scalar()
    return first, last


def spine_bounds(dim_date: DataFrame) -> tuple[Column, Column]:
    """First days of the first and last month whose last day lies within the calendar."""
    first_day, last_day = calendar_bounds(dim_date)
    first = F.trunc(first_day, "month")
    last_start = F.trunc(last_day, "month")
    last = F.when(F.last_day(last_day) == last_day, last_start).otherwise(F.add_months(last_start, -1))
    return first, last


def month_spine(dim_date: DataFrame) -> DataFrame:
    """Every month whose last day lies within the calendar, numbered from 0.

    Columns MonthOffset and Month (the month's first day). A trailing partial
    month is left out; a calendar in which no month ends gives no rows.
    """
    first, last = spine_bounds(dim_date)
    # One calendar row carries the two bounds; the spine is generated from them, not scanned.
    bounds = dim_date.limit(1).select(first.alias("_first"), last.alias("_last"))
    months = F.when(
        F.col("_first") <= F.col("_last"), F.sequence("_first", "_last", one_month())
    ).otherwise(F.array().cast("array<date>"))
    return bounds.select(F.posexplode(months).alias("MonthOffset", "Month")).select(
        F.col("MonthOffset").cast("int"), "Month"
    )


def calendar_months(dim_date: DataFrame) -> DataFrame:
    """One row per month having at least one calendar day: MonthStart."""
    return dim_date.select(F.trunc("Date", "month").alias("MonthStart")).distinct()
