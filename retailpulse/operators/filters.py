"""Row filters: the report date range and value lists, subscription lines, active subscriptions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.model import Filters


def date_range_condition(filters: Filters, date_col: str = "Date") -> Column:
    """Date within [start, end], both inclusive; a null Date never qualifies.

    Unset bounds default to the calendar's own extent, which every calendar
    Date satisfies, so they reduce to "the Date is known".
    """
    cond = F.col(date_col).isNotNull()
    if filters.start is not None:
        cond = cond & (F.col(date_col) >= F.lit(filters.start))
    if filters.end is not None:
        cond = cond & (F.col(date_col) <= F.lit(filters.end))
    return cond


def within_dates(facts: DataFrame, calendar: DataFrame, filters: Filters) -> DataFrame:
    """The rows of a fact table whose DateKey lies between the first and last chosen day.

    The two keys are read from the calendar first (one row), so the scan gets
    them as plain values and skips the files and row groups outside of them.
    Days are still checked one by one when the calendar is joined.
    """
    if filters.start is None and filters.end is None:
        return facts
    days = calendar.where(date_range_condition(filters)).agg(F.min("DateKey"), F.max("DateKey")).first()
    return facts.where(F.col("DateKey").between(*days))


def _in_list(column: str, values: tuple[str, ...]) -> Column | None:
    # An empty list restricts nothing; isin([]) would keep nothing.
    return F.col(column).isin(list(values)) if values else None


def sales_filter(enriched: DataFrame, filters: Filters) -> DataFrame:
    """Keep enriched sales lines in the date range and the channel, country and segment lists.

    Matching is exact (case and spaces count) and null matches no list.
    Kept rows keep their multiplicity.
    """
    cond = date_range_condition(filters)
    for column, values in (
        ("ChannelName", filters.channels),
        ("Country", filters.countries),
        ("Segment", filters.segments),
    ):
        extra = _in_list(column, values)
        if extra is not None:
            cond = cond & extra
    return enriched.where(cond)


def web_filter(enriched_web: DataFrame, filters: Filters) -> DataFrame:
    """Keep web reports in the date range and channel list.

    Country and segment lists never apply to web traffic, which carries no
    customer.
    """
    cond = date_range_condition(filters)
    extra = _in_list("ChannelName", filters.channels)
    if extra is not None:
        cond = cond & extra
    return enriched_web.where(cond)


def subscription_lines(sales: DataFrame) -> DataFrame:
    """Sales lines flagged IsSubscription = 1; the product category plays no part."""
    return sales.where(F.col("IsSubscription") == 1)


def active_condition(as_of: Column | dt.date | str) -> Column:
    """StartDate <= as_of and (EndDate is null or EndDate >= as_of), on parsed dates."""
    day = as_of if isinstance(as_of, Column) else F.lit(_to_date(as_of))
    return (F.col("StartDate") <= day) & (F.col("EndDate").isNull() | (F.col("EndDate") >= day))


def subs_active_asof(parsed_subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Subscriptions active on ``as_of``; a null StartDate is never active."""
    return parsed_subscriptions.where(active_condition(as_of))


def _to_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
