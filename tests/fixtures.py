"""A tiny star schema with hand-derived answers.

All rows are made up for the tests. The calendar runs from 2023-01-01 to
2024-03-15. The sales lines cover a year-over-year base, gaps between
months, a what-if floor, an unknown product, a null discount that still
carries cost, and a line dated after the calendar. The subscriptions cover
open ends, rows versus customers, an end month that still counts as
retained, an unparseable end date, and a start after the as-of day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from retailpulse.model import TABLE_SCHEMAS, StarSchema


def _days(start: dt.date, end: dt.date):
    day = start
    while day <= end:
        yield day
        day += dt.timedelta(days=1)


def key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def edge_star(spark: SparkSession) -> StarSchema:
    first = dt.date(2023, 1, 1)
    dates = [
        (key(d), d, d.year, d.month, (d.year - 2023) * 12 + d.month - 1)
        for d in _days(first, dt.date(2024, 3, 15))
    ]
    geo = [(1, "Americas", "Canada", "CA")]
    channels = [(1, "Store", "Offline"), (2, "Search", "Paid")]
    products = [
        (1, "Phone", "Electronics", "Phones", D("100"), D("60"), None),
        (2, "Pan", "Home", "Kitchen", D("50"), D("20"), None),
        (3, "Basic", "Subscription", "Plan", D("30"), D("12"), "Basic"),
    ]
    stamp = dt.datetime(2024, 1, 1)
    customers = [
        (1, "Americas", "Canada", "Consumer", stamp),
        (2, "EMEA", "France", "SMB", stamp),
        (3, "APAC", "Japan", "Consumer", stamp),
    ]
    sales_rows = [
        (20230110, 1, 1, 1, 2, D("100"), D("0.10"), D("60"), 0),
        (20230315, 3, 1, 2, 1, D("30"), D("0"), D("12"), 1),
        (20240105, 1, 2, 1, 3, D("100"), D("0.10"), D("60"), 0),
        (20240120, 3, 1, 2, 2, D("30"), D("0"), D("12"), 1),
        (20240210, 2, 2, 3, 1, D("50"), D("0.90"), D("20"), 0),
        (20240211, 99, 2, 3, 1, D("40"), D("0"), D("10"), 0),
        (20240212, 2, 1, 1, 1, D("50"), None, D("20"), 0),
        (20250101, 1, 1, 1, 1, D("100"), D("0"), D("60"), 0),
    ]
    sales = [
        (i + 1, 1000 + i, 1, dk, p, ch, cu, q, price, disc, cost, sub, stamp)
        for i, (dk, p, ch, cu, q, price, disc, cost, sub) in enumerate(sales_rows)
    ]
    web = [
        (20240105, 2, 10, 100, 5, D("90"), stamp),
        (20240120, 1, 11, 50, 2, D("0"), stamp),
        (20240301, 2, 10, 50, 1, D("10"), stamp),
    ]
    budget = [(20240101, "Electronics", 2, D("300"), None), (20240101, "Home", 1, D("80"), None)]
    subs = [
        (1, 1, 3, "2023-01-10", None),
        (2, 1, 3, "2023-01-20", "2023-02-01"),
        (3, 2, 3, "2023-03-15", "2024-03-15"),
        (4, 3, 3, "2023-03-01", "not a date"),
        (5, 3, 3, "2024-03-20", None),
    ]
    rows = {
        "dim_date": dates,
        "dim_geo": geo,
        "dim_channel": channels,
        "dim_product": products,
        "dim_customer": customers,
        "fact_subscriptions": subs,
        "fact_sales": sales,
        "fact_web": web,
        "fact_budget": budget,
    }
    return StarSchema(**{name: spark.createDataFrame(data, TABLE_SCHEMAS[name]) for name, data in rows.items()})
