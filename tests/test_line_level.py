"""Line-level views and filters on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.model import TABLE_SCHEMAS, Filters
from retailpulse.operators import enrich, filters
from retailpulse.plans import reports
from tests.fixtures import edge_star


def test_parse_dates_accepts_day_and_day_time_only(spark):
    texts = ["2024-02-29", "2023-02-30", "2024-01-05 10:11:12", "2024-01-05T10:11:12", " 2024-01-05", "N/A", "", None,
             "2024-01-05 25:00:00", "not a date"]
    rows = [(i, 1, 1, t, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["fact_subscriptions"])
    parsed = {r.SubscriptionID: r.StartDate for r in enrich.parse_subscription_dates(df).collect()}
    assert parsed[0] == dt.date(2024, 2, 29)
    assert parsed[2] == dt.date(2024, 1, 5)
    assert all(parsed[i] is None for i in (1, 3, 4, 5, 6, 7, 8, 9))


def test_month_bucket_reads_keys_as_days(spark):
    star = edge_star(spark)
    rows = [(1, 1, 1, k, 1, 1, 1, 1, D("1"), D("0"), D("1"), 0, dt.datetime(2024, 1, 1)) for k in (20240231, 20240229, 20991231)]
    rows.append((2, 1, 1, None, 1, 1, 1, 1, D("1"), D("0"), D("1"), 0, dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["fact_sales"])
    out = {r.DateKey: r for r in enrich.month_bucket(df).collect()}
    assert out[20240231].Day is None and out[20240231].MonthLabel is None
    assert (out[20240229].MonthStart, out[20240229].MonthEnd, out[20240229].MonthLabel) == (
        dt.date(2024, 2, 1), dt.date(2024, 2, 29), "2024-02")
    assert out[20991231].Day == dt.date(2099, 12, 31)
    assert out[None].Day is None
    assert star is not None


def test_budget_key_cast_fails_on_a_missing_key(spark):
    good = spark.createDataFrame([(20240101, "Home", 1, D("5"), None)], TABLE_SCHEMAS["fact_budget"])
    assert enrich.budget_key_cast(good).first().DateKey == 20240101
    bad = spark.createDataFrame([(20240101, "Home", 1, D("5"), None), (None, "Home", 1, D("5"), None)], TABLE_SCHEMAS["fact_budget"])
    with pytest.raises(PySparkException):
        enrich.budget_key_cast(bad).collect()


def test_budget_key_cast_reads_whole_numbers_from_text(spark):
    schema = T.StructType([T.StructField("DateKey", T.StringType())] + TABLE_SCHEMAS["fact_budget"].fields[1:])
    ok = spark.createDataFrame([("20240101", "Home", 1, D("5"), None), ("20240115.0", "Home", 2, D("5"), None)], schema)
    assert sorted(r.DateKey for r in enrich.budget_key_cast(ok).collect()) == [20240101, 20240115]
    bad = spark.createDataFrame([("2024-01-01", "Home", 1, D("5"), None)], schema)
    with pytest.raises(PySparkException):
        enrich.budget_key_cast(bad).collect()


def test_sales_filter_is_exact_and_keeps_multiplicity(spark):
    star = edge_star(spark)
    # A second version of customer 1 (moved to ' Canada ' with padding) doubles its lines.
    extra = spark.createDataFrame([(1, "Americas", " Canada ", "Consumer", dt.datetime(2024, 2, 1))], TABLE_SCHEMAS["dim_customer"])
    star = star.replace(dim_customer=star.dim_customer.unionByName(extra))
    enriched = enrich.sales_enriched(star)
    kept = filters.sales_filter(enriched, Filters(countries=("Canada",)))
    assert sorted(r.SalesLineID for r in kept.collect()) == [1, 3, 7]
    everything = filters.sales_filter(enriched, Filters())
    # Lines of customer 1 appear twice; line 8 is after the calendar and drops out.
    assert everything.count() == 7 + 3
    assert enriched.where(F.col("SalesLineID") == 8).count() == 2


def test_filter_domains_sorted_and_exact(spark):
    star = edge_star(spark)
    extra = spark.createDataFrame(
        [(4, None, "CANADA", None, None), (5, None, " Canada", "SMB", None)], TABLE_SCHEMAS["dim_customer"]
    )
    star = star.replace(dim_customer=star.dim_customer.unionByName(extra))
    rows = [(r.Dimension, r.Value) for r in reports.filter_domains(star).collect()]
    assert rows == sorted(rows)
    countries = [v for d, v in rows if d == "Country"]
    assert countries == sorted([" Canada", "CANADA", "Canada", "France", "Japan"])
    assert ("Segment", None) not in rows
