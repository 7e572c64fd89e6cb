"""Forecasts: hand-worked series, no look ahead, and errors that stay in bounds."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailpulse.model import TABLE_SCHEMAS
from retailpulse.operators.forecast import months_after, revenue_forecast, seasonal_forecast, subscription_churn_risk
from retailpulse.sources import load_star
from tests.fixtures import edge_star

CUT = dt.date(2024, 1, 1)


def series(spark, revenue):
    """Monthly revenue of categories, from month offsets before the cut, made up for the test."""
    rows = [(name, months_after(CUT, -ago), D(value)) for name, months in revenue.items() for ago, value in months.items()]
    return spark.createDataFrame(rows, "Category string, Month date, Revenue decimal(38,8)")


def forecasts(df):
    return {(r.Category, r.Month): r.Forecast for r in df.collect()}


def test_an_even_series_stays_even_and_a_season_returns(spark):
    even = forecasts(seasonal_forecast(series(spark, {"A": {ago: 100 for ago in range(1, 25)}}), CUT, 6))
    assert len(even) == 6 and all(value == pytest.approx(100) for value in even.values())
    # Every February (11 and 23 months ago) sells 700 instead of 100: its forecast is 700 again.
    peak = {ago: 700 if ago in (11, 23) else 100 for ago in range(1, 25)}
    found = forecasts(seasonal_forecast(series(spark, {"A": peak}), CUT, 3))
    assert [found["A", months_after(CUT, k)] for k in range(3)] == pytest.approx([100, 700, 100])


def test_growth_goes_on_and_short_series_have_a_forecast(spark):
    doubled = {ago: 200 if ago <= 12 else 100 for ago in range(1, 25)}
    found = forecasts(seasonal_forecast(series(spark, {"A": doubled}), CUT, 1))
    assert found["A", CUT] == pytest.approx(200 * 2 ** (6.5 / 12))
    found = forecasts(seasonal_forecast(series(spark, {"A": {1: 60, 2: 60}, "B": {30: 5}}), CUT, 6))
    assert len(found) == 12 and all(value is not None for value in found.values())
    assert found["B", CUT] == 0


def test_later_sales_change_no_forecast_and_the_error_is_small(spark, sf001):
    star = load_star(spark, sf001)
    rows = revenue_forecast(star).collect()
    test = [r for r in rows if r.Phase == "test"]
    error = sum(abs(sum(r.Forecast - r.Actual for r in test if r.Category == c)) for c in {r.Category for r in test})
    assert error <= 0.3 * sum(r.Actual for r in test)
    assert all(r.Actual is None for r in rows if r.Phase == "future") and len(rows) == 2 * len(test)
    early = star.replace(fact_sales=star.fact_sales.where("DateKey < 20241201"))
    known = {(r.Category, r.Month): r.Forecast for r in revenue_forecast(early).collect() if r.Phase == "test"}
    assert known == pytest.approx({(r.Category, r.Month): r.Forecast for r in test})


def test_churn_risk_by_hand(spark):
    days = [("2023-12-01", "2023-12-15"), ("2023-12-01", "2024-02-10"), ("2023-12-01", None), ("2023-12-05", "2024-04-01"),
            ("2024-01-01", None), (None, None), ("2023-02-30", None)]
    table = spark.createDataFrame([(i, i, 9001, *d) for i, d in enumerate(days)], TABLE_SCHEMAS["fact_subscriptions"])
    found = subscription_churn_risk(edge_star(spark).replace(fact_subscriptions=table), CUT).collect()
    # One of four ended; the three others count half: 1 / 2.5.
    assert sorted((r.SubscriptionID, round(r.Risk, 12), r.Ended) for r in found) == [(1, 0.4, True), (2, 0.4, False), (3, 0.4, False)]


def test_churn_risk_is_calibrated_and_ignores_later_ends(spark, sf001):
    star, day = load_star(spark, sf001), dt.date(2025, 3, 1)
    rows = subscription_churn_risk(star, day).collect()
    gap = sum(r.Risk for r in rows) - sum(r.Ended for r in rows)
    assert abs(gap) / len(rows) <= 0.05 + 2 / math.sqrt(len(rows))
    later = star.fact_subscriptions.withColumn("EndDate", F.when(F.col("EndDate") < "2025-03-01", F.col("EndDate")))
    again = subscription_churn_risk(star.replace(fact_subscriptions=later), day).collect()
    assert {r.SubscriptionID: r.Risk for r in again} == pytest.approx({r.SubscriptionID: r.Risk for r in rows})
