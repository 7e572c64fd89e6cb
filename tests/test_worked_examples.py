"""Reports over the tiny star schema, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from retailpulse.model import TABLE_SCHEMAS, Filters
from retailpulse.operators import (
    budget, enrich, filters, quality, revenue, saved_views, subscriptions,
)
from retailpulse.plans import reports
from tests.fixtures import edge_star

JANUARY = dt.date(2024, 1, 31)


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def more(spark, star, table, added):
    """The star schema with some rows, made up for the test, added to one table."""
    return star.replace(**{table: star.table(table).unionByName(spark.createDataFrame(added, TABLE_SCHEMAS[table]))})


def delivered_again(star):
    return star.replace(fact_sales=star.fact_sales.unionByName(star.fact_sales.where("SalesLineID = 1")))


def moved(spark, star):
    """Customer 1 moved from Canada to France in June 2024."""
    return more(spark, star, "dim_customer", [(1, "EMEA", "France", "Consumer", dt.datetime(2024, 6, 1))])


def test_calendar_and_web_filter(star):
    assert rows(reports.date_bounds(star.dim_date)) == [(dt.date(2023, 1, 1), dt.date(2024, 3, 15))]
    chosen = Filters(start="2024-01-01", end="2024-01-31", channels=("Search",))
    kept = filters.web_filter(enrich.web_enriched(star), chosen)
    assert rows(kept.select("DateKey", "CampaignID", "Sessions")) == [(20240105, 10, 100)]


def test_totals_with_versions_and_repeats(spark, star):
    # Revenue 180 + 30 + 270 + 60 + 5 + 40; the line without a discount adds only its cost.
    once = (585.0, 386.0)
    assert rows(revenue.revenue_margin(star).select("Revenue", "Cost")) == [once]
    assert rows(revenue.revenue_margin_delivered_once(delivered_again(star)).select("Revenue", "Cost")) == [once]
    assert rows(revenue.revenue_margin(delivered_again(star)).select("Revenue", "Cost")) == [(765.0, 506.0)]
    # Customer 1's lines (450, 320) count once for each of two versions, or under the current one only.
    assert rows(revenue.revenue_margin(moved(spark, star)).select("Revenue", "Cost")) == [(1035.0, 706.0)]
    assert rows(revenue.revenue_margin_current_customer(moved(spark, star)).select("Revenue", "Cost")) == [once]


def test_kpis_by_filter_value(star):
    found = {(r.Dimension, r.Value): (r.Revenue, r.Cost) for r in reports.kpi_by_filter_value(star).collect()}
    assert found == {
        ("Channel", "Store"): (270.0, 176.0), ("Channel", "Search"): (315.0, 210.0),
        ("Country", "Canada"): (450.0, 320.0), ("Country", "France"): (90.0, 36.0), ("Country", "Japan"): (45.0, 30.0),
        ("Segment", "Consumer"): (495.0, 350.0), ("Segment", "SMB"): (90.0, 36.0),
    }


def test_budget_reports(spark, star):
    assert budget.budget_variance_rollup(star).count() == 15
    january = {r.DateKeyMonth: tuple(r)[1:] for r in budget.budget_variance_rollup(star).collect()}[20240101]
    assert january == (330.0, 380.0, -50.0, -50 / 380)
    assert enrich.budget_calendar(star).count() == 2 * 31
    planned = more(spark, star, "fact_budget", [(20240101, "Subscription", 1, None, D("50"))])
    found = {r.Month: tuple(r)[1:] for r in budget.budget_mrr_variance(planned).collect()}
    assert found[dt.date(2024, 1, 1)] == (60.0, 50.0, 10.0, 0.2) and len(found) == 15
    # Deliberately faulty cells: a key inside the month, and an unknown category and channel without an amount.
    faulty = more(spark, star, "fact_budget", [(20240115, "Home", 1, D("80"), None), (20240101, "home", 9, None, None)])
    assert rows(budget.budget_load_check(star)) == []
    assert rows(budget.budget_load_check(faulty)) == [
        (20240101, "home", 9, 1, False, True, True, True, False), (20240115, "Home", 1, 1, True, False, False, False, False)]


def test_table_quality(star):
    found = {r.TableName: tuple(r)[1:] for r in quality.duplicate_rows_report(delivered_again(star)).collect()}
    assert found["fact_sales"] == (9, 8, 1, 8) and found["dim_channel"] == (2, 2, 0, 2)
    assert rows(quality.orphan_keys_report(star)) == [
        ("fact_sales", "DateKey", 20250101, 1), ("fact_sales", "ProductID", 99, 1)]
    nulls = {(r.TableName, r.ColumnName): r.NullCount for r in quality.column_null_profile(star).collect()}
    assert nulls["dim_product", "Plan"] == 2 and nulls["fact_subscriptions", "EndDate"] == 2
    assert nulls["fact_sales", "Discount"] == 1 and sum(nulls.values()) == 2 + 2 + 1 + 2  # and BudgetMRR twice


def test_subscriptions_without_charges_and_charges_without_subscriptions(spark, star):
    stamp = dt.datetime(2024, 1, 1)
    charge = (50, 9, 1, 20230210, 3, 1, 2, 1, D("30"), D("0"), D("12"), 1, stamp)
    found = rows(subscriptions.subscription_billing_check(more(spark, star, "fact_sales", [charge, charge])))
    # Customer 2 subscribed in March 2023 and was charged then and in January 2024; the calendar has 14 whole months.
    assert [r for r in found if r[2] == "not subscribed"] == [(2, dt.date(2023, 2, 1), "not subscribed", 30.0)]
    missing = [r[0] for r in found if r[2:] == ("not charged", 0.0)]
    assert (missing.count(1), missing.count(2), missing.count(3), len(found)) == (14, 10, 12, 37)


def test_saved_views_share_one_pass(spark, star):
    views = {"all": Filters(), "offer": Filters(countries=("Canada",), extra_discount="0.2"),
             "none": Filters(start="2023-06-01", end="2023-06-30")}
    report = saved_views.saved_view_reports(moved(spark, star), views)
    found = {r[:3]: r[3:] for r in rows(report)}
    assert found["all", "total", "total"] == (1035.0, 90.0, 706.0, 200, 100.0)
    # Customer 1 in Canada: 2 x 100 x 0.7 and 3 x 100 x 0.7; the line without a discount adds its cost.
    assert found["offer", "total", "total"] == (350.0, 0.0, 320.0, 200, 100.0)
    assert found["offer", "month", "2024-03"] == (0.0, 0.0, 0.0, 50, 10.0)
    assert found["offer", "category", "Home"] == (0.0, 0.0, 20.0, None, None)
    assert [key for key in found if key[0] == "none"] == [("none", "total", "total")]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("SalesLineID") <= star.fact_sales._jdf.queryExecution().optimizedPlan().toString().count("SalesLineID")


def test_freshness_ignores_days_outside_the_calendar(star):
    stamp = dt.datetime(2024, 1, 1)
    assert dict((r[0], r[1:]) for r in rows(quality.table_freshness(star))) == {
        "dim_date": (dt.date(2024, 3, 15), None), "dim_geo": (None, None), "dim_channel": (None, None),
        "dim_product": (None, None), "dim_customer": (None, stamp), "fact_subscriptions": (dt.date(2024, 3, 20), None),
        "fact_sales": (dt.date(2024, 2, 12), stamp), "fact_web": (dt.date(2024, 3, 1), stamp),
        "fact_budget": (dt.date(2024, 1, 1), None)}
