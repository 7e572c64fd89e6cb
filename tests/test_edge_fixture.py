"""Reports on the hand-built edge fixture against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from retailpulse.model import Filters
from retailpulse.operators import budget, quality, revenue, subscriptions
from retailpulse.plans import reports
from tests.fixtures import edge_star

AS_OF = dt.date(2024, 3, 15)


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def approx(x):
    return pytest.approx(x, rel=1e-6, abs=1e-9)


def test_revenue_margin(star):
    row = revenue.revenue_margin(star).first()
    assert (row.Revenue, row.Cost, row.GrossMarginPct) == (585.0, 386.0, approx(199 / 585))
    repriced = revenue.revenue_margin(star, Filters(extra_discount=Decimal("0.20"))).first()
    assert (repriced.Revenue, repriced.Cost, repriced.GrossMarginPct) == (454.0, 386.0, approx(68 / 454))


def test_revenue_monthly_fills_gaps_between_first_and_last_month(star):
    rows = revenue.revenue_monthly(star).orderBy("Month").collect()
    assert len(rows) == 14
    assert rows[0].Month == dt.date(2023, 1, 31) and rows[-1].Month == dt.date(2024, 2, 29)
    values = {r.Month: r.Revenue for r in rows}
    assert values[dt.date(2023, 1, 31)] == 180
    assert values[dt.date(2023, 3, 31)] == 30
    assert values[dt.date(2024, 1, 31)] == 330
    assert values[dt.date(2024, 2, 29)] == 45
    assert sum(values.values()) == 585
    assert sum(1 for v in values.values() if v == 0) == 10


def test_revenue_yoy_keeps_zero_base_as_null(star):
    rows = {r.Month: r.YoY for r in revenue.revenue_yoy(star).collect()}
    assert rows == {dt.date(2024, 1, 31): approx(150 / 180), dt.date(2024, 2, 29): None}


def test_mrr(star):
    rows = subscriptions.mrr_monthly(star).orderBy("Month").collect()
    assert len(rows) == 11
    assert (rows[0].Month, rows[0].MRR) == (dt.date(2023, 3, 31), 30)
    assert (rows[-1].Month, rows[-1].MRR) == (dt.date(2024, 1, 31), 60)
    assert all(r.MRR == 0 for r in rows[1:-1])
    assert tuple(subscriptions.mrr_arr_current(star).first()) == (60.0, 720.0)
    repriced = subscriptions.mrr_arr_current(star, Filters(extra_discount="0.20")).first()
    assert tuple(repriced) == (48.0, 576.0)


def test_churn_rate(star):
    row = subscriptions.churn_rate(star.fact_subscriptions, AS_OF).first()
    assert (row.Active, row.New, row.Churned) == (3, 1, 1)
    assert row.ChurnRate == approx(1 / 3)


def test_category_margin_and_rollup(star):
    rows = {(r.Category, r.Subcategory): (r.Revenue, r.Cost, r.GrossMarginPct) for r in revenue.category_margin(star).collect()}
    assert rows == {
        ("Electronics", "Phones"): (450, 300, approx(1 / 3)),
        ("Home", "Kitchen"): (5, 40, approx(-7)),
        ("Subscription", "Plan"): (90, 36, approx(0.6)),
    }
    rolled = revenue.category_margin_rollup(star).collect()
    subtotals = {r.Category: (r.Revenue, r.Cost) for r in rolled if r.Level == "Category"}
    assert subtotals == {"Electronics": (450, 300), "Home": (5, 40), "Subscription": (90, 36)}
    assert all(r.Subcategory is None for r in rolled if r.Level == "Category")
    assert len(rolled) == 6


def test_top_products_keeps_unknown_product(star):
    rows = revenue.top_products(star).orderBy("Rank").collect()
    assert [(r.Rank, r.ProductID, r.Revenue) for r in rows] == [(1, 1, 450), (2, 3, 90), (3, 99, 40), (4, 2, 5)]
    assert rows[2].ProductName is None


def test_budget_variance_returns_each_actual_once(star):
    rows = budget.budget_variance(star).collect()
    assert len(rows) == 6
    matched = [r for r in rows if r.BudgetRevenue is not None]
    assert [(r.Month, r.Category, r.ChannelName, r.VarToBudget, r.VarPct) for r in matched] == [
        ("2024-01", "Electronics", "Search", -30, approx(-0.1))
    ]
    home_store = [r for r in rows if (r.DateKeyMonth, r.Category, r.ChannelName) == (20240201, "Home", "Store")]
    assert home_store[0].Revenue == 0
    assert [r.DateKeyMonth for r in rows] == sorted(r.DateKeyMonth for r in rows)


def test_cohort_retention(star):
    rows = subscriptions.cohort_retention(star).collect()
    assert len(rows) == 3 * 14
    by_cohort = {}
    for r in sorted(rows, key=lambda r: r.Month):
        by_cohort.setdefault(r.Cohort, []).append(r.Retention)
    assert by_cohort[dt.date(2023, 1, 1)] == [1, 1] + [0.5] * 12
    assert by_cohort[dt.date(2023, 3, 1)] == [0, 0] + [1] * 12
    assert by_cohort[dt.date(2024, 3, 1)] == [0] * 14
    offsets = sorted({(r.Month, r.MonthOffset) for r in rows})
    assert offsets[0] == (dt.date(2023, 1, 1), 0) and offsets[-1] == (dt.date(2024, 2, 1), 13)
    triangle = subscriptions.cohort_age_retention(star).collect()
    assert {r.Cohort for r in triangle} == {dt.date(2023, 1, 1), dt.date(2023, 3, 1)}
    assert len(triangle) == 14 + 12


def test_churn_rate_monthly_matches_point_in_time(star):
    rows = subscriptions.churn_rate_monthly(star).collect()
    assert len(rows) == 14
    for r in rows:
        point = subscriptions.churn_rate(star.fact_subscriptions, r.AsOf).first()
        assert (r.Active, r.New, r.Churned) == (point.Active, point.New, point.Churned), r.AsOf
        assert r.ChurnRate == approx(point.ChurnRate)


def test_data_quality_counts_null_cells(star):
    rows = {r.TableName: (r.RowCount, r.NullPct) for r in quality.data_quality(star).collect()}
    # fact_sales: 13 stored + 2 derived columns over 8 rows; the null discount nulls its revenue too.
    assert rows["fact_sales"] == (8, round(100 * 2 / 120, 2))
    # fact_subscriptions: two null ends and one unparseable end in 25 cells.
    assert rows["fact_subscriptions"] == (5, 12.0)


def test_kpi_summary_row(star):
    row = reports.kpi_summary(star, Filters(end=AS_OF)).first()
    assert (row.Revenue, row.MRR, row.ARR, row.Active) == (585.0, 60.0, 720.0, 3)
    assert row.GrossMarginPct == approx(199 / 585) and row.ChurnRate == approx(1 / 3)


def test_empty_filter_result(star):
    none = Filters(channels=("No such channel",))
    row = revenue.revenue_margin(star, none).first()
    assert tuple(row) == (0.0, 0.0, 0.0, 0.0)
    assert revenue.revenue_monthly(star, none).count() == 0
    assert subscriptions.mrr_arr_current(star, none).first().MRR == 0
    sweep = revenue.what_if_discount_sweep(star, none).collect()
    assert len(sweep) == 41 and all(r.Revenue == 0 and r.GrossMarginPct == 0 for r in sweep)


def test_value_lists_filter_exactly(star):
    canada = revenue.revenue_margin(star, Filters(countries=("Canada",))).first()
    assert canada.Revenue == 180 + 270
    consumers = revenue.revenue_margin(star, Filters(segments=("Consumer",))).first()
    assert consumers.Revenue == 180 + 270 + 5 + 40
    store = revenue.revenue_margin(star, Filters(channels=("Store",))).first()
    assert store.Revenue == 180 + 30 + 60
    assert revenue.revenue_margin(star, Filters(countries=("canada",))).first().Revenue == 0


def test_cohort_matrix_pivots_retention(star):
    wide = subscriptions.cohort_matrix(star)
    assert wide.columns == ["Cohort"] + [f"M+{i}" for i in range(14)]
    rows = wide.collect()
    assert [r.Cohort for r in rows] == [dt.date(2023, 1, 1), dt.date(2023, 3, 1), dt.date(2024, 3, 1)]
    assert list(rows[0])[1:] == [1, 1] + [0.5] * 12
    by_age = subscriptions.cohort_matrix(star, by="AgeMonths").collect()
    assert list(by_age[1])[1:] == [1.0] * 12 + [None, None]


def test_data_quality_rounds_exact_ties_half_even(spark):
    from retailpulse.model import TABLE_SCHEMAS, StarSchema

    # 160 rows x 5 columns = 800 cells; one null cell is 0.125 percent, an exact tie that rounds to 0.12.
    subs = [(i, 1, 1, "2024-01-01", "2024-02-01") for i in range(160)]
    subs[0] = (0, 1, 1, "2024-01-01", None)
    star = StarSchema(**{name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()})
    star = star.replace(fact_subscriptions=spark.createDataFrame(subs, TABLE_SCHEMAS["fact_subscriptions"]))
    rows = {r.TableName: (r.RowCount, r.NullPct) for r in quality.data_quality(star).collect()}
    assert rows["fact_subscriptions"] == (160, 0.12)
    assert rows["fact_web"] == (0, None)
