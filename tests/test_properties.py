"""Laws that hold across reports, parameters and partitionings."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from retailpulse.model import Filters
from retailpulse.operators import budget, revenue, subscriptions
from retailpulse.sources import load_star


def test_monthly_revenue_adds_up_to_total(spark, sf001, odd):
    for folder in (sf001, odd):
        star = load_star(spark, folder)
        total = revenue.revenue_margin(star).first().Revenue
        monthly = revenue.revenue_monthly(star).agg(F.sum("Revenue")).first()[0]
        assert abs(total - monthly) <= 1e-6 * max(1.0, abs(total))


def test_zero_extra_discount_changes_nothing(spark, odd):
    star = load_star(spark, odd)
    plain = tuple(revenue.revenue_margin(star).first())
    zero = tuple(revenue.revenue_margin(star, Filters(extra_discount=Decimal("0"))).first())
    sweep0 = revenue.what_if_discount_sweep(star).where(F.col("ExtraDiscount") == 0).first()
    assert plain == zero
    assert (sweep0.Revenue, sweep0.Cost) == (plain[0], plain[1])
    costs = {r.Cost for r in revenue.what_if_discount_sweep(star).collect()}
    assert len(costs) == 1


def test_sweep_matches_repricing_each_step(spark, odd):
    star = load_star(spark, odd)
    sweep = {r.ExtraDiscount: r.Revenue for r in revenue.what_if_discount_sweep(star).collect()}
    for step in ("0.005", "0.05", "0.2"):
        direct = revenue.revenue_margin(star, Filters(extra_discount=Decimal(step))).first().Revenue
        assert abs(sweep[float(step)] - direct) <= 1e-9 * abs(direct)


def test_retention_laws(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = subscriptions.cohort_age_retention(load_star(spark, folder)).collect()
        by_cohort = {}
        for r in rows:
            assert 0.0 <= r.Retention <= 1.0
            by_cohort.setdefault(r.Cohort, []).append((r.AgeMonths, r.Retention))
        for series in by_cohort.values():
            values = [v for _, v in sorted(series)]
            assert all(a >= b for a, b in zip(values, values[1:]))


def test_variance_has_one_row_per_actual_when_budget_cells_are_unique(spark, sf001):
    star = load_star(spark, sf001)
    unique_budget = star.fact_budget.dropDuplicates(["DateKey", "Category", "ChannelID"])
    star = star.replace(fact_budget=unique_budget)
    assert budget.budget_variance(star).count() == budget.actuals_monthly(star).count()


def test_results_do_not_depend_on_partitioning(spark, odd):
    star = load_star(spark, odd)
    spread = star.replace(fact_sales=star.fact_sales.repartition(11), dim_customer=star.dim_customer.repartition(5))
    for report in (revenue.revenue_margin, revenue.category_margin, revenue.country_segment_revenue):
        a = Counter(tuple(r) for r in report(star).collect())
        b = Counter(tuple(r) for r in report(spread).collect())
        assert a == b, report.__name__
