"""Reports served from a sales cube equal the same reports computed from the lines."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from retailpulse.model import Filters
from retailpulse.operators import revenue
from retailpulse.operators.sales import build_sales_cube, sales_cube_from_mart
from retailpulse.plans import reports
from retailpulse.plans.tables import build_sales_mart, read_sales_mart
from retailpulse.session import fresh_dir
from retailpulse.sources import load_star


def test_cube_is_not_used_for_other_filters_or_buyers(spark, odd):
    star = load_star(spark, odd)
    cube = build_sales_cube(star, Filters())
    assert not cube.serves(Filters(extra_discount="0.1"), ["MonthStart"], {"Revenue": "Revenue"}, False)
    assert not cube.serves(Filters(), ["Country"], {"Revenue": "Revenue"}, False)
    assert not cube.serves(Filters(), ["MonthStart"], {"Revenue": "Revenue"}, True)
    assert cube.serves(Filters(), ["Category", "Month"], {"Revenue": "Revenue"}, False)


def test_reports_read_the_stored_mart(spark, odd):
    star = load_star(spark, odd)
    root = fresh_dir(spark, "mart-test")
    build_sales_mart(star, root)
    chosen = Filters(start="2024-02-10", end="2024-11-20", segments=("Consumer", "Guest"))
    for filters in (Filters(), chosen):
        cube = sales_cube_from_mart(read_sales_mart(spark, root), filters)
        stored = star.replace_cube(cube)
        for report in (revenue.revenue_monthly, revenue.category_margin, revenue.top_products):
            assert Counter(map(tuple, report(stored, filters).collect())) == Counter(map(tuple, report(star, filters).collect()))
    plan = cube.frame._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*Month#\d+ >= ", plan)  # only the chosen months are read
    with pytest.raises(ValueError):
        sales_cube_from_mart(read_sales_mart(spark, root), Filters(extra_discount="0.05"))


def test_customers_are_not_shuffled_where_nothing_asks_for_them(spark, sf001):
    plan = revenue.top_products(load_star(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    lines = [line for line in plan.splitlines() if "Exchange hashpartitioning(CustomerID" in line]
    assert len(lines) <= 1  # the count of each customer's versions
