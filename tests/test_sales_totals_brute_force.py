"""The aggregate-then-join sales totals equal grouping the line-level join, on generated rows.

Rows are made up by hypothesis: a hot customer holding many lines, customers
with several versions, unknown and null customer keys, null measures and
dates outside the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailpulse.functions import repriced_revenue
from retailpulse.model import TABLE_SCHEMAS, Filters
from retailpulse.operators import enrich, filters
from retailpulse.operators.sales import sales_totals
from tests.fixtures import edge_star

STAMP = dt.datetime(2024, 1, 1)
money = st.one_of(st.none(), st.decimals(min_value=0, max_value=500, places=2).map(Decimal))
discount = st.one_of(st.none(), st.sampled_from([Decimal("0"), Decimal("0.1"), Decimal("0.5"), Decimal("1"), Decimal("1.2")]))
line = st.tuples(
    st.sampled_from([20230110, 20230315, 20240105, 20240212, 20250101, None]),  # the last two miss the calendar
    st.sampled_from([1, 2, 3, 99, None]),
    st.sampled_from([1, 2, 7, None]),
    st.sampled_from([1, 1, 1, 1, 2, 3, 4, 404, None]),  # customer 1 is hot; 404 is unknown
    st.one_of(st.none(), st.integers(min_value=-3, max_value=5)),
    money,
    discount,
    money,
    st.sampled_from([0, 1, None]),
)
version = st.tuples(st.sampled_from([1, 2, 3, 4]), st.sampled_from(["Canada", "France", " Canada", None]),
                    st.sampled_from(["Consumer", "SMB", None]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=0, max_size=40), versions=st.lists(version, min_size=1, max_size=8),
       countries=st.sampled_from([(), ("Canada",), ("France", " Canada")]), extra=st.sampled_from(["0", "0.15"]))
def test_sales_totals_equal_line_level_grouping(spark, lines, versions, countries, extra):
    base = edge_star(spark)
    sales = [(i, i, 1, *row[:8], row[8], STAMP) for i, row in enumerate(lines)]
    customers = [(cid, "R", country, segment, STAMP) for cid, country, segment in versions]
    star = base.replace(
        fact_sales=spark.createDataFrame(sales, TABLE_SCHEMAS["fact_sales"]),
        dim_customer=spark.createDataFrame(customers, TABLE_SCHEMAS["dim_customer"]),
    )
    chosen = Filters(countries=countries, extra_discount=extra)
    keys = ["Country", "Category", "MonthStart"]
    fast = sales_totals(star, chosen, keys=keys, count_lines=True, count_buyers=True)
    # Brute force: split nothing, join every line to every customer version, then group.
    enriched = filters.sales_filter(enrich.sales_enriched(star), chosen)
    brute = (
        enriched.withColumn("MonthStart", F.trunc("Date", "month"))
        .withColumn("RevenueAdj", repriced_revenue(extra))
        .groupBy(*keys)
        .agg(F.sum("RevenueAdj").alias("Revenue"), F.sum("CostAmt").alias("Cost"),
             F.count(F.lit(1)).alias("Lines"), F.count_distinct("CustomerID").alias("Buyers"))
    )
    assert Counter(tuple(r) for r in fast.collect()) == Counter(tuple(r) for r in brute.collect())
