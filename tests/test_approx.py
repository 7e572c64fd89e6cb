"""Approximate reports stay inside their error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from retailpulse.functions import line_revenue
from retailpulse.operators import approx
from retailpulse.sources import load_star


def test_distinct_buyers_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        star = load_star(spark, folder)
        days = star.dim_date.select("DateKey", F.trunc("Date", "month").alias("Month"))
        exact = {
            r.Month: r.n
            for r in star.fact_sales.join(days, "DateKey").groupBy("Month").agg(F.count_distinct("CustomerID").alias("n")).collect()
        }
        estimate = {r.Month: r.Buyers for r in approx.approx_distinct_buyers_monthly(star).collect()}
        assert estimate.keys() == exact.keys()
        for month, n in exact.items():
            assert abs(estimate[month] - n) <= 0.05 * n, (month, estimate[month], n)


def test_distinct_buyers_ignore_repeats_and_partitioning(spark, sf001):
    star = load_star(spark, sf001)
    base = sorted(tuple(r) for r in approx.approx_distinct_buyers_monthly(star).collect())
    shuffled = star.replace(fact_sales=star.fact_sales.unionByName(star.fact_sales).repartition(7))
    assert sorted(tuple(r) for r in approx.approx_distinct_buyers_monthly(shuffled).collect()) == base


def test_quantiles_are_line_revenues_of_the_right_rank(spark, sf001):
    star = load_star(spark, sf001)
    days = star.dim_date.select("DateKey")
    lines = (
        star.fact_sales.join(days, "DateKey", "left_semi")
        .join(star.dim_product.select("ProductID", "Category"), "ProductID")
        .select("Category", line_revenue().cast("double").alias("Revenue"))
        .where(F.col("Category").isNotNull() & F.col("Revenue").isNotNull())
    )
    values = {}
    for r in lines.collect():
        values.setdefault(r.Category, []).append(r.Revenue)
    result = approx.approx_line_revenue_quantiles(star).collect()
    assert {r.Category for r in result} == set(values)
    for r in result:
        ordered = sorted(values[r.Category])
        n = len(ordered)
        assert r.Lines == n
        for q, got in ((0.5, r.P50), (0.9, r.P90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks, (r.Category, q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r.Category, q)
