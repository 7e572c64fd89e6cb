"""Plan shape: built-in expressions only, no cartesian products, pruned scans, top-n without a global sort."""

from __future__ import annotations

import re

import pytest

from retailpulse import jobs
from retailpulse.model import Filters
from retailpulse.operators import enrich, revenue, saved_views
from retailpulse.plans import tables
from retailpulse.sources import load_star

BATCH_REPORTS = sorted(
    name
    for name in dir(jobs)
    if callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == "retailpulse.jobs"
    and name not in {"sales_mart_build", "sales_quarantine", "customer_upsert", "web_report_upsert", "dashboard_refresh",
                     "sales_stream_ingest", "revenue_monthly_stream", "web_traffic_stream"}
)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_top_products_is_a_per_partition_top_n(spark, sf001):
    plan = physical_plan(revenue.top_products(load_star(spark, sf001)))
    assert "TakeOrderedAndProject" in plan


def formatted_plan(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scans_read_only_needed_columns_and_push_date_filters(spark, sf001):
    star = load_star(spark, sf001)
    text = formatted_plan(spark, revenue.revenue_margin(star, Filters(start="2024-01-01", end="2024-03-31")))
    sales_scan = text[text.index("fact_sales.parquet"):]
    read_schema = sales_scan[sales_scan.index("ReadSchema"):].split("\n")[0]
    assert read_schema == (
        "ReadSchema: struct<DateKey:int,CustomerID:bigint,Qty:int,UnitPrice:decimal(18,4),"
        "Discount:decimal(5,4),Cost:decimal(18,4)>"
    )
    assert "GreaterThanOrEqual(Date,2024-01-01)" in text


def test_customer_join_comes_after_the_sales_aggregation(spark, sf001):
    plan = physical_plan(revenue.revenue_margin(load_star(spark, sf001)))
    # The customer join's probe side is an aggregate over (CustomerID), not raw lines.
    join_at = plan.find("LeftOuter")
    assert join_at >= 0 and "HashAggregate(keys=[CustomerID" in plan[join_at:]


def test_enriched_sales_scan_the_lines_once(spark, sf001):
    plan = physical_plan(enrich.sales_enriched(load_star(spark, sf001)))
    assert len(re.findall(r"FileScan parquet[^\n]*fact_sales", plan)) == 1


@pytest.mark.parametrize("lines", [enrich.sales_enriched, tables.sales_mart_rows])
def test_enriched_sales_move_the_lines_as_stored(spark, sf001, lines):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many customers to broadcast
    try:
        plan = physical_plan(lines(load_star(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = plan[plan.index("hashpartitioning(CustomerID"):]
    below = moved[: moved.index("FileScan")]
    assert "Join" not in below and "Revenue" not in below


def test_saved_views_move_lines_once_however_many_views(spark, sf001):
    plan = physical_plan(saved_views.saved_view_reports(load_star(spark, sf001)))
    assert "keys=[CustomerID" not in plan


def test_top_n_per_category_is_limited_before_the_shuffle(spark, sf001):
    plan = physical_plan(revenue.top_products_by_category(load_star(spark, sf001)))
    assert "WindowGroupLimit" in plan
