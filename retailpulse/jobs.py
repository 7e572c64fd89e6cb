"""Report jobs: one function per report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the nine tables as ``<name>.parquet``. Each
job loads the star schema with declared types, runs its operator with the
dashboard's default filters (the whole calendar, no value lists, no extra
discount) or the parameters stated in its docstring, and returns a lazy
DataFrame whose columns are the report's published schema. Money and
ratios are returned as doubles; they are computed as exact decimals first.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions import as_double, line_cost as line_cost_expr, line_revenue as line_revenue_expr
from retailpulse.functions import repriced_revenue
from retailpulse.model import Filters
from retailpulse import streaming
from retailpulse.model import TABLE_SCHEMAS
from retailpulse.operators import (
    approx, budget, customers, enrich, filters, forecast, marketing, quality, revenue, saved_views, subscriptions,
)
from retailpulse.operators.series import month_spine as spine
from retailpulse.plans import refresh, reports, tables
from retailpulse.session import fresh_dir
from retailpulse.sources import load_star, star_row_counts

# Default as-of day of the stand-alone subscriber reports; pass another day for another calendar.
AS_OF = dt.date(2025, 6, 15)
# Default scoring day of the churn risk: three months later, the outcomes are known.
SCORING_DAY = dt.date(2025, 3, 1)
DEFAULT = Filters()


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the nine tables, loaded with declared schemas (fails on a missing table)."""
    return star_row_counts(load_star(spark, data_dir, eager=True))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last calendar day: the default date range of every report."""
    return reports.date_bounds(load_star(spark, data_dir).dim_date)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the channel, country and segment filters, sorted, exactly as stored."""
    return reports.filter_domains(load_star(spark, data_dir))


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar day with the ``yyyyMM01`` key of its month."""
    days = enrich.month_key_calendar(load_star(spark, data_dir).dim_date)
    return days.select("DateKey", "Date", F.col("DateKeyMonth").cast("int"))


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales line's yyyyMMdd key read as its day, month start, month end and yyyy-MM label."""
    return enrich.month_bucket(load_star(spark, data_dir).fact_sales)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions with start and end text parsed into dates; unparseable text becomes null."""
    subs = enrich.parse_subscription_dates(load_star(spark, data_dir).fact_subscriptions)
    return subs.select("SubscriptionID", "CustomerID", "ProductID", "StartDate", "EndDate")


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue of every stored line: Qty x UnitPrice x (1 - Discount), exact."""
    sales = load_star(spark, data_dir).fact_sales
    return sales.select("SalesLineID", as_double(line_revenue_expr()).alias("Revenue"))


def line_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of every stored line: Qty x the line's own unit cost."""
    sales = load_star(spark, data_dir).fact_sales
    return sales.select("SalesLineID", as_double(line_cost_expr()).alias("CostAmt"))


def what_if_discount(spark: SparkSession, data_dir: str, extra: Decimal = Decimal("0.05")) -> DataFrame:
    """Every line repriced with five extra discount points (floored at a zero price factor)."""
    sales = load_star(spark, data_dir).fact_sales
    return sales.select(
        "SalesLineID",
        as_double(line_revenue_expr()).alias("Revenue"),
        as_double(repriced_revenue(extra)).alias("RevenueAdj"),
    )


def subscription_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines flagged as subscription charges, the basis of recurring revenue."""
    return filters.subscription_lines(load_star(spark, data_dir).fact_sales).select("SalesLineID", "ProductID")


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line with calendar, product, channel and customer attributes, revenue and cost."""
    lines = enrich.sales_enriched(load_star(spark, data_dir))
    return lines.select(
        *[c for c in enrich.SALES_ENRICHED_COLUMNS if c not in ("Revenue", "CostAmt")],
        as_double("Revenue").alias("Revenue"),
        as_double("CostAmt").alias("CostAmt"),
    )


SALES_FILTER_EXAMPLE = Filters(
    start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31), channels=("Web Shop", "Search Ads"), countries=("Italy", "Mexico")
)


def sales_filter(spark: SparkSession, data_dir: str, chosen: Filters = SALES_FILTER_EXAMPLE) -> DataFrame:
    """Enriched lines of 2024 sold through Web Shop or Search Ads to customers in Italy or Mexico."""
    star = load_star(spark, data_dir)
    star = star.replace(fact_sales=filters.within_dates(star.fact_sales, star.dim_date, chosen))
    kept = filters.sales_filter(enrich.sales_enriched(star), chosen)
    return kept.select("SalesLineID", "Date", "ChannelName", "Country", "Segment")


def web_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web report, repeats and restatements kept, with its calendar date and channel."""
    web = enrich.web_enriched(load_star(spark, data_dir))
    return web.select(
        "DateKey", "Date", "ChannelID", "ChannelName", "Type", "CampaignID", "Sessions", "Conversions",
        as_double("Spend").alias("Spend"), "ReportedAt",
    )


WEB_FILTER_EXAMPLE = Filters(start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31), channels=("Search Ads", "Social Ads"))


def web_filter(spark: SparkSession, data_dir: str, chosen: Filters = WEB_FILTER_EXAMPLE) -> DataFrame:
    """Web reports of 2024 for the Search Ads and Social Ads channels."""
    star = load_star(spark, data_dir)
    star = star.replace(fact_web=filters.within_dates(star.fact_web, star.dim_date, chosen))
    kept = filters.web_filter(enrich.web_enriched(star), chosen)
    return kept.select("DateKey", "CampaignID", "ChannelName", "Sessions", "ReportedAt")


def subs_active_asof(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Subscriptions active on the as-of day (2025-06-15, the end of the default range)."""
    subs = enrich.parse_subscription_dates(load_star(spark, data_dir).fact_subscriptions)
    return filters.subs_active_asof(subs, as_of).select("SubscriptionID", "CustomerID")


def budget_key_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The budget with an integer month key; fails if a key is missing or not whole."""
    b = enrich.budget_key_cast(load_star(spark, data_dir).fact_budget)
    return b.select("DateKey", "Category", "ChannelID", as_double("BudgetRevenue").alias("BudgetRevenue"),
                    as_double("BudgetMRR").alias("BudgetMRR"))


def budget_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget rows with their channel name, for matching against actuals by name."""
    b = enrich.budget_enriched(load_star(spark, data_dir))
    return b.select("DateKey", "Category", "ChannelID", "ChannelName", as_double("BudgetRevenue").alias("BudgetRevenue"),
                    as_double("BudgetMRR").alias("BudgetMRR"))


def budget_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each budget row spread over the calendar days of its month (never to be summed)."""
    b = enrich.budget_calendar(load_star(spark, data_dir))
    return b.select("DateKey", "Category", "ChannelID", as_double("BudgetRevenue").alias("BudgetRevenue"),
                    F.col("DateKeyMonth").cast("int"), "Date", "MonthLabel")


def revenue_margin(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Total revenue, cost, gross margin and margin share of the default-filtered sales."""
    return revenue.revenue_margin(load_star(spark, data_dir), chosen)


def revenue_margin_current_customer(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue and margin counting each line once, under its customer's current version."""
    return revenue.revenue_margin_current_customer(load_star(spark, data_dir), chosen)


def revenue_margin_delivered_once(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue and margin with re-delivered copies of a sales line counted once."""
    return revenue.revenue_margin_delivered_once(load_star(spark, data_dir), chosen)


def revenue_monthly(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Gap-free monthly revenue, labelled by month end: the revenue trend line."""
    return revenue.revenue_monthly(load_star(spark, data_dir), chosen)


def revenue_yoy(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Year-over-year growth of monthly revenue."""
    return revenue.revenue_yoy(load_star(spark, data_dir), chosen)


def category_margin(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue, cost and margin share per product category and subcategory."""
    return revenue.category_margin(load_star(spark, data_dir), chosen)


def category_margin_rollup(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Category margin plus one subtotal per category."""
    return revenue.category_margin_rollup(load_star(spark, data_dir), chosen)


def top_products(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """The 25 products with the highest revenue, ranked, with names and categories."""
    return revenue.top_products(load_star(spark, data_dir), chosen)


def top_products_by_category(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """The five highest-revenue products within each category."""
    return revenue.top_products_by_category(load_star(spark, data_dir), chosen)


def country_segment_revenue(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue, cost, lines and distinct buyers per customer country and segment."""
    return revenue.country_segment_revenue(load_star(spark, data_dir), chosen)


def what_if_discount_sweep(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue and margin share at every extra discount from 0 to 20 points in half points."""
    return revenue.what_if_discount_sweep(load_star(spark, data_dir), chosen)


def kpi_by_filter_value(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue and margin for each single channel, country and segment filter value."""
    return reports.kpi_by_filter_value(load_star(spark, data_dir), chosen)


def kpi_summary(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """The six headline measures in one row, as of the calendar's last day: the dashboard's flagship."""
    return reports.kpi_summary(load_star(spark, data_dir), chosen)


def monthly_business_review(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """One row per calendar month with sales, MRR, traffic, spend, budget and ROAS."""
    return reports.monthly_business_review(load_star(spark, data_dir), chosen)


def mrr_monthly(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Gap-free monthly recurring revenue from subscription-flagged lines."""
    return subscriptions.mrr_monthly(load_star(spark, data_dir), chosen)


def mrr_arr_current(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """MRR of the latest month with subscription lines, and ARR = 12 x MRR."""
    return subscriptions.mrr_arr_current(load_star(spark, data_dir), chosen)


def mrr_yoy(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Year-over-year growth of monthly recurring revenue."""
    return subscriptions.mrr_yoy(load_star(spark, data_dir), chosen)


def active_subscribers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct customers with a subscription active on the as-of day."""
    return subscriptions.active_subscribers(load_star(spark, data_dir).fact_subscriptions, as_of)


def new_subscribers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct customers starting a subscription in the as-of day's month."""
    return subscriptions.new_subscribers(load_star(spark, data_dir).fact_subscriptions, as_of)


def churned_subscribers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct customers with a subscription ending in the as-of day's month."""
    return subscriptions.churned_subscribers(load_star(spark, data_dir).fact_subscriptions, as_of)


def churn_rate(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Active, new and churned subscribers and the monthly churn rate on the as-of day."""
    return subscriptions.churn_rate(load_star(spark, data_dir).fact_subscriptions, as_of)


def churn_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn rate and its counts at the end of every month of the cohort axis."""
    return subscriptions.churn_rate_monthly(load_star(spark, data_dir))


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months ending within the calendar, numbered from 0: the cohort axis."""
    return spine(load_star(spark, data_dir).dim_date)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions started per month: the size of each retention cohort."""
    return subscriptions.cohort_sizes(load_star(spark, data_dir).fact_subscriptions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each start-month cohort still running in every month of the cohort axis."""
    return subscriptions.cohort_retention(load_star(spark, data_dir))


def cohort_age_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention by months since each cohort's start: the cohort triangle."""
    return subscriptions.cohort_age_retention(load_star(spark, data_dir))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention pivoted to one column per spine month (M+0, M+1, ...)."""
    return subscriptions.cohort_matrix(load_star(spark, data_dir))


def marketing_funnel(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Total sessions, conversions, spend and conversion rate."""
    return marketing.marketing_funnel(load_star(spark, data_dir), chosen)


def channel_month_traffic(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Sessions and spend per channel and month."""
    return marketing.channel_month_traffic(load_star(spark, data_dir), chosen)


def channel_month_revenue(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue per channel and month."""
    return marketing.channel_month_revenue(load_star(spark, data_dir), chosen)


def channel_month_performance(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue per session and return on ad spend per channel-month with traffic."""
    return marketing.channel_month_performance(load_star(spark, data_dir), chosen)


def revenue_per_session(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue per web session over the channel-months that have traffic."""
    return marketing.revenue_per_session(load_star(spark, data_dir), chosen)


def channel_performance(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Revenue, sessions, spend and return on ad spend per channel."""
    return marketing.channel_performance(load_star(spark, data_dir), chosen)


def channel_cac(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Acquisition cost per channel, read as ad spend per conversion."""
    return marketing.channel_cac(load_star(spark, data_dir), chosen)


def channel_cac_monthly(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Acquisition cost (spend per conversion) per channel and month."""
    return marketing.channel_cac_monthly(load_star(spark, data_dir), chosen)


def budget_mrr_variance(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Monthly recurring revenue against the budgeted MRR, for every calendar month."""
    return budget.budget_mrr_variance(load_star(spark, data_dir), chosen)


def actuals_monthly(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Actual revenue per month, category and channel: the budget's grain."""
    return budget.actuals_monthly(load_star(spark, data_dir), chosen)


def budget_variance(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Actuals against budget per month, category and channel, with the variance, by month."""
    return budget.budget_variance(load_star(spark, data_dir), chosen)


def budget_variance_rollup(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Monthly totals of actuals and budget over all cells, for every calendar month."""
    return budget.budget_variance_rollup(load_star(spark, data_dir), chosen)


def budget_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget cells flagged for bad month keys, unknown categories or channels, gaps and repeats."""
    return budget.budget_load_check(load_star(spark, data_dir))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and share of null cells per table, as the reports see the tables."""
    return quality.data_quality(load_star(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and empty-text counts for every stored column of every table."""
    return quality.column_null_profile(load_star(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and distinct first-column values per table."""
    return quality.duplicate_rows_report(load_star(spark, data_dir))


def orphan_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact key values matching no dimension row, with their row counts."""
    return quality.orphan_keys_report(load_star(spark, data_dir))


def approx_distinct_buyers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month (within a few percent)."""
    return approx.approx_distinct_buyers_monthly(load_star(spark, data_dir))


def approx_line_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per category."""
    return approx.approx_line_revenue_quantiles(load_star(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per customer: current attributes, orders, value and running subscriptions."""
    return customers.customer_360(load_star(spark, data_dir), as_of)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's periods of equal country and segment, with the sales made in them."""
    return customers.customer_history(load_star(spark, data_dir))


def new_customer_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad spend per newly acquired customer, by channel and month of the first purchase."""
    return customers.new_customer_cac(load_star(spark, data_dir))


def acquisition_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers won through each channel and month have earned, and the months until that covered the ad spend."""
    return customers.acquisition_payback(load_star(spark, data_dir))


def subscription_billing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers subscribed but not charged in a month, and customers charged without a subscription."""
    return subscriptions.subscription_billing_check(load_star(spark, data_dir))


def subscription_churn_risk(spark: SparkSession, data_dir: str, as_of: dt.date = SCORING_DAY) -> DataFrame:
    """Probability that each running subscription ends within three months, and whether it did."""
    return forecast.subscription_churn_risk(load_star(spark, data_dir), as_of)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per category: six months forecast and compared with what was sold, and the next six."""
    return forecast.revenue_forecast(load_star(spark, data_dir))


def saved_view_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and traffic of several saved filter settings, by month, channel and category, from one pass."""
    return saved_views.saved_view_reports(load_star(spark, data_dir))


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest day each table has data for, and the latest arrival of a row."""
    return quality.table_freshness(load_star(spark, data_dir))


def mrr_movements(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Monthly change in recurring revenue by new, returning, growing, shrinking and lost customers."""
    return customers.mrr_movements(load_star(spark, data_dir), chosen)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, and how much more often than by chance."""
    return customers.products_bought_together(load_star(spark, data_dir))


# Table builds and streams. Each run works in fresh folders below the
# session's shared work folder (spark.checkpoint.dir) and returns what it wrote.


def sales_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the month-partitioned sales mart and read it back."""
    root = fresh_dir(spark, "sales_mart")
    tables.build_sales_mart(load_star(spark, data_dir), root)
    return tables.read_sales_mart(spark, root)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales lines into a clean table and a quarantine table; returns the quarantined lines."""
    root = fresh_dir(spark, "sales_checked")
    tables.quarantine_sales(load_star(spark, data_dir), root)
    return tables.read_quarantined_sales(spark, root)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every customer version row into a fresh current-customer table and read it back."""
    root = fresh_dir(spark, "customers_current")
    tables.upsert_customers(spark, root, load_star(spark, data_dir).dim_customer)
    return tables.read_current_customers(spark, root)


def web_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every campaign report into a fresh latest-report table and read it back."""
    root = fresh_dir(spark, "web_reports_current")
    tables.upsert_web_reports(spark, root, load_star(spark, data_dir).fact_web)
    current = tables.read_current_web_reports(spark, root)
    return current.withColumn("Spend", as_double("Spend"))


def dashboard_refresh(spark: SparkSession, data_dir: str, chosen: Filters = DEFAULT) -> DataFrame:
    """Recompute every dashboard report for the default filters, each into its own folder."""
    root = fresh_dir(spark, "dashboard")
    return refresh.refresh_dashboard(spark, load_star(spark, data_dir), chosen, root)


SALES_TABLE = "fact_sales*.parquet"
WEB_TABLE = "fact_web*.parquet"


def sales_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales files of ``data_dir`` into a de-duplicated sink and read the sink."""
    sink, checkpoint = fresh_dir(spark, "sales_ingest_sink"), fresh_dir(spark, "sales_ingest_checkpoint")
    streaming.start_sales_ingest(spark, data_dir, sink, checkpoint, SALES_TABLE).awaitTermination()
    return spark.read.schema(TABLE_SCHEMAS["fact_sales"]).parquet(sink)


def revenue_monthly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales files into live monthly totals and read the current totals."""
    sink, checkpoint = fresh_dir(spark, "revenue_stream_sink"), fresh_dir(spark, "revenue_stream_checkpoint")
    calendar = load_star(spark, data_dir).dim_date
    streaming.start_revenue_monthly_stream(spark, data_dir, calendar, sink, checkpoint, SALES_TABLE).awaitTermination()
    return streaming.read_monthly_revenue_sink(spark, sink)


def web_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the campaign report files into live daily channel traffic and read the current totals."""
    table, checkpoint = fresh_dir(spark, "web_stream_latest"), fresh_dir(spark, "web_stream_checkpoint")
    streaming.start_web_traffic_stream(spark, data_dir, table, checkpoint, WEB_TABLE).awaitTermination()
    return streaming.read_web_traffic_sink(spark, table)
