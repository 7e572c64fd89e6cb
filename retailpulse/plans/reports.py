"""Combined reports: the headline KPI row, the monthly review and per-filter-value KPIs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.functions import as_double, month_key, ratio, total
from retailpulse.model import Filters, StarSchema
from retailpulse.operators.revenue import margin_pct
from retailpulse.operators.sales import sales_totals
from retailpulse.operators.series import calendar_bounds, calendar_months
from retailpulse.operators.subscriptions import churn_rate

DEFAULT = Filters()


def date_bounds(dim_date: DataFrame) -> DataFrame:
    """MinDate and MaxDate of the calendar: the default date range of the reports."""
    return dim_date.agg(F.min("Date").alias("MinDate"), F.max("Date").alias("MaxDate"))


def filter_values(star: StarSchema) -> DataFrame:
    """Distinct (Dimension, Value) pairs of the channel, country and segment filters, unsorted."""
    parts = [
        star.dim_channel.select(F.lit("Channel").alias("Dimension"), F.col("ChannelName").alias("Value")),
        star.dim_customer.select(F.lit("Country").alias("Dimension"), F.col("Country").alias("Value")),
        star.dim_customer.select(F.lit("Segment").alias("Dimension"), F.col("Segment").alias("Value")),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("Value").isNotNull()).distinct()


def filter_domains(star: StarSchema) -> DataFrame:
    """Values offered by the channel, country and segment filters, exactly as stored.

    'Italy', 'ITALY' and ' Italy ' are three values; nulls are left out. Every
    customer version row counts. Sorted by Dimension, then Value.
    """
    return filter_values(star).orderBy("Dimension", "Value")


def kpi_summary(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """The six headline measures in one row: Revenue, GrossMarginPct, MRR, ARR, Active, ChurnRate.

    Revenue and margin follow the filters; MRR is that of the latest month
    having subscription lines within them. Subscriber counts read the
    subscriptions table only, as of the end of the date range (the calendar's
    last day by default), and ignore the other filters. Sales are read once:
    monthly sums give the totals and the latest MRR together.
    """
    monthly = sales_totals(
        star,
        filters,
        keys=["MonthStart"],
        measures={"Revenue": "Revenue", "Cost": "Cost", "MRR": "MRR", "SubLines": "SubLines"},
    )
    has_sub = F.col("SubLines") > 0
    sales = monthly.agg(
        total("Revenue").alias("Revenue"),
        total("Cost").alias("Cost"),
        F.max_by(F.when(has_sub, F.coalesce("MRR", F.lit(0))), F.when(has_sub, F.col("MonthStart"))).alias("MRR"),
    ).select(
        as_double("Revenue").alias("Revenue"),
        margin_pct(zero_revenue_as_zero=True).alias("GrossMarginPct"),
        as_double(F.coalesce("MRR", F.lit(0))).alias("MRR"),
        as_double(F.coalesce("MRR", F.lit(0)) * 12).alias("ARR"),
        F.lit(None).cast("long").alias("Active"),
        F.lit(None).cast("double").alias("ChurnRate"),
    )
    as_of = F.lit(filters.end) if filters.end is not None else calendar_bounds(star.dim_date)[1]
    subs = churn_rate(star.fact_subscriptions, as_of).select(
        *[F.lit(None).cast("double").alias(c) for c in ("Revenue", "GrossMarginPct", "MRR", "ARR")],
        F.col("Active").cast("long"),
        "ChurnRate",
    )
    # Two one-row results are stacked and folded into one row, without a join.
    both = sales.unionByName(subs)
    return both.agg(*[F.max(c).alias(c) for c in ("Revenue", "GrossMarginPct", "MRR", "ARR", "Active", "ChurnRate")])


def monthly_business_review(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """One row per month having calendar days: sales, MRR, web traffic, spend, budget and ROAS.

    Sales follow the filters. Web sums take every stored report whose DateKey
    is a calendar day of the month (repeats and restatements included);
    budget sums take rows keyed on the month's first day. Each source is
    aggregated to months before the joins.
    """
    months = calendar_months(star.dim_date)
    sales = sales_totals(
        star,
        filters,
        keys=["MonthStart"],
        measures={"Revenue": "Revenue", "Cost": "Cost", "MRR": "MRR"},
    )
    days = star.dim_date.select("DateKey", F.trunc("Date", "month").alias("MonthStart"))
    web = star.fact_web.join(days, "DateKey").groupBy("MonthStart").agg(
        F.sum("Sessions").alias("Sessions"), F.sum("Conversions").alias("Conversions"), F.sum("Spend").alias("Spend")
    )
    budget = star.fact_budget.groupBy(F.col("DateKey").alias("_key")).agg(F.sum("BudgetRevenue").alias("BudgetRevenue"))
    joined = (
        months.join(sales, "MonthStart", "left")
        .join(web, "MonthStart", "left")
        .join(budget, month_key(F.col("MonthStart")) == F.col("_key"), "left")
    )
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return joined.select(
        F.col("MonthStart").alias("Month"),
        as_double(z("Revenue")).alias("Revenue"),
        as_double(z("Cost")).alias("Cost"),
        as_double(z("MRR")).alias("MRR"),
        as_double(z("BudgetRevenue")).alias("BudgetRevenue"),
        z("Sessions").cast("long").alias("Sessions"),
        z("Conversions").cast("long").alias("Conversions"),
        as_double(z("Spend")).alias("Spend"),
        ratio(z("Revenue"), z("Spend")).alias("ROAS"),
    )


def kpi_by_filter_value(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Revenue, Cost and GrossMarginPct for each single value of the channel, country and segment filters.

    Sales are summed once per (ChannelName, Country, Segment) -- a small
    table -- and grouping sets then total it per dimension. Every filter
    value gets a row; a value without sales has 0 revenue and cost and a
    GrossMarginPct of 0.
    """
    base = sales_totals(star, filters, keys=["ChannelName", "Country", "Segment"])
    sets = base.groupingSets(
        [["ChannelName"], ["Country"], ["Segment"]], "ChannelName", "Country", "Segment"
    ).agg(F.sum("Revenue").alias("Revenue"), F.sum("Cost").alias("Cost"), F.grouping_id().alias("_g"))
    # grouping_id bits are (ChannelName, Country, Segment): 3 = by channel, 5 = by country, 6 = by segment.
    by_channel, by_country = F.col("_g") == 3, F.col("_g") == 5
    dimension = F.when(by_channel, F.lit("Channel")).when(by_country, F.lit("Country")).otherwise(F.lit("Segment"))
    value = F.when(by_channel, F.col("ChannelName")).when(by_country, F.col("Country")).otherwise(F.col("Segment"))
    per_value = sets.select(dimension.alias("Dimension"), value.alias("Value"), "Revenue", "Cost")
    domains = filter_values(star)
    joined = domains.join(per_value, ["Dimension", "Value"], "left").select(
        "Dimension", "Value", F.coalesce("Revenue", F.lit(0)).alias("Revenue"), F.coalesce("Cost", F.lit(0)).alias("Cost")
    )
    return joined.select(
        "Dimension",
        "Value",
        as_double("Revenue").alias("Revenue"),
        as_double("Cost").alias("Cost"),
        margin_pct(zero_revenue_as_zero=True).alias("GrossMarginPct"),
    )
