"""The dashboard's sales and traffic reports under several saved filter settings at once.

However many views there are, sales lines and web reports are each read once, and
lines move once, to meet their customers. Each then counts under every view that it belongs
to, at that view's price, and is summed where it is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.functions import as_double, month_label, repriced_revenue, zero_if_null
from retailpulse.model import Filters, StarSchema
from retailpulse.operators.enrich import sales_enriched, web_enriched
from retailpulse.operators.filters import date_range_condition

SAVED_VIEWS: dict[str, Filters] = {
    "all": Filters(),
    "paid_2024": Filters(start="2024-01-01", end="2024-12-31", channels=("Search Ads", "Social Ads")),
    "europe_offer": Filters(countries=("Italy", "Netherlands", "Poland", "Sweden"), segments=("Consumer",),
                            extra_discount="0.05"),
}


def dates_and_channels(view: Filters) -> Column:
    chosen = date_range_condition(view)
    return chosen & F.col("ChannelName").isin(list(view.channels)) if view.channels else chosen


def customers(view: Filters) -> Column:
    chosen = F.lit(True)
    for column, values in (("Country", view.countries), ("Segment", view.segments)):
        if values:
            chosen = chosen & F.col(column).isin(list(values))
    return chosen


def for_each_view(rows: DataFrame, views: Mapping[str, Filters], belongs: Callable[[Filters], Column], **measures) -> DataFrame:
    """Repeat each row for the views that it ``belongs`` to, with ``measures`` taken under each view."""
    entries = [
        F.when(belongs(view), F.struct(F.lit(name).alias("View"), *[m(view).alias(k) for k, m in measures.items()]))
        for name, view in views.items()
    ]
    return rows.select("*", F.inline(F.array_compact(F.array(*entries))))


def saved_view_reports(star: StarSchema, views: Mapping[str, Filters] = SAVED_VIEWS) -> DataFrame:
    """Revenue, recurring revenue, cost, sessions and spend of each view: in total, by month, channel and category.

    One row per View, Report (``total``, ``month``, ``channel`` or ``category``)
    and Item that has sales or traffic; every view has a total. Traffic has no
    product, so category rows leave Sessions and Spend null. A line counts once
    per version of its customer, as in all sales reports.
    """
    lines = sales_enriched(star).withColumn("Month", month_label("Date"))
    priced = for_each_view(lines, views, lambda view: dates_and_channels(view) & customers(view),
                           RevenueAdj=lambda view: repriced_revenue(view.extra_discount).cast("decimal(38,8)"))
    sales = priced.groupBy("View", "Month", "ChannelName", "Category").agg(
        F.sum("RevenueAdj").alias("Revenue"), F.sum(F.when(F.col("IsSubscription") == 1, F.col("RevenueAdj"))).alias("MRR"),
        F.sum("CostAmt").alias("Cost"))

    traffic = for_each_view(web_enriched(star).withColumn("Month", month_label("Date")), views, dates_and_channels)
    traffic = traffic.groupBy("View", "Month", "ChannelName").agg(F.sum("Sessions").alias("Sessions"), F.sum("Spend").alias("Spend"))

    names = star.dim_date.limit(1).select(F.explode(F.array(*[F.lit(name) for name in views])).alias("View"))
    rows = sales.unionByName(traffic, allowMissingColumns=True).unionByName(names, allowMissingColumns=True)
    reports = {"total": F.lit("total"), "month": F.col("Month"), "channel": F.col("ChannelName"), "category": F.col("Category")}
    shown = F.array(*[F.struct(F.lit(name).alias("Report"), item.alias("Item")) for name, item in reports.items()])
    sums = rows.select("*", F.inline(shown)).where("Item is not null").groupBy("View", "Report", "Item").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in ("Revenue", "MRR", "Cost", "Sessions", "Spend")])
    with_traffic = F.col("Report") != "category"
    return sums.select(
        "View", "Report", "Item", *[as_double(name).alias(name) for name in ("Revenue", "MRR", "Cost")],
        F.when(with_traffic, F.col("Sessions")).cast("long").alias("Sessions"),
        F.when(with_traffic, as_double("Spend")).alias("Spend"))
