"""Line-level views: derived measures, parsed dates and dimension joins.

Joins to the calendar, product and channel dimensions are plain equi-joins;
the planner broadcasts a dimension when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
beyond it, so no dimension is forced into memory. The customer dimension
grows with the business and is never forced to broadcast either. Joining
lines to it moves every line by CustomerID, so it comes first, while lines hold
only their stored numbers; attributes and measures would make them much wider.
The partition of a hot customer (a shared guest account holding a large share
of all lines) is split by adaptive execution's skew join. The report
aggregations in :mod:`retailpulse.operators.sales` avoid the problem altogether
by aggregating before they join customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.functions import (
    key_to_date,
    line_cost,
    line_revenue,
    month_end,
    month_key,
    month_label,
    month_start,
    parse_day_text,
)
from retailpulse.model import StarSchema


def with_line_measures(fact_sales: DataFrame) -> DataFrame:
    """Add exact decimal ``Revenue`` and ``CostAmt`` to every sales line."""
    return fact_sales.withColumns({"Revenue": line_revenue(), "CostAmt": line_cost()})


def month_key_calendar(dim_date: DataFrame) -> DataFrame:
    """Calendar days with ``DateKeyMonth``, the ``yyyyMM01`` key budgets use."""
    return dim_date.withColumn("DateKeyMonth", month_key("Date"))


def month_bucket(fact_sales: DataFrame) -> DataFrame:
    """Read each line's ``yyyyMMdd`` DateKey as Day, MonthStart, MonthEnd, MonthLabel.

    Impossible keys such as 20240231 give null; days outside the calendar
    still parse, as the calendar is not consulted.
    """
    day = key_to_date("DateKey")
    return fact_sales.select(
        "SalesLineID",
        "DateKey",
        day.alias("Day"),
        month_start(day).alias("MonthStart"),
        month_end(day).alias("MonthEnd"),
        month_label(day).alias("MonthLabel"),
    )


def parse_subscription_dates(fact_subscriptions: DataFrame) -> DataFrame:
    """Parse StartDate and EndDate text into dates (unparseable text is null).

    A null EndDate means still active and a null StartDate means the
    subscription never starts. Rows ending before they start are kept.
    """
    return fact_subscriptions.withColumns(
        {"StartDate": parse_day_text("StartDate"), "EndDate": parse_day_text("EndDate")}
    )


def budget_key_cast(fact_budget: DataFrame) -> DataFrame:
    """Type the budget's month key as an integer, failing on a missing key.

    A key stored as text must be a whole number; keys are not corrected, so a
    key on the 15th stays as it is.
    """
    key = F.col("DateKey")
    if dict(fact_budget.dtypes)["DateKey"] in ("int", "smallint", "tinyint"):
        typed = key.cast("int")
    else:
        exact = key.try_cast("decimal(20,4)")
        typed = F.when(exact == F.floor(exact), exact.try_cast("int"))
    shown = F.coalesce(key.cast("string"), F.lit("null"))
    message = F.concat(F.lit("budget DateKey is missing or not a whole number: "), shown)
    check = F.when(typed.isNull(), F.raise_error(message)).otherwise(typed)
    return fact_budget.withColumn("DateKey", check.cast("int"))


def sales_enriched(star: StarSchema) -> DataFrame:
    """Every stored sales line with calendar, product, channel and customer attributes.

    Left joins keep lines whose keys match nothing (null attributes); null
    keys match nothing. A customer with k version rows yields k copies of
    each of its lines, one per version. The customer join is a plain one:
    adaptive execution splits the partitions that a busy customer, or the
    lines without one, make too large.
    Revenue and CostAmt stay decimal;
    the pricing inputs are kept so the what-if repricing can run on top.
    """
    dates = star.dim_date.select("DateKey", "Date")
    products = star.dim_product.select("ProductID", "Category", "Subcategory")
    channels = star.dim_channel.select("ChannelID", "ChannelName", "Type")
    customers = star.dim_customer.select("CustomerID", "Region", "Country", "Segment")
    attributed = (
        star.fact_sales.join(customers, "CustomerID", "left")
        .join(dates, "DateKey", "left")
        .join(products, "ProductID", "left")
        .join(channels, "ChannelID", "left")
    )
    return with_line_measures(attributed)


SALES_ENRICHED_COLUMNS = (
    "SalesLineID",
    "DateKey",
    "Date",
    "ProductID",
    "Category",
    "Subcategory",
    "ChannelID",
    "ChannelName",
    "Type",
    "CustomerID",
    "Region",
    "Country",
    "Segment",
    "Qty",
    "IsSubscription",
    "Revenue",
    "CostAmt",
)


def web_enriched(star: StarSchema) -> DataFrame:
    """Every stored web report, repeats and restatements kept, with Date and channel attributes."""
    dates = star.dim_date.select("DateKey", "Date")
    channels = star.dim_channel.select("ChannelID", "ChannelName", "Type")
    return star.fact_web.join(dates, "DateKey", "left").join(channels, "ChannelID", "left")


def budget_enriched(star: StarSchema) -> DataFrame:
    """Every stored budget row with the ChannelName of its ChannelID (null if unknown)."""
    channels = star.dim_channel.select("ChannelID", "ChannelName")
    return star.fact_budget.join(channels, "ChannelID", "left")


def budget_calendar(star: StarSchema) -> DataFrame:
    """Spread each budget row over the calendar days of its month.

    A month key matches every day whose DateKeyMonth equals it, each carrying
    the full, undivided amount, so these rows must never be summed. A key
    that is no month's first day gets one row with null day columns.
    """
    days = month_key_calendar(star.dim_date).select("DateKeyMonth", "Date")
    joined = star.fact_budget.join(days, star.fact_budget["DateKey"] == days["DateKeyMonth"], "left")
    return joined.withColumn("MonthLabel", month_label("Date"))
