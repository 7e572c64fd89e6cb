"""Forecasts learned from the tables: monthly revenue per category, and the risk that a subscription ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions import as_double, line_revenue, month_start, zero_if_null
from retailpulse.model import StarSchema
from retailpulse.operators.enrich import parse_subscription_dates


def months_after(day: dt.date, months: int) -> dt.date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def seasonal_forecast(monthly: DataFrame, first: dt.date, months: int) -> DataFrame:
    """Forecast ``months`` (at most 12) months of revenue per Category from the months before ``first``.

    ``monthly`` has Category, Month (first day) and Revenue. A forecast is the
    category's mean month of the last year, times the calendar month's share of
    the last two years and the growth since, both taken over all
    categories together: single categories are too noisy for either.
    Without two years of sales, no growth is assumed.
    """
    ago = F.months_between(F.lit(first), "Month").cast("int")  # 1 is the last known month
    known = monthly.where(F.col("Month") < F.lit(first)).withColumn("ago", ago)
    level = F.sum(F.when(F.col("ago") <= 12, F.col("Revenue"))) / F.least(F.lit(12), F.max("ago"))
    levels = known.groupBy("Category").agg(as_double(zero_if_null(level)).alias("level"))
    # At most twelve rows, one per calendar month.
    year = Window.partitionBy(F.lit(0))
    seasons = (
        known.where("ago <= 24").groupBy(F.pmod(-F.col("ago"), F.lit(12)).alias("ahead")).agg(
            as_double(F.sum("Revenue")).alias("both"),
            as_double(zero_if_null(F.sum(F.when(F.col("ago") <= 12, F.col("Revenue"))))).alias("last"),
            F.max("ago").alias("oldest"))
        .withColumns({"all": F.sum("both").over(year), "recent": F.sum("last").over(year), "oldest": F.max("oldest").over(year)})
    )
    before = F.col("all") - F.col("recent")
    growth = F.when((F.col("oldest") == 24) & (before > 0) & (F.col("recent") > 0), F.col("recent") / before).otherwise(1.0)
    # From the middle of the last year to the middle of the month forecast.
    trend = F.pow(F.least(F.greatest(growth, F.lit(0.5)), F.lit(2.0)), (F.col("ahead") + 6.5) / 12)
    seasons = seasons.select("ahead", F.when(F.col("all") > 0, 12 * F.col("both") / F.col("all") * trend).alias("factor"))
    ahead = levels.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead"))
    return ahead.join(seasons, "ahead", "left").select(
        "Category", F.add_months(F.lit(first), F.col("ahead")).alias("Month"),
        (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("Forecast"))


def revenue_forecast(star: StarSchema, test_from: dt.date = dt.date(2024, 12, 1), months: int = 6) -> DataFrame:
    """Forecast ``months`` months from ``test_from`` on, beside what was sold, and as many after those.

    The test months are forecast only from sales before them, so their error
    shows what to expect of the later ones, which learn from the test months too.
    Each sales line counts once, however often it was delivered.
    """
    future_from = months_after(test_from, months)
    lines = star.fact_sales.dropDuplicates(["SalesLineID"])
    monthly = (
        lines.join(star.dim_date.select("DateKey", "Date"), "DateKey")
        .join(star.dim_product.select("ProductID", "Category"), "ProductID")
        .groupBy("Category", month_start("Date").alias("Month")).agg(zero_if_null(F.sum(line_revenue())).alias("Revenue"))
    )
    test = seasonal_forecast(monthly, test_from, months)
    test = test.join(monthly, ["Category", "Month"], "left").select(
        "Category", "Month", F.lit("test").alias("Phase"), as_double(zero_if_null("Revenue")).alias("Actual"), "Forecast")
    started = monthly.where(F.col("Month") < F.lit(test_from)).select("Category")
    future = seasonal_forecast(monthly, future_from, months).join(started, "Category", "left_semi").select(
        "Category", "Month", F.lit("future").alias("Phase"), F.lit(None).cast("double").alias("Actual"), "Forecast")
    return test.unionByName(future)


# An estimate for a plan and tenure counts as much as this many subscriptions of average risk added to it.
AVERAGE_SUBSCRIPTIONS = 50
MONTHS_AHEAD = 3


def subscription_churn_risk(star: StarSchema, as_of: dt.date) -> DataFrame:
    """Probability that each subscription running on ``as_of`` ends within three months, and whether it did.

    A survival model: of the subscriptions of a plan that reached a tenure (in
    steps of three months), the share that ended within the next step. Only
    what was known before ``as_of`` counts: a later end is open, and such a
    subscription leaves the comparison in its present step, counting half. Small groups are drawn
    to the average over all plans and tenures.
    """
    day = F.lit(as_of)
    subscriptions = parse_subscription_dates(star.fact_subscriptions).where(F.col("StartDate") < day)
    ended = F.coalesce(F.col("EndDate") < day, F.lit(False))
    until = F.greatest(F.when(ended, F.col("EndDate")).otherwise(day), "StartDate")
    known = subscriptions.withColumns({
        "ended": ended, "step": F.floor(F.months_between(until, "StartDate") / MONTHS_AHEAD).cast("int")})

    # One row per plan and step from here on.
    longer = Window.partitionBy("ProductID").orderBy(F.desc("step"))
    steps = known.groupBy("ProductID", "step").agg(F.count(F.lit(1)).alias("leaving"), F.count_if("ended").alias("ends"))
    steps = steps.withColumn("exposed", F.sum("leaving").over(longer) - (F.col("leaving") - F.col("ends")) / 2)
    everywhere = Window.partitionBy(F.lit(0))
    average = F.sum("ends").over(everywhere) / F.sum("exposed").over(everywhere)
    risk = (F.col("ends") + AVERAGE_SUBSCRIPTIONS * average) / (F.col("exposed") + AVERAGE_SUBSCRIPTIONS)
    risks = steps.select(F.col("ProductID").alias("plan"), F.col("step").alias("reached"), risk.alias("Risk"))

    last = F.date_sub(F.add_months(day, MONTHS_AHEAD), 1)
    running = known.where(~F.col("ended"))
    # Every running subscription is counted in its own step, so each one finds a row.
    same = F.col("ProductID").eqNullSafe(F.col("plan")) & (F.col("step") == F.col("reached"))
    return running.join(risks, same).select(
        "SubscriptionID", "CustomerID", as_double("Risk").alias("Risk"),
        F.coalesce(F.col("EndDate") <= last, F.lit(False)).alias("Ended"))
