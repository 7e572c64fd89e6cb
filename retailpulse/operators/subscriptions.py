"""Recurring revenue, subscriber counts, churn and cohort retention.

MRR is revenue of subscription-flagged sales lines. Subscriber counts read
only the subscriptions table, with dates parsed leniently, and ignore the
sales filters. Distinct customers are counted by grouping on CustomerID
first and summing flags afterwards: the first aggregation combines rows
map-side, so a customer holding many subscriptions never lands in one task,
and no row is duplicated per measure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions import as_double, line_revenue, month_end, month_start, ratio, zero_if_null
from retailpulse.model import Filters, StarSchema
from retailpulse.operators.enrich import parse_subscription_dates
from retailpulse.operators.filters import active_condition, subscription_lines
from retailpulse.operators.revenue import monthly_revenue_decimal
from retailpulse.operators.sales import sales_totals
from retailpulse.operators.series import month_spine, one_month, spine_bounds, year_over_year

DEFAULT = Filters()


def mrr_monthly(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Revenue of subscription lines per calendar month (Month = month end), gap-free."""
    series = monthly_revenue_decimal(star, filters, subscriptions_only=True, value="MRR")
    return series.select(month_end("MonthStart").alias("Month"), as_double("MRR").alias("MRR"))


def mrr_yoy(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Year-over-year growth of the gap-free MRR series (Month = month end)."""
    series = monthly_revenue_decimal(star, filters, subscriptions_only=True, value="MRR")
    return year_over_year(series, "MonthStart", "MRR").select(month_end("MonthStart").alias("Month"), "YoY")


def mrr_arr_current_decimal(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    monthly = sales_totals(
        star, filters, keys=["MonthStart"], measures={"MRR": "Revenue"},
        where=F.col("IsSubscription") == 1,
    )
    latest = monthly.agg(F.max_by(F.coalesce("MRR", F.lit(0)), "MonthStart").alias("MRR"))
    return latest.select(F.coalesce("MRR", F.lit(0)).alias("MRR"))


def mrr_arr_current(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """MRR of the latest month having subscription lines (0 if none) and ARR = 12 x MRR.

    The latest such month counts even when it is partial or long past; ARR is
    computed from the unrounded MRR.
    """
    mrr = mrr_arr_current_decimal(star, filters)
    return mrr.select(as_double("MRR").alias("MRR"), as_double(F.col("MRR") * 12).alias("ARR"))


def _day(value: Column | dt.date | str) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def subscriber_counts(fact_subscriptions: DataFrame, as_of: Column | dt.date | str) -> DataFrame:
    """Active, New and Churned distinct customers for ``as_of``, in one pass.

    Active: a subscription with StartDate <= as_of <= EndDate (null EndDate is
    open). New: a subscription starting in as_of's calendar month, even after
    as_of. Churned: a subscription ending in that month, even if another one
    of the customer continues.
    """
    subs = parse_subscription_dates(fact_subscriptions)
    day = _day(as_of)
    month = F.trunc(day, "month")
    flags = subs.groupBy("CustomerID").agg(
        F.max(active_condition(day).cast("int")).alias("a"),
        F.max((F.trunc("StartDate", "month") == month).cast("int")).alias("n"),
        F.max((F.trunc("EndDate", "month") == month).cast("int")).alias("c"),
    )
    # CustomerID is never null by the table's promise; a null would be no customer.
    flags = flags.where(F.col("CustomerID").isNotNull())
    return flags.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("Active"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("New"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("Churned"),
    )


def churn_formula() -> Column:
    """Churned / max(Active + Churned - New, 1)."""
    base = F.greatest(F.col("Active") + F.col("Churned") - F.col("New"), F.lit(1))
    return ratio(F.col("Churned"), base)


def active_subscribers(fact_subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    return subscriber_counts(fact_subscriptions, as_of).select("Active")


def new_subscribers(fact_subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    return subscriber_counts(fact_subscriptions, as_of).select("New")


def churned_subscribers(fact_subscriptions: DataFrame, as_of: dt.date | str) -> DataFrame:
    return subscriber_counts(fact_subscriptions, as_of).select("Churned")


def churn_rate(fact_subscriptions: DataFrame, as_of: Column | dt.date | str) -> DataFrame:
    """Active, New, Churned and ChurnRate for ``as_of``; the formula is kept as is.

    A customer ending on or after as_of within the month is both active and
    churned.
    """
    counts = subscriber_counts(fact_subscriptions, as_of)
    return counts.select("Active", "New", "Churned", churn_formula().alias("ChurnRate"))


def churn_rate_monthly(star: StarSchema) -> DataFrame:
    """Active, New, Churned and ChurnRate at the last day of every month of the month spine.

    A customer's subscriptions cover ranges of months, which may overlap. Taken
    in the order of their first month, each adds only the months after those
    already covered: +1 where they begin, -1 behind their end. The running
    total of these steps is the number of active customers, so a subscription
    costs a few rows however long it lasts.
    """
    subs = parse_subscription_dates(star.fact_subscriptions).where(F.col("CustomerID").isNotNull())
    first, last = spine_bounds(star.dim_date)
    start_m = F.trunc("StartDate", "month")
    end_m = F.trunc("EndDate", "month")
    # Last month whose last day is still <= EndDate.
    last_active = F.when(F.last_day("EndDate") == F.col("EndDate"), end_m).otherwise(F.add_months(end_m, -1))
    ranges = (
        subs.where(F.col("StartDate").isNotNull())
        .select("CustomerID", F.greatest(start_m, first).alias("_from"),
                F.least(F.coalesce(last_active, last), last).alias("_to"))
        .where(F.col("_from") <= F.col("_to"))
        # At most one range per customer and month, even of an account with very many subscriptions.
        .groupBy("CustomerID", "_from").agg(F.max("_to").alias("_to"))
    )
    before = Window.partitionBy("CustomerID").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    added = ranges.withColumn("_covered", F.max("_to").over(before)).where(
        F.col("_covered").isNull() | (F.col("_to") > F.col("_covered")))
    steps = added.select(F.explode(F.array(
        F.struct(F.greatest("_from", F.add_months("_covered", 1)).alias("MonthStart"), F.lit(1).alias("a")),
        F.struct(F.add_months("_to", 1).alias("MonthStart"), F.lit(-1).alias("a")),
    )).alias("_step")).select("_step.*", F.lit(0).alias("n"), F.lit(0).alias("c"))
    started = subs.select("CustomerID", start_m.alias("MonthStart")).distinct().select(
        "MonthStart", F.lit(0).alias("a"), F.lit(1).alias("n"), F.lit(0).alias("c"))
    ended = subs.select("CustomerID", end_m.alias("MonthStart")).distinct().select(
        "MonthStart", F.lit(0).alias("a"), F.lit(0).alias("n"), F.lit(1).alias("c"))
    per_month = steps.unionByName(started).unionByName(ended).groupBy("MonthStart").agg(
        F.sum("a").alias("_change"), F.sum("n").alias("New"), F.sum("c").alias("Churned")
    )
    spine = month_spine(star.dim_date).select(F.col("Month").alias("MonthStart"))
    counts = spine.join(per_month, "MonthStart", "left").withColumn(
        "Active", F.sum("_change").over(Window.orderBy("MonthStart"))
    ).select(
        F.last_day("MonthStart").alias("AsOf"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("Active", "New", "Churned")],
    )
    return counts.withColumn("ChurnRate", churn_formula())


def cohort_sizes(fact_subscriptions: DataFrame) -> DataFrame:
    """Subscription rows (not customers) per start month; null starts are left out."""
    subs = parse_subscription_dates(fact_subscriptions).where(F.col("StartDate").isNotNull())
    return subs.groupBy(F.trunc("StartDate", "month").alias("Cohort")).agg(
        F.count(F.lit(1)).alias("CohortSize")
    )


def cohort_retention(star: StarSchema) -> DataFrame:
    """Share of each start-month cohort still running in every month of the month spine.

    A subscription is retained in month m if its start month <= m and it has
    no end or its end month >= m (the end month counts). Subscriptions are
    first counted per (cohort, end month), so the work afterwards depends on
    the calendar's length, not on the number of subscriptions; each count is
    spread over the spine months it covers. Months before a cohort's start
    have Retained 0. MonthOffset numbers spine months from 0; AgeMonths is
    the month's distance from the cohort, negative before the start.
    """
    subs = parse_subscription_dates(star.fact_subscriptions).where(F.col("StartDate").isNotNull())
    grouped = subs.groupBy(
        F.trunc("StartDate", "month").alias("Cohort"), F.trunc("EndDate", "month").alias("EndMonth")
    ).agg(F.count(F.lit(1)).alias("n"))
    first, last = spine_bounds(star.dim_date)
    lo = F.greatest("Cohort", first)
    hi = F.least(F.coalesce("EndMonth", last), last)
    covered = F.when(lo <= hi, F.sequence(lo, hi, one_month())).otherwise(F.array().cast("array<date>"))
    retained = (
        grouped.select("Cohort", "n", F.explode(covered).alias("Month"))
        .groupBy("Cohort", "Month")
        .agg(F.sum("n").alias("Retained"))
    )
    sizes = grouped.groupBy("Cohort").agg(F.sum("n").alias("CohortSize"))
    grid_months = F.when(first <= last, F.sequence(first, last, one_month())).otherwise(
        F.array().cast("array<date>"))
    grid = sizes.select("Cohort", "CohortSize", F.explode(grid_months).alias("Month"))
    full = grid.join(retained, ["Cohort", "Month"], "left")
    return full.select(
        "Cohort",
        "Month",
        F.months_between("Month", first).cast("int").alias("MonthOffset"),
        F.months_between("Month", "Cohort").cast("int").alias("AgeMonths"),
        F.coalesce("Retained", F.lit(0)).cast("long").alias("Retained"),
        F.col("CohortSize").cast("long").alias("CohortSize"),
        ratio(F.coalesce("Retained", F.lit(0)), "CohortSize").alias("Retention"),
    )


def cohort_age_retention(star: StarSchema) -> DataFrame:
    """The cohort triangle: cohort_retention rows with AgeMonths >= 0."""
    return cohort_retention(star).where(F.col("AgeMonths") >= 0).select(
        "Cohort", "AgeMonths", "Retained", "CohortSize", "Retention"
    )


def cohort_matrix(star: StarSchema, offsets: int | None = None, by: str = "MonthOffset") -> DataFrame:
    """Cohort retention as a wide table: one row per cohort, columns ``M+0 ... M+n``.

    ``by`` chooses the axis: ``MonthOffset`` (the i-th month of the month
    spine, the dashboard's heatmap axis) or ``AgeMonths`` (months since the
    cohort's start, empty before it). The number of columns is the spine's
    length; pass ``offsets`` to skip counting it. Cohorts come ascending; no
    cohorts give no rows.
    """
    if by not in ("MonthOffset", "AgeMonths"):
        raise ValueError("by must be MonthOffset or AgeMonths")
    if offsets is None:
        offsets = month_spine(star.dim_date).count()
    labels = [f"M+{i}" for i in range(offsets)]
    retention = cohort_retention(star)
    if by == "AgeMonths":
        retention = retention.where(F.col("AgeMonths") >= 0)
    labelled = retention.withColumn("_label", F.concat(F.lit("M+"), F.col(by).cast("string")))
    wide = labelled.groupBy("Cohort").pivot("_label", labels).agg(F.first("Retention"))
    return wide.orderBy("Cohort")


def subscription_billing_check(star: StarSchema) -> DataFrame:
    """Customers who were subscribed in a month but not charged, and customers charged without a subscription.

    Covers the months of :func:`month_spine`. A subscription counts in every
    month that it touches. Any subscription-flagged line is a charge, whatever
    its product or amount; copies of a line add nothing to Amount.
    """
    first, last = spine_bounds(star.dim_date)
    periods = parse_subscription_dates(star.fact_subscriptions).where("StartDate is not null").select(
        "CustomerID", F.greatest(F.trunc("StartDate", "month"), first).alias("_from"),
        F.least(F.trunc("EndDate", "month"), last).alias("_to"))
    subscribed = periods.where("_from <= _to").select(
        "CustomerID", F.explode(F.sequence("_from", "_to", one_month())).alias("Month"), F.lit(True).alias("subscribed"))
    charges = subscription_lines(star.fact_sales).dropDuplicates(["SalesLineID"]).join(
        star.dim_date.select("DateKey", month_start("Date").alias("Month")), "DateKey")
    charged = charges.join(month_spine(star.dim_date).select("Month"), "Month").select(
        "CustomerID", "Month", F.lit(True).alias("charged"), line_revenue().alias("Revenue"))
    both = subscribed.unionByName(charged, allowMissingColumns=True).where("CustomerID is not null")
    return both.groupBy("CustomerID", "Month").agg(
        F.max("subscribed").alias("subscribed"), F.max("charged").alias("charged"), F.sum("Revenue").alias("Revenue"),
    ).where("subscribed is null or charged is null").select(
        "CustomerID", "Month", F.when(F.col("charged").isNull(), "not charged").otherwise("not subscribed").alias("Issue"),
        as_double(zero_if_null("Revenue")).alias("Amount"))
