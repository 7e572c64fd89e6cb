"""Budget against actuals: actual revenue at the budget's grain, variance and load checks.

Budgets are set per month (key ``yyyyMM01``), product category and channel.
Amounts are monthly and not prorated for a partial month, and country and
segment lists shrink actuals but never the budget.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.functions import as_double, month_key, ratio, zero_if_null
from retailpulse.model import Filters, StarSchema
from retailpulse.operators.enrich import budget_enriched, month_key_calendar
from retailpulse.operators.sales import sales_totals

DEFAULT = Filters()


def actuals_monthly_decimal(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    sums = sales_totals(
        star, filters, keys=["DateKeyMonth", "Category", "ChannelName"], measures={"Revenue": "Revenue"},
        where=F.col("Category").isNotNull() & F.col("ChannelName").isNotNull(),
    )
    return sums.select("DateKeyMonth", "Category", "ChannelName", zero_if_null("Revenue").alias("Revenue"))


def actuals_monthly(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Actual revenue per (DateKeyMonth, Category, ChannelName); null keys dropped."""
    a = actuals_monthly_decimal(star, filters)
    return a.select(F.col("DateKeyMonth").cast("int"), "Category", "ChannelName", as_double("Revenue").alias("Revenue"))


def budget_variance(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Actuals left joined to the budget on month key, Category and ChannelName, ordered by month.

    Matching is exact. An actual without budget keeps null budget and
    variance; budgets without actuals are omitted; a repeated budget cell
    repeats the actual. Each budget row is used once -- never spread per day.
    VarPct is null on a null or zero budget.
    """
    actual = actuals_monthly_decimal(star, filters)
    budget = budget_enriched(star).select(
        F.col("DateKey").alias("DateKeyMonth"), "Category", "ChannelName", "BudgetRevenue"
    )
    joined = actual.join(budget, ["DateKeyMonth", "Category", "ChannelName"], "left")
    var = F.col("Revenue") - F.col("BudgetRevenue")
    return joined.select(
        F.col("DateKeyMonth").cast("int"),
        F.date_format(F.try_to_date(F.col("DateKeyMonth").cast("string"), "yyyyMMdd"), "yyyy-MM").alias("Month"),
        "Category",
        "ChannelName",
        as_double("Revenue").alias("Revenue"),
        as_double("BudgetRevenue").alias("BudgetRevenue"),
        as_double(var).alias("VarToBudget"),
        ratio(var, "BudgetRevenue").alias("VarPct"),
    ).orderBy("DateKeyMonth")


def budget_variance_rollup(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Monthly actual and budgeted revenue over all categories and channels, every calendar month.

    Budget rows keyed on another day than a month's first count nowhere.
    """
    months = month_key_calendar(star.dim_date).select("DateKeyMonth").distinct()
    actual = sales_totals(star, filters, keys=["DateKeyMonth"], measures={"Revenue": "Revenue"})
    budget = star.fact_budget.groupBy(F.col("DateKey").alias("DateKeyMonth")).agg(
        F.sum("BudgetRevenue").alias("BudgetRevenue")
    )
    joined = months.join(actual, "DateKeyMonth", "left").join(budget, "DateKeyMonth", "left")
    revenue = F.coalesce("Revenue", F.lit(0))
    plan = F.coalesce("BudgetRevenue", F.lit(0))
    return joined.select(
        F.col("DateKeyMonth").cast("int"),
        as_double(revenue).alias("Revenue"),
        as_double(plan).alias("BudgetRevenue"),
        as_double(revenue - plan).alias("VarToBudget"),
        ratio(revenue - plan, plan).alias("VarPct"),
    )


def budget_load_check(star: StarSchema) -> DataFrame:
    """Flag budget cells (DateKey, Category, ChannelID) that should not be used as they are.

    BadMonth: the key is not the first day of a month having calendar days.
    UnknownCategory: no product has exactly this Category (case and spaces
    count). UnknownChannel: no such channel. NullBudget: a row of the cell
    lacks BudgetRevenue. Repeated: the cell has several stored rows. Only
    cells with a flag are returned; the budget itself is not changed.
    """
    cells = star.fact_budget.groupBy("DateKey", "Category", "ChannelID").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.max(F.col("BudgetRevenue").isNull().cast("int")).alias("_null"),
    )
    months = star.dim_date.select(month_key("Date").alias("DateKey")).distinct().withColumn("_month", F.lit(True))
    categories = star.dim_product.select("Category").distinct().withColumn("_category", F.lit(True))
    channels = star.dim_channel.select("ChannelID").distinct().withColumn("_channel", F.lit(True))
    checked = (
        cells.join(months, "DateKey", "left")
        .join(categories, "Category", "left")
        .join(channels, "ChannelID", "left")
    )
    flagged = checked.select(
        F.col("DateKey").cast("int"),
        "Category",
        F.col("ChannelID").cast("int"),
        F.col("Rows").cast("long"),
        F.col("_month").isNull().alias("BadMonth"),
        F.col("_category").isNull().alias("UnknownCategory"),
        F.col("_channel").isNull().alias("UnknownChannel"),
        (F.col("_null") == 1).alias("NullBudget"),
        (F.col("Rows") > 1).alias("Repeated"),
    )
    flags = ("BadMonth", "UnknownCategory", "UnknownChannel", "NullBudget", "Repeated")
    return flagged.where(reduce(lambda a, b: a | b, [F.col(f) for f in flags]))


def budget_mrr_variance(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Monthly recurring revenue against the budget's BudgetMRR, for every calendar month.

    MRR is the revenue of subscription-flagged lines in the month (as in the
    MRR series); BudgetMRR sums the budget rows keyed on the month's first day.
    Both are 0 when absent; VarPct is null on a zero budget.
    """
    months = star.dim_date.select(F.trunc("Date", "month").alias("MonthStart")).distinct()
    actual = sales_totals(
        star, filters, keys=["MonthStart"], measures={"MRR": "Revenue"}, where=F.col("IsSubscription") == 1
    )
    plan = star.fact_budget.groupBy(F.col("DateKey").alias("_key")).agg(F.sum("BudgetMRR").alias("BudgetMRR"))
    joined = months.join(actual, "MonthStart", "left").join(plan, month_key(F.col("MonthStart")) == F.col("_key"), "left")
    mrr = F.coalesce("MRR", F.lit(0))
    budgeted = F.coalesce("BudgetMRR", F.lit(0))
    return joined.select(
        F.col("MonthStart").alias("Month"),
        as_double(mrr).alias("MRR"),
        as_double(budgeted).alias("BudgetMRR"),
        as_double(mrr - budgeted).alias("VarToBudget"),
        ratio(mrr - budgeted, budgeted).alias("VarPct"),
    )
