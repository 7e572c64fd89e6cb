"""Revenue, margin and product reports over the filtered sales lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions import as_double, month_end, ratio, zero_if_null
from retailpulse.model import Filters, StarSchema
from retailpulse.operators.latest import latest_customer_versions
from retailpulse.operators.sales import sales_totals
from retailpulse.operators.series import fill_month_gaps, year_over_year

DEFAULT = Filters()


def margin_pct(revenue: str = "Revenue", cost: str = "Cost", zero_revenue_as_zero: bool = False):
    """(Revenue - Cost) / Revenue; null on zero revenue unless it should read 0."""
    pct = ratio(F.col(revenue) - F.col(cost), F.col(revenue))
    return F.coalesce(pct, F.lit(0.0)) if zero_revenue_as_zero else pct


def revenue_margin(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Total Revenue, Cost, GrossMargin and GrossMarginPct of the filtered sales.

    Sums ignore nulls and are 0 over no rows; a line with null revenue still
    adds its cost. GrossMarginPct is 0 when revenue is 0.
    """
    sums = sales_totals(star, filters).select(
        F.coalesce("Revenue", F.lit(0)).alias("Revenue"), F.coalesce("Cost", F.lit(0)).alias("Cost")
    )
    return sums.select(
        as_double("Revenue").alias("Revenue"),
        as_double("Cost").alias("Cost"),
        as_double(F.col("Revenue") - F.col("Cost")).alias("GrossMargin"),
        margin_pct(zero_revenue_as_zero=True).alias("GrossMarginPct"),
    )


def monthly_revenue_decimal(star: StarSchema, filters: Filters = DEFAULT, subscriptions_only: bool = False,
                            value: str = "Revenue") -> DataFrame:
    """Gap-free monthly revenue keyed by the month's first day (MonthStart), exact."""
    where = F.col("IsSubscription") == 1 if subscriptions_only else None
    monthly = sales_totals(
        star, filters, keys=["MonthStart"], measures={value: "Revenue"}, where=where
    )
    return fill_month_gaps(monthly, "MonthStart", [value])


def revenue_monthly(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Revenue per calendar month (Month = month end), gap-free between the first and last month with lines."""
    series = monthly_revenue_decimal(star, filters)
    return series.select(month_end("MonthStart").alias("Month"), as_double("Revenue").alias("Revenue"))


def revenue_yoy(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Year-over-year growth of the gap-free monthly revenue series (Month = month end)."""
    series = monthly_revenue_decimal(star, filters)
    growth = year_over_year(series, "MonthStart", "Revenue")
    return growth.select(month_end("MonthStart").alias("Month"), "YoY")


def category_margin_decimal(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    keys = ["Category", "Subcategory"]
    where = F.col("Category").isNotNull() & F.col("Subcategory").isNotNull()
    return sales_totals(star, filters, keys=keys, where=where).select(
        *keys, zero_if_null("Revenue").alias("Revenue"), zero_if_null("Cost").alias("Cost")
    )


def category_margin(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Revenue, Cost and GrossMarginPct per (Category, Subcategory); null keys dropped.

    GrossMarginPct is null when revenue is 0.
    """
    sums = category_margin_decimal(star, filters)
    return sums.select(
        "Category",
        "Subcategory",
        as_double("Revenue").alias("Revenue"),
        as_double("Cost").alias("Cost"),
        margin_pct().alias("GrossMarginPct"),
    )


def category_margin_rollup(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Category margin rows (Level 'Subcategory') plus one subtotal per Category (Level 'Category').

    Subtotals sum the subcategory rows, so lines with a null Subcategory count
    in neither; their GrossMarginPct is the ratio of the sums. No grand total.
    """
    sums = category_margin_decimal(star, filters)
    rolled = sums.rollup("Category", "Subcategory").agg(
        F.sum("Revenue").alias("Revenue"), F.sum("Cost").alias("Cost"), F.grouping_id().alias("_level")
    )
    return rolled.where(F.col("_level") < 3).select(
        F.when(F.col("_level") == 0, F.lit("Subcategory")).otherwise(F.lit("Category")).alias("Level"),
        "Category",
        "Subcategory",
        as_double("Revenue").alias("Revenue"),
        as_double("Cost").alias("Cost"),
        margin_pct().alias("GrossMarginPct"),
    )


def product_revenue(star: StarSchema, filters: Filters = DEFAULT, keys: tuple[str, ...] = ("ProductID",)) -> DataFrame:
    where = F.col("ProductID").isNotNull()
    for k in keys:
        where = where & F.col(k).isNotNull()
    return sales_totals(star, filters, keys=list(keys), measures={"Revenue": "Revenue"}, where=where).select(
        *keys, zero_if_null("Revenue").alias("Revenue")
    )


def top_products(star: StarSchema, filters: Filters = DEFAULT, n: int = 25) -> DataFrame:
    """The ``n`` products with the highest revenue, ties broken by the smaller ProductID.

    Ranked 1..n; names and categories are attached after ranking, so a product
    missing from the product table stays, with null attributes. The limit is
    planned as a per-partition top-n, never a global sort.
    """
    ranked = product_revenue(star, filters).orderBy(F.desc("Revenue"), F.asc("ProductID")).limit(n)
    ranked = ranked.withColumn(
        "Rank", F.row_number().over(Window.orderBy(F.desc("Revenue"), F.asc("ProductID"))).cast("int")
    )
    products = star.dim_product.select("ProductID", "ProductName", "Category", "Subcategory")
    return ranked.join(products, "ProductID", "left").select(
        "Rank", "ProductID", "ProductName", "Category", "Subcategory", as_double("Revenue").alias("Revenue")
    )


def top_products_by_category(star: StarSchema, filters: Filters = DEFAULT, n: int = 5) -> DataFrame:
    """The ``n`` highest-revenue products within each Category, ranked 1..n (ties: smaller ProductID).

    The rank filter lets Spark keep only the best ``n`` rows per category in
    each partition before the shuffle.
    """
    per_product = product_revenue(star, filters, keys=("Category", "ProductID"))
    order = Window.partitionBy("Category").orderBy(F.desc("Revenue"), F.asc("ProductID"))
    ranked = per_product.withColumn("Rank", F.row_number().over(order).cast("int")).where(F.col("Rank") <= n)
    names = star.dim_product.select("ProductID", "ProductName")
    return ranked.join(names, "ProductID", "left").select(
        "Category", "Rank", "ProductID", "ProductName", as_double("Revenue").alias("Revenue")
    )


def country_segment_revenue(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Revenue, Cost, Lines and distinct Buyers per customer (Country, Segment), exactly as stored.

    A null Country or Segment forms its own group, so unknown customers and
    accounts without a country are kept.
    """
    sums = sales_totals(star, filters, keys=["Country", "Segment"], count_lines=True, count_buyers=True)
    return sums.select(
        "Country",
        "Segment",
        as_double(F.coalesce("Revenue", F.lit(0))).alias("Revenue"),
        as_double(F.coalesce("Cost", F.lit(0))).alias("Cost"),
        F.col("Lines").cast("long").alias("Lines"),
        F.col("Buyers").cast("long").alias("Buyers"),
    )


SWEEP_STEPS = tuple(Decimal(i) / Decimal(200) for i in range(41))  # 0 to 0.20 in 0.005 steps


def what_if_discount_sweep(
    star: StarSchema, filters: Filters = DEFAULT, steps: tuple[Decimal, ...] = SWEEP_STEPS
) -> DataFrame:
    """Revenue and GrossMarginPct at every extra discount in ``steps``.

    Repriced revenue is linear in Qty x UnitPrice for a fixed discount, so the
    lines are summed once per distinct Discount value (a few thousand at
    most, as discounts have four decimals) and each step is priced from those
    sums -- one pass over the sales however many steps there are. A step of 0
    means no repricing (no floor); cost does not depend on the step.
    """
    base = Filters(filters.start, filters.end, filters.channels, filters.countries, filters.segments)
    per_discount = sales_totals(
        star,
        base,
        keys=["Discount"],
        measures={"QtyPrice": F.col("Qty") * F.col("UnitPrice"), "Cost": "Cost"},
    )
    step_values = F.array(*[F.lit(s).cast("decimal(5,4)") for s in steps])
    exploded = per_discount.withColumn("ExtraDiscount", F.explode(step_values))
    factor = F.lit(1) - (F.col("Discount") + F.col("ExtraDiscount"))
    floored = F.when(factor < 0, F.lit(0)).otherwise(factor)
    price_factor = F.when(F.col("ExtraDiscount") == 0, F.lit(1) - F.col("Discount")).otherwise(floored)
    sums = exploded.groupBy("ExtraDiscount").agg(
        # The sum is narrowed so that the product keeps all of its eight decimals.
        F.sum(F.col("QtyPrice").cast("decimal(30,4)") * price_factor.cast("decimal(6,4)")).alias("Revenue"), F.sum("Cost").alias("Cost")
    )
    # Every step gets a row, priced 0 when no line passes the filters; one calendar row carries the
    # step list, which is then exploded into one row per step.
    all_steps = star.dim_date.limit(1).select(F.explode(step_values).alias("ExtraDiscount"))
    sums = all_steps.join(sums, "ExtraDiscount", "left").select(
        "ExtraDiscount", F.coalesce("Revenue", F.lit(0)).alias("Revenue"), F.coalesce("Cost", F.lit(0)).alias("Cost")
    )
    return sums.select(
        as_double("ExtraDiscount").alias("ExtraDiscount"),
        as_double("Revenue").alias("Revenue"),
        as_double("Cost").alias("Cost"),
        margin_pct(zero_revenue_as_zero=True).alias("GrossMarginPct"),
    )


def revenue_margin_current_customer(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Revenue and margin with each line counted once, under its customer's current version.

    The enriched sales repeat a line once per version row of its customer;
    here each customer's versions are first reduced to the latest one (as in
    the current-customer table), so customer history does not inflate the
    totals, and country or segment filters apply to where the customer is now.
    """
    current = star.replace(dim_customer=latest_customer_versions(star.dim_customer))
    return revenue_margin(current, filters)


def revenue_margin_delivered_once(star: StarSchema, filters: Filters = DEFAULT) -> DataFrame:
    """Revenue and margin with re-delivered copies of a sales line counted once.

    Copies of a line are identical rows sharing a SalesLineID, so keeping one
    row per SalesLineID removes the repeats; the lines then count as in
    :func:`revenue_margin` (once per customer version). Compared with that
    report, the difference is what repeated deliveries add to the headline.
    """
    once = star.replace(fact_sales=star.fact_sales.dropDuplicates(["SalesLineID"]))
    return revenue_margin(once, filters)
