"""Approximate reports: sketch-based distinct counts and quantiles.

Both use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so each task summarises its own rows and only the small
summaries are shuffled -- the cost stays one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.functions import line_revenue, month_start
from retailpulse.model import StarSchema

# Relative standard deviation of the distinct-count sketch. At 0.01 the
# estimate stays well inside a 5% error bound (about five deviations).
BUYERS_RSD = 0.01

# Accuracy of the quantile summary: the returned value's rank is within
# rows / accuracy of the requested rank.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_monthly(star: StarSchema, rsd: float = BUYERS_RSD) -> DataFrame:
    """Estimated distinct non-null CustomerID per calendar month (Month = first day).

    Reads stored lines whose DateKey is a calendar day; no other join. The
    sketch is insensitive to row order, repeats and partitioning.
    """
    days = star.dim_date.select("DateKey", "Date")
    lines = star.fact_sales.select("DateKey", "CustomerID").join(days, "DateKey")
    return lines.groupBy(month_start("Date").alias("Month")).agg(
        F.approx_count_distinct("CustomerID", rsd).cast("double").alias("Buyers")
    )


def approx_line_revenue_quantiles(star: StarSchema, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Lines (exact) and approximate median and 90th percentile of line revenue per Category.

    Each stored line with a calendar DateKey counts once (no customer join);
    lines with a null Category or revenue are left out. Each returned value
    is one of the category's line revenues.
    """
    days = star.dim_date.select("DateKey")
    products = star.dim_product.select("ProductID", "Category")
    lines = (
        star.fact_sales.join(days, "DateKey", "left_semi")
        .join(products, "ProductID")
        .select("Category", line_revenue().cast("double").alias("Revenue"))
        .where(F.col("Category").isNotNull() & F.col("Revenue").isNotNull())
    )
    q = F.percentile_approx("Revenue", [0.5, 0.9], accuracy)
    sums = lines.groupBy("Category").agg(F.count(F.lit(1)).alias("Lines"), q.alias("_q"))
    return sums.select("Category", F.col("Lines").cast("long"), F.col("_q")[0].alias("P50"), F.col("_q")[1].alias("P90"))
