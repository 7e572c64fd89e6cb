"""Aggregating filtered sales lines, with the customer join after the aggregation.

Every sales report sums line measures over the enriched lines (calendar,
product, channel and customer attributes), where a line counts once per
version row of its customer. Joining customers at line level would shuffle
every line by CustomerID, and a shared guest account holding a large share
of all lines would land in one task. Instead, :func:`sales_totals` first sums
the lines per (CustomerID, report keys) -- a hash aggregation that combines
rows map-side, so a hot customer arrives as a handful of partial rows -- and
only then joins the (much smaller) per-customer sums to the customer
versions. Sums are linear, so the result equals grouping the line-level
join; distinct buyers survive because CustomerID is kept until the end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.functions import line_cost, month_end, month_key, month_start, repriced_revenue
from retailpulse.model import Filters, StarSchema
from retailpulse.operators.filters import date_range_condition, within_dates

CUSTOMER_ATTRIBUTES = ("Region", "Country", "Segment")
PRODUCT_ATTRIBUTES = ("Category", "Subcategory")
CHANNEL_ATTRIBUTES = ("ChannelName", "Type")

# Keys derived from the calendar Date of the line.
DATE_KEYS: Mapping[str, Callable[[str], Column]] = {
    "Month": month_end,
    "MonthStart": month_start,
    "DateKeyMonth": month_key,
}


def filtered_lines(
    star: StarSchema,
    filters: Filters,
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Sales lines with a calendar Date in range, channel attributes and the channel list applied.

    ``attributes`` names the product and channel columns the caller needs.
    Lines carry ``RevenueAdj`` (repriced by the filter's extra discount) and
    ``CostAmt``. Customer filters are applied later, by :func:`sales_totals`.
    """
    dates = star.dim_date.select("DateKey", "Date").where(date_range_condition(filters))
    lines = within_dates(star.fact_sales, star.dim_date, filters).join(dates, "DateKey")
    need_channel = bool(filters.channels) or any(a in CHANNEL_ATTRIBUTES for a in attributes)
    if need_channel:
        wanted = ["ChannelName"] + [a for a in attributes if a == "Type"]
        lines = lines.join(star.dim_channel.select("ChannelID", *wanted), "ChannelID", "left")
        if filters.channels:
            lines = lines.where(F.col("ChannelName").isin(list(filters.channels)))
    product_cols = [a for a in attributes if a in PRODUCT_ATTRIBUTES]
    if product_cols:
        lines = lines.join(star.dim_product.select("ProductID", *product_cols), "ProductID", "left")
    return lines.withColumns(
        {"RevenueAdj": repriced_revenue(filters.extra_discount), "CostAmt": line_cost()}
    )


# Line measures reports ask for by name; a sales cube stores their sums.
LINE_MEASURES = ("Revenue", "Cost", "MRR", "SubLines")


def line_measure(name: str) -> Column:
    """The line-level expression of a named measure, over the filtered lines."""
    subscription = F.col("IsSubscription") == 1
    return {
        "Revenue": F.col("RevenueAdj"),
        "Cost": F.col("CostAmt"),
        "MRR": F.when(subscription, F.col("RevenueAdj")),
        "SubLines": F.when(subscription, F.lit(1)),
    }[name]


# Grain of a sales cube, and the keys a cube can serve from it.
CUBE_GRAIN = ("MonthStart", "ProductID", "ChannelID", "IsSubscription")
CUBE_KEYS = frozenset(CUBE_GRAIN) | {"Month", "DateKeyMonth", "Category", "Subcategory", "ChannelName", "Type"}


@dataclass(frozen=True)
class SalesCube:
    """Sales sums at the (month, product, channel, subscription flag) grain for one filter setting.

    The grain is bounded by the calendar and the catalog, not by the number
    of lines, so a cube is small next to the sales it summarises; several
    reports of the same filters can then share one pass over the lines.
    Customer versions are already applied, as in :func:`sales_totals`.
    """

    frame: DataFrame
    filters: Filters

    def serves(self, filters: Filters, keys: Sequence[str], measures: Mapping[str, str | Column],
               count_buyers: bool) -> bool:
        return (
            filters == self.filters
            and not count_buyers
            and set(keys) <= CUBE_KEYS
            and all(isinstance(m, str) for m in measures.values())
        )

    def rows(self, star: StarSchema) -> DataFrame:
        """Cube rows with every attribute a served report may group or filter on."""
        products = star.dim_product.select("ProductID", *PRODUCT_ATTRIBUTES)
        channels = star.dim_channel.select("ChannelID", *CHANNEL_ATTRIBUTES)
        return (
            self.frame.join(products, "ProductID", "left")
            .join(channels, "ChannelID", "left")
            .withColumns({"Month": month_end("MonthStart"), "DateKeyMonth": month_key("MonthStart")})
        )


def build_sales_cube(star: StarSchema, filters: Filters) -> SalesCube:
    """Sum the filtered sales once at the cube grain (one pass over the lines)."""
    frame = sales_totals(
        star.replace_cube(None), filters, keys=list(CUBE_GRAIN), measures={m: m for m in LINE_MEASURES},
        count_lines=True,
    )
    return SalesCube(frame, filters)


def sales_cube_from_mart(mart: DataFrame, filters: Filters) -> SalesCube:
    """The sales cube of ``filters``, summed from the stored sales mart instead of the lines.

    ``star.replace_cube`` with the result lets the revenue reports read the
    mart. A date range reads only its months' folders. The mart stores line
    revenue as a double; its eight decimals are restored, so sums stay exact.
    It holds no prices, so it can't answer a what-if discount.
    """
    if filters.extra_discount:
        raise ValueError("the sales mart has no prices to apply an extra discount to")
    rows = mart.where(F.col("Date").isNotNull())
    if filters.start:
        rows = rows.where((F.col("Date") >= F.lit(filters.start)) & (F.col("Month") >= F.lit(filters.start.replace(day=1))))
    if filters.end:
        rows = rows.where((F.col("Date") <= F.lit(filters.end)) & (F.col("Month") <= F.lit(filters.end)))
    for column, values in (("ChannelName", filters.channels), ("Country", filters.countries), ("Segment", filters.segments)):
        if values:
            rows = rows.where(F.col(column).isin(list(values)))
    exact = rows.withColumnsRenamed({"Month": "MonthStart"}).withColumns({
        "RevenueAdj": F.col("Revenue").cast("decimal(28,8)"), "CostAmt": F.col("CostAmt").cast("decimal(28,8)")})
    sums = [F.sum(line_measure(name)).alias(name) for name in LINE_MEASURES]
    return SalesCube(exact.groupBy(*CUBE_GRAIN).agg(*sums, F.count(F.lit(1)).alias("Lines")), filters)


def sales_totals(
    star: StarSchema,
    filters: Filters,
    keys: Sequence[str] = (),
    measures: Mapping[str, str | Column] | None = None,
    where: Column | None = None,
    count_lines: bool = False,
    count_buyers: bool = False,
) -> DataFrame:
    """Sum line measures of the filtered, enriched sales per ``keys``.

    ``keys`` may name line columns (ProductID, ChannelID, IsSubscription,
    Discount, ...), product and channel attributes, the date keys Month
    (month end), MonthStart and DateKeyMonth, and customer attributes.
    ``measures`` maps output names to a named line measure (see
    :data:`LINE_MEASURES`) or to a line expression over ``RevenueAdj``,
    ``CostAmt`` and the stored columns; the default is Revenue and Cost.
    ``where`` filters lines before aggregation (for example, dropping null
    keys). Each line counts once per matching customer version; a line
    whose customer is unknown counts once with null customer attributes.

    When ``star`` carries a sales cube built for the same filters that can
    answer the call, the sums come from the cube instead of the lines.

    Measures come back as exact decimal sums, null when every input is null;
    ``Lines`` (input rows) and ``Buyers`` (distinct non-null CustomerID) are
    added on request.
    """
    measures = dict(measures or {"Revenue": "Revenue", "Cost": "Cost"})
    cube = star.sales_cube
    if cube is not None and cube.serves(filters, keys, measures, count_buyers):
        rows = cube.rows(star)
        if where is not None:
            rows = rows.where(where)
        sums = [F.sum(name).alias(out) for out, name in measures.items()]
        if count_lines:
            sums.append(F.sum("Lines").alias("Lines"))
        return rows.groupBy(*keys).agg(*sums)

    expressions = {out: line_measure(m) if isinstance(m, str) else m for out, m in measures.items()}
    customer_keys = [k for k in keys if k in CUSTOMER_ATTRIBUTES]
    line_keys = [k for k in keys if k not in CUSTOMER_ATTRIBUTES]

    lines = filtered_lines(star, filters, line_keys)
    lines = lines.withColumns({k: DATE_KEYS[k]("Date") for k in line_keys if k in DATE_KEYS})
    if where is not None:
        lines = lines.where(where)
    partial = [F.sum(expr).alias(name) for name, expr in expressions.items()]
    per_customer = lines.groupBy("CustomerID", *[k for k in line_keys if k != "CustomerID"]).agg(
        *partial, F.count(F.lit(1)).alias("Lines"))

    wanted = sorted(set(customer_keys) | ({"Country"} if filters.countries else set())
                    | ({"Segment"} if filters.segments else set()))
    customers = star.dim_customer.select("CustomerID", *wanted)
    joined = per_customer.join(customers, "CustomerID", "left")
    if filters.countries:
        joined = joined.where(F.col("Country").isin(list(filters.countries)))
    if filters.segments:
        joined = joined.where(F.col("Segment").isin(list(filters.segments)))

    final = [F.sum(name).alias(name) for name in expressions]
    if count_lines:
        final.append(F.sum("Lines").alias("Lines"))
    if count_buyers:
        final.append(F.count_distinct("CustomerID").alias("Buyers"))
    return joined.groupBy(*keys).agg(*final)
