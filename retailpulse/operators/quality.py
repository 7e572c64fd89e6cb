"""Data-quality profiles of the star schema: nulls, repeats and broken references.

Each profile scans a table once with one aggregation and stacks one small
result row (or one row per column) per table, so the work is a single job
whatever the number of tables. Per-table rows are combined with unions, never
joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailpulse.functions import parse_day_text
from retailpulse.model import StarSchema
from retailpulse.operators.enrich import month_key_calendar, parse_subscription_dates, with_line_measures


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def reported_tables(star: StarSchema) -> dict[str, DataFrame]:
    """The nine tables as the reports see them: parsed subscription dates,
    the calendar with DateKeyMonth, and sales lines with Revenue and CostAmt."""
    tables = star.tables()
    tables["fact_subscriptions"] = parse_subscription_dates(star.fact_subscriptions)
    tables["dim_date"] = month_key_calendar(star.dim_date)
    tables["fact_sales"] = with_line_measures(star.fact_sales)
    return tables


def null_share(columns: int) -> Column:
    """Percentage of null cells from RowCount and _nulls, two decimals, ties to even; null without cells.

    Hundredths of a percent are counted in whole numbers and rounded once.
    """
    cells = f"nullif(RowCount * {columns}, 0)"
    whole, rest = F.expr(f"_nulls * 10000 div {cells}"), F.expr(f"2 * (_nulls * 10000 % {cells})")
    up = (rest > F.expr(cells)) | ((rest == F.expr(cells)) & (whole % 2 == 1))
    return (whole + up.cast("int")) / 100


def data_quality(star: StarSchema) -> DataFrame:
    """RowCount and NullPct (share of null cells, 0-100, two decimals half-even) per table.

    NullPct counts cells, not rows with a null, over the tables as the
    reports see them; it is null for an empty table.
    """
    rows = []
    for name, df in reported_tables(star).items():
        nulls = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
        agg = df.agg(F.count(F.lit(1)).alias("RowCount"), nulls.alias("_nulls"))
        pct = null_share(len(df.columns))
        rows.append(agg.select(F.lit(name).alias("TableName"), F.col("RowCount").cast("long"), pct.alias("NullPct")))
    return _union(rows)


# The column that records a row's arrival, in the tables that have one.
ARRIVALS = {"fact_sales": "IngestedAt", "fact_web": "ReportedAt", "dim_customer": "UpdatedAt"}


def table_freshness(star: StarSchema) -> DataFrame:
    """The latest day that each table has data for, and the latest arrival of a row.

    Only days of the calendar count, so a mistyped key doesn't make a table look
    current. A table that records neither has nulls. Each table is read once.
    """
    calendar = star.dim_date.select("DateKey", "Date")
    rows = []
    for name, df in star.tables().items():
        arrival = F.max(ARRIVALS[name]) if name in ARRIVALS else F.lit(None).cast("timestamp_ntz")
        if "DateKey" in df.columns:
            days = df.groupBy("DateKey").agg(arrival.alias("LatestArrival")).join(calendar, "DateKey", "left")
            found = days.agg(F.max("Date").alias("LatestDay"), F.max("LatestArrival").alias("LatestArrival"))
        else:
            started = name == "fact_subscriptions"
            day = F.max(parse_day_text("StartDate")) if started else F.lit(None).cast("date")
            found = df.agg(F.count(F.lit(1)), day.alias("LatestDay"), arrival.alias("LatestArrival"))
        rows.append(found.select(F.lit(name).alias("TableName"), "LatestDay", "LatestArrival"))
    return _union(rows)


def column_ranges(star: StarSchema) -> DataFrame:
    """Rows, Nulls and the Smallest and Largest value, as text, of every column of every table.

    Values are compared in the column's own type, text by code point.
    """
    rows = []
    for name, df in star.tables().items():
        measures = []
        for field in df.schema.fields:
            as_text = "yyyy-MM-dd HH:mm:ss.SSSSSS"
            ends = [F.min(field.name), F.max(field.name)]
            ends = [F.date_format(e, as_text) if field.dataType.typeName() == "timestamp_ntz" else e.cast("string") for e in ends]
            measures.append(F.struct(F.lit(field.name).alias("ColumnName"), F.count_if(F.col(field.name).isNull()).alias("Nulls"),
                                     ends[0].alias("Smallest"), ends[1].alias("Largest")))
        found = df.agg(F.count(F.lit(1)).alias("Rows"), F.array(*measures).alias("columns"))
        rows.append(found.select(F.lit(name).alias("TableName"), "Rows", F.inline("columns")).select(
            "TableName", "ColumnName", "Rows", "Nulls", "Smallest", "Largest"))
    return _union(rows)


def column_null_profile(star: StarSchema) -> DataFrame:
    """Per (TableName, ColumnName), as stored: RowCount, NullCount, EmptyText and NullPct.

    Empty text is not null; EmptyText is 0 for non-text columns. NullPct is
    100 x NullCount / RowCount, unrounded, null for an empty table.
    """
    rows = []
    for name, df in star.tables().items():
        types = dict(df.dtypes)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            empty = F.count_if(F.col(c) == F.lit("")) if types[c] == "string" else F.lit(0).cast("long")
            aggs.append(empty.alias(f"_e{i}"))
        wide = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("ColumnName"),
                    F.col(f"_n{i}").alias("NullCount"),
                    F.col(f"_e{i}").alias("EmptyText"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        long = wide.select(F.col("_rows").alias("RowCount"), F.inline(entries))
        rows.append(
            long.select(
                F.lit(name).alias("TableName"),
                "ColumnName",
                F.col("RowCount").cast("long"),
                F.col("NullCount").cast("long"),
                F.col("EmptyText").cast("long"),
                F.try_divide(F.col("NullCount") * F.lit(100.0), F.col("RowCount").cast("double")).alias("NullPct"),
            )
        )
    return _union(rows)


def duplicate_rows_report(star: StarSchema) -> DataFrame:
    """Per table as stored: RowCount, DistinctRows (all columns, null equal to null),
    RepeatedRows and DistinctKeys (distinct non-null values of the first column)."""
    parts = []
    for name, df in star.tables().items():
        # Copies of a row combine map-side; all figures come from the distinct rows and their counts.
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        distinct = F.count(F.lit(1))
        parts.append(rows.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("RowCount"),
            distinct.alias("DistinctRows"),
            (F.coalesce(F.sum("_copies"), F.lit(0)) - distinct).cast("long").alias("RepeatedRows"),
            F.count_distinct(df.columns[0]).alias("DistinctKeys"),
        ).select(F.lit(name).alias("TableName"), "*"))
    return _union(parts)


# Checked references: (fact table, fact column, dimension table, dimension column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("fact_sales", "DateKey", "dim_date", "DateKey"),
    ("fact_sales", "ProductID", "dim_product", "ProductID"),
    ("fact_sales", "ChannelID", "dim_channel", "ChannelID"),
    ("fact_sales", "CustomerID", "dim_customer", "CustomerID"),
    ("fact_web", "DateKey", "dim_date", "DateKey"),
    ("fact_web", "ChannelID", "dim_channel", "ChannelID"),
    ("fact_budget", "DateKey", "dim_date", "DateKey"),
    ("fact_budget", "ChannelID", "dim_channel", "ChannelID"),
    ("fact_subscriptions", "CustomerID", "dim_customer", "CustomerID"),
    ("fact_subscriptions", "ProductID", "dim_product", "ProductID"),
)


def orphan_keys_report(star: StarSchema) -> DataFrame:
    """Fact key values found in no dimension row, with the number of stored rows carrying each.

    Facts are counted per key value first (combined map-side, so a hot key
    costs nothing extra) and only the per-value counts meet the dimension
    keys in an anti-join. Null keys are not reported.
    """
    parts = []
    for fact, column, dim, dim_column in REFERENCES:
        counts = (
            star.table(fact).where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("long").alias("Value")).agg(F.count(F.lit(1)).alias("Rows"))
        )
        keys = star.table(dim).select(F.col(dim_column).cast("long").alias("Value"))
        orphans = counts.join(keys, "Value", "left_anti")
        parts.append(orphans.select(
            F.lit(fact).alias("TableName"), F.lit(column).alias("ColumnName"), "Value", F.col("Rows").cast("long")))
    return _union(parts)
