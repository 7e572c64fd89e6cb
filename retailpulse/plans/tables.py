"""Table builds: the sales reporting mart, quarantine of bad lines and keyed upserts.

Every build publishes a new snapshot (see :mod:`retailpulse.plans.snapshots`),
so rebuilding or re-merging is idempotent and never doubles rows. Keyed
tables are bucketed by a hash of the key, and a merge republishes only the
buckets its batch touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.functions import as_double, month_start
from retailpulse.model import TABLE_SCHEMAS, StarSchema
from retailpulse.operators.enrich import sales_enriched
from retailpulse.operators.latest import (
    CUSTOMER_COLUMNS,
    WEB_COLUMNS,
    WEB_REPORT_SCHEMA,
    customer_order,
    latest_by,
)
from retailpulse.plans.snapshots import (
    BUCKET,
    Version,
    current_version,
    part_folders,
    publish,
    read_current,
    read_current_bucketed,
    read_parts,
    write_snapshot,
)
from retailpulse.session import enough_partitions

MART_SCHEMA = T.StructType(
    [
        T.StructField("SalesLineID", T.LongType()),
        T.StructField("DateKey", T.IntegerType()),
        T.StructField("Date", T.DateType()),
        T.StructField("ProductID", T.LongType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Subcategory", T.StringType()),
        T.StructField("ChannelID", T.IntegerType()),
        T.StructField("ChannelName", T.StringType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Segment", T.StringType()),
        T.StructField("Qty", T.IntegerType()),
        T.StructField("IsSubscription", T.IntegerType()),
        T.StructField("Revenue", T.DoubleType()),
        T.StructField("CostAmt", T.DoubleType()),
        T.StructField("Month", T.DateType()),
    ]
)


def sales_mart_rows(star: StarSchema) -> DataFrame:
    """The mart's rows: enriched lines (one per customer version) with Month = first day of Date."""
    lines = sales_enriched(star).withColumn("Month", month_start("Date"))
    return lines.select(
        *[
            as_double(f.name).alias(f.name) if f.name in ("Revenue", "CostAmt") else F.col(f.name)
            for f in MART_SCHEMA.fields
        ]
    )


def _write_mart_rows(star: StarSchema, root: str) -> tuple[str, dict[str, str]]:
    """Write the mart's rows for the lines of ``star``; returns the snapshot and the folder of each month.

    The rows are rebalanced by Month before the write: each task writes few
    months, and adaptive execution splits a busy month over several tasks and
    merges quiet ones, so files stay evenly sized however uneven the months are.
    The more lines there are, the more partitions they are shuffled into.
    """
    spark = star.fact_sales.sparkSession
    with enough_partitions(spark, star.fact_sales.count()):
        snapshot = write_snapshot(sales_mart_rows(star).hint("rebalance", "Month"), root, partition_by=["Month"])
    return snapshot, part_folders(spark, snapshot)


def build_sales_mart(star: StarSchema, root: str) -> str:
    """Publish the enriched sales lines as the whole content of the mart, partitioned by Month.

    Lines without a calendar date are kept under a null Month. Deliveries added
    before stay on record, so none of them is added a second time.
    """
    spark = star.fact_sales.sparkSession
    snapshot, months = _write_mart_rows(star, root)
    while True:
        last = current_version(spark, root)
        folders = {month: [folder] for month, folder in months.items()}
        if publish(spark, root, Version(last.number + 1, folders, last.deliveries)):
            return snapshot


def add_to_sales_mart(star: StarSchema, root: str, delivery: str) -> list[str]:
    """Add a delivery of new sales lines, the ``fact_sales`` of ``star``, to the mart at ``root``.

    Only the months that the lines fall in get new files; all others stay as
    they are. ``delivery`` names the delivery, and the mart records it: adding
    it again changes nothing. Returns the months it reached, as named by the
    mart's folders. Rebuild the mart to merge the files of many small deliveries.
    """
    spark = star.fact_sales.sparkSession
    last = current_version(spark, root)
    months = None
    while delivery not in last.deliveries:
        if months is None:
            _, months = _write_mart_rows(star, root)
        folders = last.folders | {month: [*last.folders.get(month, []), folder] for month, folder in months.items()}
        reached = last.deliveries | {delivery: sorted(months)}
        publish(spark, root, Version(last.number + 1, folders, reached))
        last = current_version(spark, root)
    return last.deliveries[delivery]


# Column order of the mart as readers see it: Month follows Date.
MART_COLUMNS = ["SalesLineID", "DateKey", "Date", "Month"] + [
    f.name for f in MART_SCHEMA.fields if f.name not in ("SalesLineID", "DateKey", "Date", "Month")
]


def read_sales_mart(spark: SparkSession, root: str) -> DataFrame | None:
    """The current mart, with its declared column types (Month read back from the folder names)."""
    mart = read_current_bucketed(spark, root, MART_SCHEMA)
    return None if mart is None else mart.select(*MART_COLUMNS)


def mart_category_revenue(spark: SparkSession, root: str, delivery: str) -> DataFrame | None:
    """Lines, revenue and cost per month and category of the mart, and whether ``delivery`` reached the month."""
    mart = read_sales_mart(spark, root)
    if mart is None:
        return None
    folder = F.coalesce(F.col("Month").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    exact = {name: F.coalesce(F.sum(F.col(name).cast("decimal(28,8)")), F.lit(0)) for name in ("Revenue", "CostAmt")}
    return mart.groupBy("Month", "Category").agg(
        F.count(F.lit(1)).alias("Lines"), as_double(exact["Revenue"]).alias("Revenue"),
        as_double(exact["CostAmt"]).alias("Cost"),
    ).withColumn("Refreshed", folder.isin(current_version(spark, root).deliveries.get(delivery, [])))


# Validation order of the quarantine; a line gets the first reason that applies.
QUARANTINE_REASONS = ("date", "product", "channel", "customer", "measure")
QUARANTINED = "Quarantined"


def _known(keys: DataFrame, column: str, flag: str) -> DataFrame:
    return keys.select(column).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))


def classify_sales(star: StarSchema) -> DataFrame:
    """Every stored sales line with the first quarantine ``Reason`` that applies, or null.

    Keys must match a dimension row; measures must be present with a
    discount between 0 and 1. Calendar, product and channel keys are looked
    up in their (small) dimensions. Customer keys are checked against the
    customer table once per distinct key: the distinct customer keys of the
    facts -- combined map-side, so a hot key costs one row -- are anti-joined
    to the customer table, and lines then meet only the unknown keys found.
    """
    facts = star.fact_sales
    days = _known(star.dim_date, "DateKey", "_d")
    products = _known(star.dim_product, "ProductID", "_p")
    channels = _known(star.dim_channel, "ChannelID", "_c")
    fact_customers = facts.select("CustomerID").where(F.col("CustomerID").isNotNull()).distinct()
    unknown_customers = fact_customers.join(
        star.dim_customer.select("CustomerID"), "CustomerID", "left_anti"
    ).withColumn("_unknown", F.lit(True))
    checked = (
        facts.join(days, "DateKey", "left")
        .join(products, "ProductID", "left")
        .join(channels, "ChannelID", "left")
    )
    joined = checked.join(unknown_customers, "CustomerID", "left")
    bad_measure = (
        F.col("Qty").isNull() | F.col("UnitPrice").isNull() | F.col("Discount").isNull() | F.col("Cost").isNull()
        | (F.col("Discount") < 0) | (F.col("Discount") > 1)
    )
    reason: Column = (
        F.when(F.col("_d").isNull(), F.lit("date"))
        .when(F.col("_p").isNull(), F.lit("product"))
        .when(F.col("_c").isNull(), F.lit("channel"))
        .when(F.col("CustomerID").isNull() | F.col("_unknown").isNotNull(), F.lit("customer"))
        .when(bad_measure, F.lit("measure"))
    )
    columns = [f.name for f in TABLE_SCHEMAS["fact_sales"].fields]
    return joined.select(*columns, reason.alias("Reason"))


def quarantine_sales(star: StarSchema, root: str) -> str:
    """Publish all sales lines, each with its Reason, in a clean and a quarantined part.

    Lines are judged one by one, so a repeated line is reported as often as it
    is stored; clean plus quarantined rows equal the input. One write makes
    both parts, so they always belong to the same load.
    """
    rows = classify_sales(star).withColumn(QUARANTINED, F.col("Reason").isNotNull())
    return write_snapshot(rows, root, partition_by=[QUARANTINED])


def _checked_sales(spark: SparkSession, root: str) -> DataFrame | None:
    fields = [*TABLE_SCHEMAS["fact_sales"].fields, T.StructField("Reason", T.StringType()),
              T.StructField(QUARANTINED, T.BooleanType())]
    return read_current(spark, root, T.StructType(fields))


def read_clean_sales(spark: SparkSession, root: str) -> DataFrame | None:
    """The lines that passed, with the columns of ``fact_sales``; only their part is read."""
    lines = _checked_sales(spark, root)
    return None if lines is None else lines.where(~F.col(QUARANTINED)).drop("Reason", QUARANTINED)


def read_quarantined_sales(spark: SparkSession, root: str) -> DataFrame | None:
    """SalesLineID and Reason of the lines that failed; only their part is read."""
    lines = _checked_sales(spark, root)
    return None if lines is None else lines.where(F.col(QUARANTINED)).select("SalesLineID", "Reason")


# Buckets of a keyed table: a merge rewrites only the buckets its batch touches. Stored tables are laid
# out by this number, so it is no parameter: with another one, a merge would miss a key's stored row.
UPSERT_BUCKETS = 64


def merge_latest(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    schema: T.StructType,
    keys: list[str],
    order: list[Column],
    bucket_by: Column | None = None,
) -> str:
    """Merge ``batch`` into the keyed table at ``root``, keeping the latest row per key.

    The table is split into :data:`UPSERT_BUCKETS` by a hash of the key. Only the buckets
    the batch touches are read, merged with the batch and published as a new
    snapshot, so a merge costs the size of the batch and of those buckets,
    not of the whole table. Keeping the greatest ``order`` per key makes the
    merge order-free and idempotent: replaying a batch changes nothing.
    ``bucket_by`` replaces the hash with an integer expression of the key
    columns, such as the month of a day key, so batches of recent rows touch
    only recent buckets.
    """
    columns = [f.name for f in schema.fields]
    bucket = bucket_by if bucket_by is not None else F.pmod(F.xxhash64(*keys), F.lit(UPSERT_BUCKETS))
    bucket = bucket.cast("int")
    rows = batch.select(*columns).withColumn(BUCKET, bucket)
    # One small integer per touched bucket reaches the driver.
    touched = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())
    while True:
        last = current_version(spark, root)
        stored = read_parts(spark, root, [path for b in touched for path in last.folders.get(str(b), [])], schema)
        both = rows if stored is None else stored.withColumn(BUCKET, bucket).unionByName(rows)
        merged = latest_by(both, keys + [BUCKET], order).select(*columns, BUCKET)
        # A bucket's rows meet in one task, or a few if it is large, so that it gets few files.
        own = write_snapshot(merged.hint("rebalance", BUCKET), root, partition_by=[BUCKET])
        folders = last.folders | {part: [folder] for part, folder in part_folders(spark, own).items()}
        # Another merge may have published meanwhile; then its rows are merged too.
        if publish(spark, root, Version(last.number + 1, folders, last.deliveries)):
            return own


def upsert_customers(spark: SparkSession, root: str, batch: DataFrame) -> str:
    """Merge a batch of customer version rows into the current-customer table at ``root``.

    The merge keeps the latest version per CustomerID among the table and the
    batch, so an older version never replaces a newer one, batches may come
    in any order, and replaying a batch changes nothing.
    """
    return merge_latest(spark, root, batch, TABLE_SCHEMAS["dim_customer"], ["CustomerID"], customer_order())


def read_current_customers(spark: SparkSession, root: str) -> DataFrame | None:
    current = read_current_bucketed(spark, root, TABLE_SCHEMAS["dim_customer"])
    return None if current is None else current.select(*CUSTOMER_COLUMNS)


def report_month() -> Column:
    """Bucket of a campaign report: the yyyyMM of its day (-1 without a day)."""
    return F.coalesce((F.col("DateKey") / 100).cast("int"), F.lit(-1))


def upsert_web_reports(spark: SparkSession, root: str, batch: DataFrame) -> str:
    """Merge a batch of daily campaign reports into the latest-report table at ``root``.

    Re-sent copies and older restatements never replace a newer report;
    merging in any order or replaying a batch gives the same table. The
    table is bucketed by report month, so a batch of recent reports rewrites
    only recent months.
    """
    return merge_latest(spark, root, batch, WEB_REPORT_SCHEMA, ["DateKey", "CampaignID"], [F.col("ReportedAt")],
                        bucket_by=report_month())


def read_current_web_reports(spark: SparkSession, root: str) -> DataFrame | None:
    current = read_current_bucketed(spark, root, WEB_REPORT_SCHEMA)
    return None if current is None else current.select(*WEB_COLUMNS)
