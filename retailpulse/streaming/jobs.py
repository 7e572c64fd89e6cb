"""The three streaming jobs and the readers of their sinks.

State: de-duplicating sales lines keeps every SalesLineID seen so far,
because a re-delivery may arrive any time later. That is keyed state spread
over the shuffle partitions; on a cluster, use the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``) so state lives on
local disk rather than executor memory. The web-traffic job keeps its state
in a table instead: each micro-batch is merged into the month-bucketed
latest-report table.

Sinks: the ingest job appends to a Parquet file sink, whose commit log
makes each micro-batch visible exactly once. The monthly revenue job emits,
per micro-batch, the new totals of the months that changed ("update" mode)
and appends them tagged with the batch id; a replayed batch appends the same
totals again, and readers keep the row of the latest batch per month. The
web-traffic merge keeps the newest report per campaign-day, so replaying a
batch changes nothing. Either way the visible result is the same however
often a batch ran.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailpulse.functions import line_revenue, month_start
from retailpulse.model import TABLE_SCHEMAS
from retailpulse.plans.tables import read_current_web_reports, upsert_web_reports


def read_landing(spark: SparkSession, landing_dir: str, table: str, drops: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of what ``landing_dir`` holds under names matching ``drops``, with the table's schema.

    Each match is a Parquet file or a folder of them, which may be partitioned.
    """
    # Partition columns are the ``name=value`` folders below the landing folder.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("basePath", landing_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing_dir.rstrip('/')}/{drops}")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_sales_ingest(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    drops: str = "*",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each newly arrived sales line to the sink exactly once.

    Repeated deliveries of a SalesLineID (identical copies) are dropped
    however far apart they arrive; late lines are kept like any other.
    """
    lines = read_landing(spark, landing_dir, "fact_sales", drops, max_files_per_trigger)
    unique = lines.dropDuplicates(["SalesLineID"])
    writer = unique.writeStream.format("parquet").option("path", sink_dir).option(
        "checkpointLocation", checkpoint_dir
    ).outputMode("append")
    return _trigger(writer, available_now, interval).start()


def _append_batch(sink_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("BatchID", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink_dir)

    return write


def start_revenue_monthly_stream(
    spark: SparkSession,
    landing_dir: str,
    calendar: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    drops: str = "*",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep Revenue and Lines per order month up to date as sales lines stream in.

    Lines must name a calendar day (``calendar`` is the static calendar
    table). Each SalesLineID counts once; a late line updates its own month
    however late it arrives, so the totals depend on no arrival order.
    """
    lines = read_landing(spark, landing_dir, "fact_sales", drops, max_files_per_trigger)
    days = calendar.select("DateKey", "Date")
    unique = lines.join(days, "DateKey").dropDuplicates(["SalesLineID"])
    totals = unique.groupBy(month_start("Date").alias("Month")).agg(
        F.sum(line_revenue()).alias("Revenue"), F.count(F.lit(1)).alias("Lines")
    )
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        _append_batch(sink_dir)
    )
    return _trigger(writer, available_now, interval).start()


def read_monthly_revenue_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current monthly totals: per Month, the row of the latest micro-batch; none before the first one."""
    try:
        rows = spark.read.parquet(sink_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], "Month date, Revenue decimal(38,8), Lines long, BatchID long")
    latest = rows.groupBy("Month").agg(F.max_by(F.struct("Revenue", "Lines"), "BatchID").alias("_t"))
    return latest.select(
        "Month",
        F.coalesce(F.col("_t.Revenue"), F.lit(0)).cast("double").alias("Revenue"),
        F.col("_t.Lines").cast("long").alias("Lines"),
    )


def start_web_traffic_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    drops: str = "*",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the latest report per (DateKey, CampaignID) up to date as campaign reports stream in.

    Each micro-batch is merged into the latest-report table at ``table_dir``
    (the table :func:`retailpulse.plans.tables.upsert_web_reports` builds),
    which is bucketed by report month: a batch rewrites only the months it
    touches, and the stream itself keeps no state. A restatement (greater
    ReportedAt) replaces its campaign-day's figures even when it arrives
    before the report it restates; repeated copies, and a replayed batch,
    change nothing.
    """
    reports = read_landing(spark, landing_dir, "fact_web", drops, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_web_reports(spark, table_dir, batch)

    writer = reports.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def read_web_traffic_sink(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily Sessions, Conversions and Spend per (DateKey, ChannelID) over the latest reports."""
    latest = read_current_web_reports(spark, table_dir)
    if latest is None:  # no report has arrived yet
        latest = spark.createDataFrame([], TABLE_SCHEMAS["fact_web"])
    per_channel = latest.groupBy("DateKey", "ChannelID").agg(
        F.coalesce(F.sum("Sessions"), F.lit(0)).alias("Sessions"),
        F.coalesce(F.sum("Conversions"), F.lit(0)).alias("Conversions"),
        F.coalesce(F.sum("Spend"), F.lit(0)).alias("Spend"),
    )
    return per_channel.select(
        "DateKey", "ChannelID", F.col("Sessions").cast("long"), F.col("Conversions").cast("long"),
        F.col("Spend").cast("double").alias("Spend"),
    )
