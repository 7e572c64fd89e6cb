"""Streaming jobs: restarts, re-deliveries, late lines and restatements.

Files arrive in a landing folder in several drops; after each drop the job
is started again from the same checkpoint, as after a stop. All rows are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from retailpulse.model import TABLE_SCHEMAS
from retailpulse.streaming import (
    read_monthly_revenue_sink,
    read_web_traffic_sink,
    start_revenue_monthly_stream,
    start_sales_ingest,
    start_web_traffic_stream,
)
from tests.fixtures import edge_star

T0 = dt.datetime(2024, 1, 1, 12)


def sale(line_id, date_key, qty=1, price="10", discount="0", ingested=T0):
    return (line_id, 1, 1, date_key, 1, 1, 1, qty, D(price), None if discount is None else D(discount), D("4"), 0, ingested)


def drop(spark, folder, name, rows, table):
    spark.createDataFrame(rows, TABLE_SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{name}")


def folders():
    base = tempfile.mkdtemp(prefix="stream-test-")
    return f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"


def run(query):
    query.awaitTermination()


def test_ingest_keeps_each_line_once_across_restarts(spark):
    landing, sink, checkpoint = folders()
    first = [sale(1, 20240105), sale(2, 20240105), sale(2, 20240105), sale(3, 20231201)]
    drop(spark, landing, "drop1", first, "fact_sales")
    run(start_sales_ingest(spark, landing, sink, checkpoint))
    # A re-delivery of lines 1 and 3 weeks later, a late line for an old month, and a new line.
    late = T0 + dt.timedelta(days=90)
    second = [sale(1, 20240105), sale(3, 20231201), sale(4, 20220301, ingested=late), sale(5, 20240106, discount=None)]
    drop(spark, landing, "drop2", second, "fact_sales")
    run(start_sales_ingest(spark, landing, sink, checkpoint))
    run(start_sales_ingest(spark, landing, sink, checkpoint))  # nothing new arrived
    out = spark.read.schema(TABLE_SCHEMAS["fact_sales"]).parquet(sink)
    ids = sorted(r.SalesLineID for r in out.collect())
    assert ids == [1, 2, 3, 4, 5]
    assert out.where(F.col("SalesLineID") == 5).first().Discount is None


def test_monthly_revenue_stream_counts_late_lines_in_their_month(spark):
    star = edge_star(spark)
    landing, sink, checkpoint = folders()
    drop(spark, landing, "drop1", [sale(1, 20240105, 2), sale(2, 20240110, 1, "5"), sale(2, 20240110, 1, "5")], "fact_sales")
    run(start_revenue_monthly_stream(spark, landing, star.dim_date, sink, checkpoint))
    drop(spark, landing, "drop2", [sale(3, 20230115, 3), sale(1, 20240105, 2), sale(4, 20250101), sale(5, 20230120, discount=None)], "fact_sales")
    run(start_revenue_monthly_stream(spark, landing, star.dim_date, sink, checkpoint))
    rows = {r.Month: (r.Revenue, r.Lines) for r in read_monthly_revenue_sink(spark, sink).collect()}
    # Line 4 is dated after the calendar; line 5 has no revenue but is a line of its month.
    assert rows == {dt.date(2024, 1, 1): (25.0, 2), dt.date(2023, 1, 1): (30.0, 2)}


def report(date_key, campaign, channel, sessions, reported, spend="1"):
    return (date_key, channel, campaign, sessions, 1, None if spend is None else D(spend), reported)


def test_web_stream_lets_restatements_replace_earlier_figures(spark):
    landing, sink, checkpoint = folders()
    later = T0 + dt.timedelta(days=2)
    # The restatement of campaign 7 arrives before the report it restates.
    drop(spark, landing, "drop1", [report(20240105, 7, 2, 120, later), report(20240105, 8, 2, 10, T0)], "fact_web")
    run(start_web_traffic_stream(spark, landing, sink, checkpoint))
    drop(spark, landing, "drop2", [report(20240105, 7, 2, 100, T0), report(20240105, 8, 2, 10, T0),
                                  report(20240106, 9, None, 5, T0, spend=None)], "fact_web")
    run(start_web_traffic_stream(spark, landing, sink, checkpoint))
    rows = {(r.DateKey, r.ChannelID): (r.Sessions, r.Conversions, r.Spend) for r in read_web_traffic_sink(spark, sink).collect()}
    assert rows == {(20240105, 2): (130, 2, 2.0), (20240106, None): (5, 1, 0.0)}
