"""Structured Streaming jobs: exactly-once ingestion and continuously updated totals.

Each job reads a landing folder of Parquet files as a stream with the
table's declared schema, keeps its progress in a checkpoint folder and
writes to a sink that tolerates replays, so it can be stopped and
restarted at any point without losing or doubling data. Every job runs
with an available-now trigger by default (process what has arrived, then
stop) and can also run continuously with a processing-time trigger.
"""

from retailpulse.streaming.jobs import (
    read_monthly_revenue_sink,
    read_web_traffic_sink,
    start_revenue_monthly_stream,
    start_sales_ingest,
    start_web_traffic_stream,
)

__all__ = [
    "read_monthly_revenue_sink",
    "read_web_traffic_sink",
    "start_revenue_monthly_stream",
    "start_sales_ingest",
    "start_web_traffic_stream",
]
