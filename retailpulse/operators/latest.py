"""Latest row per key: the current version of each customer and the latest report per campaign-day.

Both pick the greatest ordering per key with ``max_by`` in a hash
aggregation, which combines rows map-side, so a key with many versions
never reaches one task whole. The choice is total, so it does not depend on
row order, batching or repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.model import TABLE_SCHEMAS


def latest_by(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (a hash aggregate, combined map-side)."""
    value_cols = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def null_lowest(c: str) -> list[Column]:
    return [F.col(c).isNotNull(), F.col(c)]


CUSTOMER_COLUMNS = [f.name for f in TABLE_SCHEMAS["dim_customer"].fields]
CUSTOMER_ORDER_COLUMNS = ("UpdatedAt", "Country", "Segment", "Region")


def customer_order() -> list[Column]:
    return [c for name in CUSTOMER_ORDER_COLUMNS for c in null_lowest(name)]


def latest_customer_versions(versions: DataFrame) -> DataFrame:
    """The current version of each customer: latest UpdatedAt (null oldest), then the greatest
    (Country, Segment, Region) by code point with null lowest. Values are copied as stored."""
    return latest_by(versions.select(*CUSTOMER_COLUMNS), ["CustomerID"], customer_order()).select(*CUSTOMER_COLUMNS)


WEB_COLUMNS = ["DateKey", "CampaignID", "ChannelID", "Sessions", "Conversions", "Spend", "ReportedAt"]
WEB_REPORT_SCHEMA = T.StructType([TABLE_SCHEMAS["fact_web"][c] for c in WEB_COLUMNS])


def latest_web_reports(reports: DataFrame) -> DataFrame:
    """The report with the greatest ReportedAt per (DateKey, CampaignID).

    Reports equal in DateKey, CampaignID and ReportedAt are identical copies,
    so the choice is never ambiguous.
    """
    return latest_by(reports.select(*WEB_COLUMNS), ["DateKey", "CampaignID"], [F.col("ReportedAt")]).select(*WEB_COLUMNS)
