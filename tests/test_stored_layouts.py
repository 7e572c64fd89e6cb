"""Tables stored as one file, as a folder of files and as a partitioned folder; missing columns; exact shares."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailpulse import jobs
from retailpulse.model import TABLE_SCHEMAS, Filters
from retailpulse.operators import filters, quality, revenue
from retailpulse.sources import csv_scan, load_star
from tests.fixtures import edge_star


@pytest.fixture(scope="module", params=["files", "partitioned"])
def folder_tables(request, spark, sf001, tmp_path_factory):
    """The tables of the streams, each stored as a folder."""
    root = str(tmp_path_factory.mktemp(request.param))
    for name in ("fact_sales", "fact_web", "dim_date"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        writer = rows.repartition(3).write
        if request.param == "partitioned" and name != "dim_date":
            writer = rows.repartition(3).where("ChannelID is not null").write.partitionBy("ChannelID")
        writer.parquet(f"{root}/{name}.parquet")
    return root


def test_streams_read_folder_tables(spark, folder_tables):
    lines = spark.read.parquet(f"{folder_tables}/fact_sales.parquet")
    assert jobs.sales_stream_ingest(spark, folder_tables).count() == lines.select("SalesLineID").distinct().count()
    days = spark.read.parquet(f"{folder_tables}/dim_date.parquet").select("DateKey")
    known = lines.join(days, "DateKey").select("SalesLineID").distinct().count()
    assert jobs.revenue_monthly_stream(spark, folder_tables).agg(F.sum("Lines")).first()[0] == known
    reports = spark.read.parquet(f"{folder_tables}/fact_web.parquet")
    assert jobs.web_traffic_stream(spark, folder_tables).select("DateKey").distinct().count() == (
        reports.select("DateKey").distinct().count())


def test_a_missing_column_is_named(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/fact_sales.parquet").drop("Discount").write.parquet(f"{tmp_path}/fact_sales.parquet")
    with pytest.raises(ValueError, match="fact_sales.*Discount"):
        load_star(spark, str(tmp_path)).fact_sales.count()


def test_csv_files_with_other_column_orders_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("GeoID,Region,Country,CountryCode\n1,EMEA,Italy,IT\n")
    (tmp_path / "b.csv").write_text("GeoID,Country,Region,CountryCode\n2,Spain,EMEA,ES\n")
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, str(tmp_path), TABLE_SCHEMAS["dim_geo"]).collect()


def test_a_date_range_reaches_the_scan(spark, sf001):
    star = load_star(spark, sf001)
    june = Filters(start=dt.date(2024, 6, 1), end=dt.date(2024, 6, 30))
    plan = filters.within_dates(star.fact_sales, star.dim_date, june)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(DateKey,20240601)" in plan and "LessThanOrEqual(DateKey,20240630)" in plan


def test_shares_are_rounded_once(spark):
    """1,499,957 nulls in ten billion cells are 0.01499957 percent, which is 0.01."""
    cells = spark.createDataFrame([(10**10, 1_499_957), (800, 97), (0, 0)], "RowCount long, _nulls long")
    shares = [row[0] for row in cells.select(quality.null_share(1)).collect()]
    assert shares == [0.01, 12.12, None]


def test_the_sweep_keeps_all_decimals(spark):
    """Made-up line: 1 x 3.2498 at a discount of 0.0011 is 3.24622522."""
    star = edge_star(spark)
    line = star.fact_sales.where("CustomerID is not null").limit(1).withColumns({
        "Qty": F.lit(1), "UnitPrice": F.lit(D("3.2498")).cast("decimal(18,4)"),
        "Discount": F.lit(D("0.0011")).cast("decimal(5,4)")})
    star = star.replace(fact_sales=line)
    swept = revenue.what_if_discount_sweep(star).where("ExtraDiscount = 0").first().Revenue
    assert swept == revenue.revenue_margin(star).first().Revenue
