"""Reading the star schema: declared types, binding by name, null tokens, missing tables."""

from __future__ import annotations

import datetime as dt

import tempfile

import pytest
from pyspark.sql import functions as F

from retailpulse.model import TABLE_NAMES, TABLE_SCHEMAS
from retailpulse.sources import MissingTableError, csv_scan, load_star, read_table, star_row_counts
from tests.fixtures import edge_star


def test_csv_scan_binds_by_name_and_reads_null_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # A made-up export: columns out of order, quoted text with a doubled quote, several null tokens.
    text = (
        "Type,ChannelName,ChannelID\n"
        '"Paid","Search ""Ads""",1\n'
        "NA,N/A,2\n"
        "null,,3\n"
        'NaN,"Store",4\n'
    )
    with open(f"{folder}/channels.csv", "w") as fh:
        fh.write(text)
    rows = csv_scan(spark, f"{folder}/channels.csv", TABLE_SCHEMAS["dim_channel"]).orderBy("ChannelID").collect()
    assert [tuple(r) for r in rows] == [
        (1, 'Search "Ads"', "Paid"),
        (2, None, None),
        (3, None, None),
        (4, "Store", None),
    ]


def test_csv_scan_rejects_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    with open(f"{folder}/c.csv", "w") as fh:
        fh.write("ChannelID,Type\n1,Paid\n")
    with pytest.raises(ValueError, match="ChannelName"):
        csv_scan(spark, f"{folder}/c.csv", TABLE_SCHEMAS["dim_channel"])


def write_star(spark, folder, skip=()):
    star = edge_star(spark)
    for name in TABLE_NAMES:
        if name not in skip:
            # Store columns in reverse order to show that binding is by name.
            df = star.table(name)
            df.select(*reversed(df.columns)).write.parquet(f"{folder}/{name}.parquet")


def test_star_load_reads_declared_types_in_any_column_order(spark):
    folder = tempfile.mkdtemp(prefix="star-test-")
    write_star(spark, folder)
    star = load_star(spark, folder, eager=True)
    for name in TABLE_NAMES:
        assert star.table(name).schema == TABLE_SCHEMAS[name]
    counts = {r.TableName: r.RowCount for r in star_row_counts(star).collect()}
    assert counts["fact_sales"] == 8 and counts["dim_date"] == 440 and len(counts) == 9
    assert read_table(spark, folder, "fact_web").schema == TABLE_SCHEMAS["fact_web"]


def test_star_load_names_first_missing_table(spark):
    folder = tempfile.mkdtemp(prefix="star-test-")
    write_star(spark, folder, skip=("fact_web", "dim_customer"))
    with pytest.raises(MissingTableError) as err:
        load_star(spark, folder, eager=True)
    assert err.value.table == "dim_customer"


def test_star_from_csv_gives_the_same_reports(spark):
    from collections import Counter

    from retailpulse.operators import revenue, subscriptions
    from retailpulse.plans import reports

    star = edge_star(spark)
    folder = tempfile.mkdtemp(prefix="star-csv-test-")
    for name in TABLE_NAMES:
        df = star.table(name)
        df.select(*reversed(df.columns)).write.option("header", "true").csv(f"{folder}/{name}.csv")
    from_csv = load_star(spark, folder, fmt="csv", eager=True)
    for name in TABLE_NAMES:
        assert from_csv.table(name).schema == TABLE_SCHEMAS[name]
        assert Counter(tuple(r) for r in from_csv.table(name).collect()) == Counter(tuple(r) for r in star.table(name).collect())
    for report in (revenue.revenue_margin, revenue.category_margin, reports.kpi_summary):
        assert report(from_csv).collect() == report(star).collect()
    assert subscriptions.cohort_retention(from_csv).count() == 42


def test_csv_files_with_their_own_column_orders(spark, tmp_path):
    from pyspark.sql import types as T

    from retailpulse.sources.csv import csv_folder_scan

    schema = T.StructType().add("Id", T.LongType()).add("Name", T.StringType()).add("Day", T.DateType())
    (tmp_path / "a.csv").write_text('Id,Name,Day,Note\n1," x, ""y""\nz ",2024-01-02,n\n2,N/A,,n\n')
    (tmp_path / "b.csv").write_text('Note,Day,Name,Id\n"Id",null,"Day",3\n')
    found = sorted(map(tuple, csv_folder_scan(spark, str(tmp_path), schema).collect()))
    assert found == [(1, ' x, "y"\nz ', dt.date(2024, 1, 2)), (2, None, None), (3, "Day", None)]
    (tmp_path / "c.csv").write_text("Note,Day,Title,Id\n")
    with pytest.raises(ValueError, match=r"c.csv lacks declared columns \['Name'\]"):
        csv_folder_scan(spark, str(tmp_path), schema)


def test_large_csv_files_are_read_in_splits(spark, tmp_path):
    from pyspark.sql import types as T

    from retailpulse.sources.csv import csv_folder_scan

    schema = T.StructType().add("Id", T.LongType()).add("Name", T.StringType())
    folder = tmp_path / "two orders"
    folder.mkdir()
    (folder / "a.csv").write_text("Id,Name\n" + "".join(f'{i},"a ""{i}"""\n' for i in range(20_000)))
    (folder / "b.csv").write_text("Name,Id\n" + "".join(f"b,{i}\n" for i in range(20_000, 30_000)))
    (folder / "c.csv").write_text('Name,Id\n"two\nlines",30000\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        table = csv_folder_scan(spark, str(folder), schema)
        per_task = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
        found = sorted(map(tuple, table.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [(i, f'a "{i}"' if i < 20_000 else "b") for i in range(30_000)] + [(30_000, "two\nlines")]
    assert max(per_task) < 6_000
