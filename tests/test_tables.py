"""Table builds: the sales mart, quarantine and the keyed upserts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from retailpulse.model import TABLE_SCHEMAS
from retailpulse.plans import tables
from retailpulse.plans.snapshots import current_bucket_paths, current_snapshot, read_current
from tests.fixtures import edge_star


def fresh():
    return tempfile.mkdtemp(prefix="tables-test-") + "/table"


def test_sales_mart_rebuild_replaces_contents(spark):
    star = edge_star(spark)
    root = fresh()
    tables.build_sales_mart(star, root)
    first = sorted(tuple(r) for r in tables.read_sales_mart(spark, root).collect())
    tables.build_sales_mart(star, root)
    second = sorted(tuple(r) for r in tables.read_sales_mart(spark, root).collect())
    assert first == second and len(first) == 8
    current = current_snapshot(spark, root).replace("file:", "")
    assert "Month=__HIVE_DEFAULT_PARTITION__" in os.listdir(current)
    undated = tables.read_sales_mart(spark, root).where(F.col("Month").isNull()).collect()
    assert [r.SalesLineID for r in undated] == [8]


def test_quarantine_splits_every_row_once(spark):
    star = edge_star(spark)
    root = fresh()
    sales = star.fact_sales
    repeated = sales.unionByName(sales.where(F.col("SalesLineID") == 6))
    star = star.replace(fact_sales=repeated)
    tables.quarantine_sales(star, root)
    clean, bad = tables.read_clean_sales(spark, root), tables.read_quarantined_sales(spark, root)
    assert clean.columns == [f.name for f in TABLE_SCHEMAS["fact_sales"].fields]
    reasons = sorted((r.SalesLineID, r.Reason) for r in bad.collect())
    # Line 6 (unknown product) is stored twice; line 7 lacks a discount; line 8 is after the calendar.
    assert reasons == [(6, "product"), (6, "product"), (7, "measure"), (8, "date")]
    assert clean.count() + bad.count() == repeated.count()


def versions(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["dim_customer"])


def test_customer_upsert_is_order_free_and_idempotent(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    a = [(1, "EMEA", "Italy", "SMB", t1), (2, "APAC", "Japan", "Consumer", None)]
    b = [(1, "EMEA", "Spain", "SMB", t2), (2, "APAC", "Japan", "Enterprise", None), (3, None, None, "Guest", None)]
    c = [(1, "EMEA", "Italy", "SMB", t1), (3, "EMEA", " Italy ", "Guest", None)]
    results = []
    for order in ([a, b, c], [c, b, a], [b, a, c, b, a]):
        root = fresh()
        for batch in order:
            tables.upsert_customers(spark, root, versions(spark, batch))
        results.append(sorted(tuple(r) for r in tables.read_current_customers(spark, root).collect()))
    assert results[0] == results[1] == results[2]
    current = {r[0]: r for r in results[0]}
    assert current[1][2] == "Spain"
    assert current[2][3] == "Enterprise"
    assert current[3][2] == " Italy "


def test_web_report_upsert_keeps_latest_report(spark):
    t1, t2 = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5)
    rows = [(20240101, 2, 7, 100, 3, D("9"), t1), (20240101, 2, 7, 120, 4, D("11"), t2), (20240101, 2, 7, 100, 3, D("9"), t1)]
    df = spark.createDataFrame(rows, TABLE_SCHEMAS["fact_web"])
    root = fresh()
    tables.upsert_web_reports(spark, root, df.where(F.col("ReportedAt") == t2))
    tables.upsert_web_reports(spark, root, df)
    tables.upsert_web_reports(spark, root, df)
    out = tables.read_current_web_reports(spark, root).collect()
    assert [(r.Sessions, r.ReportedAt) for r in out] == [(120, t2)]


def test_merge_rewrites_only_touched_buckets(spark):
    t1 = dt.datetime(2024, 1, 1)
    root = fresh()
    first = [(i, "EMEA", "Italy", "SMB", t1) for i in range(1, 201)]
    tables.upsert_customers(spark, root, versions(spark, first))
    before = current_bucket_paths(spark, root)
    assert len(before) > 8
    # One customer moves: only its bucket gets a new folder; the others stay where they were.
    moved = [(7, "EMEA", "Spain", "SMB", dt.datetime(2024, 5, 1))]
    tables.upsert_customers(spark, root, versions(spark, moved))
    after = current_bucket_paths(spark, root)
    changed = [b for b in after if after[b] != before[b]]
    assert len(changed) == 1
    current = {r.CustomerID: r.Country for r in tables.read_current_customers(spark, root).collect()}
    assert len(current) == 200 and current[7] == "Spain" and current[8] == "Italy"


def test_readers_skip_a_snapshot_without_success_marker(spark):
    from retailpulse.plans.snapshots import write_snapshot

    root = fresh()
    first = write_snapshot(spark.range(3), root)
    # A later build that never committed: files are present but the _SUCCESS marker is not.
    broken = root + "/snapshot=99999999999999999999-unfinished"
    spark.range(10).write.parquet(broken)
    os.remove(broken + "/_SUCCESS")
    assert current_snapshot(spark, root) == first
    assert read_current(spark, root).count() == 3
    assert read_current(spark, fresh()) is None


def test_web_reports_are_bucketed_by_month(spark):
    t1, t2 = dt.datetime(2024, 2, 2), dt.datetime(2024, 3, 9)
    rows = [(d, 2, c, 10, 1, D("1"), t1) for d in (20240101, 20240115, 20240201) for c in (7, 8)]
    root = fresh()
    tables.upsert_web_reports(spark, root, spark.createDataFrame(rows, TABLE_SCHEMAS["fact_web"]))
    before = current_bucket_paths(spark, root)
    assert sorted(before) == [202401, 202402]
    # A late restatement for January rewrites January only.
    late = [(20240115, 2, 7, 99, 1, D("1"), t2)]
    tables.upsert_web_reports(spark, root, spark.createDataFrame(late, TABLE_SCHEMAS["fact_web"]))
    after = current_bucket_paths(spark, root)
    assert after[202402] == before[202402] and after[202401] != before[202401]
    current = {(r.DateKey, r.CampaignID): r.Sessions for r in tables.read_current_web_reports(spark, root).collect()}
    assert len(current) == 6 and current[(20240115, 7)] == 99


def test_work_folders_live_under_the_checkpoint_folder(spark):
    from retailpulse.session import fresh_dir, work_root

    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_merges_at_the_same_time_keep_each_others_rows(spark):
    from concurrent.futures import ThreadPoolExecutor

    root, t1 = fresh(), dt.datetime(2024, 1, 1)
    batches = [[(i, "EMEA", "Italy", "SMB", t1) for i in range(first, 300, 3)] for first in range(3)]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda rows: tables.upsert_customers(spark, root, versions(spark, rows)), batches))
    assert sorted(r.CustomerID for r in tables.read_current_customers(spark, root).collect()) == list(range(300))


def test_deliveries_reach_only_their_months_and_count_once(spark):
    from retailpulse.plans.snapshots import current_version

    star, root = edge_star(spark), fresh()
    early = star.replace(fact_sales=star.fact_sales.where("DateKey < 20240200"))
    late = star.replace(fact_sales=star.fact_sales.where("DateKey >= 20240200"))
    tables.build_sales_mart(early, root)
    before = current_version(spark, root).folders
    for _ in range(2):
        assert tables.add_to_sales_mart(late, root, "february") == ["2024-02-01", "__HIVE_DEFAULT_PARTITION__"]
    after = current_version(spark, root).folders
    assert all(after[month] == folders for month, folders in before.items()) and len(after) == len(before) + 2
    whole = fresh()
    tables.build_sales_mart(star, whole)
    assert Counter(tables.read_sales_mart(spark, root).collect()) == Counter(tables.read_sales_mart(spark, whole).collect())
    report = {(r.Month, r.Category): (r.Lines, r.Revenue, r.Cost, r.Refreshed) for r in
              tables.mart_category_revenue(spark, root, "february").collect()}
    assert report[dt.date(2024, 2, 1), "Home"] == (2, 5.0, 40.0, True)
    assert report[dt.date(2024, 1, 1), "Electronics"] == (1, 270.0, 180.0, False)
    assert report[None, "Electronics"] == (1, 100.0, 60.0, True)


def test_more_sales_lines_are_shuffled_into_more_partitions(spark, monkeypatch):
    from retailpulse import session

    name = "spark.sql.shuffle.partitions"
    before, used, write = spark.conf.get(name), [], tables.write_snapshot
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    monkeypatch.setattr(tables, "write_snapshot", lambda *a, **b: (used.append(spark.conf.get(name)), write(*a, **b))[1])
    star, root = edge_star(spark), fresh()
    lines = star.fact_sales
    many = lines.crossJoin(spark.range(100).select()).select(lines.columns)
    tables.build_sales_mart(star.replace(fact_sales=many), root)
    assert used == [str(-(-100 * lines.count() // 10))] and spark.conf.get(name) == before
    assert tables.read_sales_mart(spark, root).count() == 100 * tables.sales_mart_rows(star).count()
