"""The command-line entry point lists reports and writes one as Parquet."""

from __future__ import annotations

import tempfile

from retailpulse.__main__ import main, report_names
from retailpulse.model import Filters
from retailpulse.operators.revenue import revenue_margin
from retailpulse.sources import load_star
from retailpulse.sources.star import read_table


def test_list_names_every_report(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == report_names() and "kpi_summary" in listed and len(listed) >= 68


def test_report_written_as_parquet(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/kpi"
    assert main(["kpi_summary", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_filters_from_the_command_line(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-test-") + "/margin"
    given = ["--start", "2024-01-01", "--end", "2024-01-31", "--channel", "Web Shop", "--extra-discount", "0.05"]
    assert main(["revenue_margin", sf001, *given, "--out", out]) == 0
    chosen = Filters(start="2024-01-01", end="2024-01-31", channels=("Web Shop",), extra_discount="0.05")
    assert spark.read.parquet(out).collect() == revenue_margin(load_star(spark, sf001), chosen).collect()


def test_csv_is_read_where_there_is_no_parquet(spark, sf001):
    folder = tempfile.mkdtemp(prefix="cli-test-")
    channels = read_table(spark, sf001, "dim_channel")
    channels.write.option("header", True).csv(f"{folder}/dim_channel.csv")
    assert sorted(read_table(spark, folder, "dim_channel").collect()) == sorted(channels.collect())
