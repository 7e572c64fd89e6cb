"""Every report with reference SQL returns the same rows as DuckDB over the same tables.

Run on the sf0.01 tables and on the small odd set, whose nulls, repeated rows,
repeated customer keys, orphan keys and unparseable dates exercise the
semantics the regular tables rarely reach.
"""

from __future__ import annotations

import pytest

from retailpulse import jobs
from tests.compare import assert_rows_match, duckdb_rows, reference_sql, spark_rows

REPORTS = sorted(
    name
    for name in dir(jobs)
    if callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == "retailpulse.jobs"
    and reference_sql(name) is not None
)


def test_reports_have_reference_sql():
    assert len(REPORTS) >= 50


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    df = getattr(jobs, name)(spark, data_dir)
    sql = reference_sql(name)
    ordered = "ORDER BY" in sql.upper().split(")")[-1]
    assert_rows_match(spark_rows(df), duckdb_rows(sql, data_dir), ordered=False)
    if ordered:
        keys = [r[0] for r in spark_rows(df)[1]]
        assert keys == sorted(keys)
