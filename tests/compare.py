"""Comparing a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

from retailpulse.model import TABLE_NAMES

LIBRARY = Path(__file__).resolve().parent.parent / "retailpulse"


def reference_sql(name: str) -> str | None:
    """The reference SQL of a report, kept beside its code as ``<name>.sql``."""
    for folder in ("operators", "plans", "sources", "streaming"):
        path = LIBRARY / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_plain(v) for v in row) for row in df.collect()]


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        elif isinstance(v, bool):
            out.append((3, int(v)))
        elif isinstance(v, int):
            out.append((1, float(v)))
        else:
            out.append((4, str(v)))
    return tuple(out)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_match(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]],
                      ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    if not ordered:
        a_rows = sorted(a_rows, key=_sort_key)
        e_rows = sorted(e_rows, key=_sort_key)
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        ok = all(_same(x, y, rel, abs_) for x, y in zip(a, e))
        assert ok, f"row {i} differs:\n  spark  {a}\n  duckdb {e}"
