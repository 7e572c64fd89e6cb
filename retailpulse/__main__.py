"""Run one report from the command line.

    python -m retailpulse <report> <data_dir> [--out FOLDER] [--rows N]

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet to FOLDER, which must not exist yet. ``python -m
retailpulse --list`` names the reports. Reports over sales or traffic take
the dashboard's filters: ``--start``, ``--end``, ``--channel``, ``--country``,
``--segment`` (each may be given several times) and ``--extra-discount``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields

from retailpulse import jobs
from retailpulse.model import Filters
from retailpulse.session import local_session


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m retailpulse", description="Run one report over a star-schema folder.")
    parser.add_argument("report", nargs="?", help="report name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet for the nine tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--start", help="first day, yyyy-mm-dd")
    parser.add_argument("--end", help="last day, yyyy-mm-dd")
    for name, plural in (("channel", "channels"), ("country", "countries"), ("segment", "segments")):
        parser.add_argument(f"--{name}", dest=plural, action="append", help=f"keep this {name}; may be repeated")
    parser.add_argument("--extra-discount", help="what-if discount on top, as a fraction (0.05 = 5 points)")
    args = parser.parse_args(argv)
    names = report_names()
    if args.list:
        for name in names:
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.report not in names or not args.data_dir:
        parser.error("give a report name (see --list) and a data folder")
    report = getattr(jobs, args.report)
    given = {f.name: getattr(args, f.name) for f in fields(Filters) if getattr(args, f.name) is not None}
    if given and "chosen" not in inspect.signature(report).parameters:
        parser.error(f"{args.report} takes no filters")
    chosen = {"chosen": Filters(**given)} if given else {}
    spark = local_session()
    result = report(spark, args.data_dir, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
