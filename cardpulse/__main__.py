"""Command line: run one report over a folder of Parquet tables.

    python -m cardpulse REPORT FOLDER [--as-of YYYY-MM-DD] [--output PATH] [--format parquet|csv|json]
    python -m cardpulse --list

Without ``--output`` the first rows are printed. ``--as-of`` changes the
reporting date of every report that takes one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from cardpulse import reports
from cardpulse.config import DEFAULT_CONFIG


def report_names() -> list[str]:
    names = []
    for name, value in vars(reports).items():
        if name.startswith("_") or not inspect.isfunction(value) or value.__module__ != reports.__name__:
            continue
        params = list(inspect.signature(value).parameters)
        if params == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardpulse", description="Run a cardpulse report.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--as-of", help="reporting date, YYYY-MM-DD")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name in report_names():
            summary = (getattr(reports, name).__doc__ or "").strip().splitlines()
            print(f"{name:40} {summary[0] if summary else ''}")
        return 0
    if not args.report or not args.folder:
        parser.error("give a report name and a folder, or --list")
    if args.report not in report_names():
        parser.error(f"unknown report {args.report!r}; see --list")
    if args.as_of:
        reports.use_config(DEFAULT_CONFIG.with_as_of(dt.date.fromisoformat(args.as_of)))

    from cardpulse.session import build_session

    spark = build_session(app_name=f"cardpulse-{args.report}")
    result = getattr(reports, args.report)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").format(args.format).option("header", "true").save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
