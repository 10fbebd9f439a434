"""Run any report over a tables folder and publish its result.

    python -m quarry.commands.report --list
    python -m quarry.commands.report --report log_caller_sessions --tables /data/tables \
        --output /data/reports/log_caller_sessions --format parquet

The result replaces the previous content of the output folder only once it is complete.
CSV output is one file per partition (``--single-file`` gathers a small result into one).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.commands.common import base_parser, run
from quarry.jobs import incremental, inventory, logs, orders, ratings, streams
from quarry.sources.publish import publish

JOB_MODULES = (ratings, orders, logs, inventory, incremental, streams)


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``(spark, tables_dir)`` report function of the job modules, by name."""
    reports = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                reports[name] = fn
    return reports


def parser() -> argparse.ArgumentParser:
    p = base_parser("report", __doc__.splitlines()[0])
    p.add_argument("--list", action="store_true", help="list the report names and exit")
    p.add_argument("--report", help="report name")
    p.add_argument("--tables", help="tables folder (one <name>.parquet per table)")
    p.add_argument("--output", help="destination folder")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--single-file", action="store_true",
                   help="write one CSV file named <report>.csv (small results only)")
    return p


def main(spark: SparkSession, args: argparse.Namespace) -> None:
    reports = available_reports()
    if args.list:
        print("\n".join(sorted(reports)))
        return
    if not (args.report and args.tables and args.output):
        raise ValueError("--report, --tables and --output are required")
    if args.report not in reports:
        raise ValueError(f"unknown report {args.report!r}; see --list")
    result = reports[args.report](spark, args.tables)
    single = f"{args.report}.csv" if args.single_file and args.format == "csv" else None
    publish(result, args.output, fmt=args.format, single_file_name=single)


def console_main() -> int:
    return run(main, parser())


if __name__ == "__main__":
    sys.exit(console_main())
