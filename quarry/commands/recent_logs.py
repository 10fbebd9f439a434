"""Recent log export: the n most recent log records of a trailing period, as one CSV file.

    python -m quarry.commands.recent_logs --table storage_blob_logs.parquet \
        --output out/logs --as-of 2026-03-15T00:00:00Z --duration-hours 24 --n 10

``--table`` is a Parquet path or a catalog table name. Writes ``logs.csv`` (all 52 fields,
header even when no record qualifies, timestamps with microseconds) into the output folder,
replacing the previous export only once the new one is complete. A table that cannot be
read completely fails the run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from quarry import schemas
from quarry.commands.common import base_parser, run
from quarry.plans.logs import export_recent
from quarry.sources.tables import read_table


def parser() -> argparse.ArgumentParser:
    p = base_parser("recent_logs", __doc__.splitlines()[0])
    p.add_argument("--table", required=True, help="log table: Parquet path or table name")
    p.add_argument("--output", required=True, help="destination folder of the export")
    p.add_argument("--as-of", default=None, help="end of the period (ISO time, UTC); now")
    p.add_argument("--duration-hours", type=float, default=24.0, help="length of the period")
    p.add_argument("--n", type=int, default=10, help="records to keep")
    return p


def main(spark: SparkSession, args: argparse.Namespace) -> None:
    if "/" in args.table or args.table.endswith(".parquet"):
        spark.read.parquet(args.table).createOrReplaceTempView("recent_logs_source")
        logs = read_table(spark, "recent_logs_source", schemas.BLOB_LOGS)
    else:
        logs = read_table(spark, args.table, schemas.BLOB_LOGS)
    export_recent(logs, args.output, as_of=args.as_of,
                  duration=dt.timedelta(hours=args.duration_hours), n=args.n)


def console_main() -> int:
    return run(main, parser())


if __name__ == "__main__":
    sys.exit(console_main())
