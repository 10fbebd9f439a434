"""Bring a table or report up to date with the files that landed since the last run.

    python -m quarry.commands.update --list
    python -m quarry.commands.update --job log_load --input /landing/logs \
        --output /data/logs --state /data/state/log_load

The state folder remembers what was processed, so give each job its own and keep it between
runs. After a failed run, the same command goes on where that one stopped.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry import schemas
from quarry.commands.common import base_parser, run
from quarry.plans import incremental
from quarry.sources import loads
from quarry.sources.publish import publish
from quarry.streaming.active_callers import callers_by_last_day, run_caller_summaries_stream
from quarry.streaming.area_totals import run_area_totals_stream
from quarry.streaming.country_report import run_country_report_stream
from quarry.streaming.hourly_counts import run_hourly_counts_stream
from quarry.streaming.log_export import run_log_export_stream
from quarry.streaming.sources import DEFAULT_MAX_FILES_PER_TRIGGER, file_stream


def _new_files(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return file_stream(spark, folder, schema, max_files_per_trigger=DEFAULT_MAX_FILES_PER_TRIGGER)


def order_load(spark: SparkSession, source: str, output: str, state: str) -> None:
    """Order lines (CSV in batch_date=<day> folders) into a table; bad records go to quarantine."""
    loads.load_order_batches(spark, source, output, f"{state}/quarantine")


def rating_load(spark: SparkSession, source: str, output: str, state: str) -> None:
    """New ratings files (CSV) into a table; bad records go to quarantine."""
    loads.load_rating_files(spark, source, output, f"{state}/quarantine", f"{state}/checkpoint")


def log_load(spark: SparkSession, source: str, output: str, state: str) -> None:
    """New log files (JSON lines) into a table by day; bad records go to quarantine."""
    loads.ingest_log_files(spark, source, output, f"{state}/quarantine", f"{state}/checkpoint")


def area_totals(spark: SparkSession, source: str, output: str, state: str) -> None:
    """Line count and amount per area, with the order lines of new Parquet files."""
    run_area_totals_stream(_new_files(spark, source, schemas.ORDER_LINES), output,
                           f"{state}/checkpoint")


def country_report(spark: SparkSession, source: str, output: str, state: str) -> None:
    """The country report (CSV), with the ratings of new Parquet files."""
    run_country_report_stream(_new_files(spark, source, schemas.RATINGS), output,
                              f"{state}/checkpoint")


def log_export(spark: SparkSession, source: str, output: str, state: str) -> None:
    """The log records of new Parquet files as CSV, in a folder per day."""
    run_log_export_stream(_new_files(spark, source, schemas.BLOB_LOGS), output,
                          f"{state}/checkpoint")


def hourly_counts(spark: SparkSession, source: str, output: str, state: str) -> None:
    """Requests and failures per account and hour, with the records of new Parquet files."""
    logs = _new_files(spark, source, schemas.BLOB_LOGS)
    publish(run_hourly_counts_stream(logs, state), output, fmt="parquet")


def active_callers(spark: SparkSession, source: str, output: str, state: str) -> None:
    """Distinct callers per account in the 1, 7 and 28 days up to each day, with new Parquet files."""
    logs = _new_files(spark, source, schemas.BLOB_LOGS)
    publish(callers_by_last_day(run_caller_summaries_stream(logs, state)), output, fmt="parquet")


def area_batches(spark: SparkSession, source: str, output: str, state: str) -> None:
    """Totals per area; each batch_date in the input replaces what that batch gave before."""
    publish(incremental.merge_order_batches(spark.read.parquet(source), state), output,
            fmt="parquet")


def order_day_batches(spark: SparkSession, source: str, output: str, state: str) -> None:
    """Totals per order day and area; each batch_date in the input replaces its earlier rows."""
    publish(incremental.merge_order_day_batches(spark.read.parquet(source), state), output,
            fmt="parquet")


def rating_days(spark: SparkSession, source: str, output: str, state: str) -> None:
    """Counts and sums per country and category; each day in the input replaces its earlier rows,
    so give whole days."""
    publish(incremental.merge_rating_days(spark.read.parquet(source), state), output,
            fmt="parquet")


JOBS: dict[str, Callable[[SparkSession, str, str, str], None]] = {
    job.__name__: job for job in (order_load, rating_load, log_load, area_totals, country_report,
                                  log_export, hourly_counts, active_callers, area_batches,
                                  order_day_batches, rating_days)}


def parser() -> argparse.ArgumentParser:
    p = base_parser("update", __doc__.splitlines()[0])
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    p.add_argument("--job", choices=sorted(JOBS))
    p.add_argument("--input", help="folder in which files land")
    p.add_argument("--output", help="folder of the table or report")
    p.add_argument("--state", help="folder of this job's own, kept between runs")
    return p


def main(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.list:
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {' '.join(job.__doc__.split())}")
        return
    if not (args.job and args.input and args.output and args.state):
        raise ValueError("--job, --input, --output and --state are required")
    JOBS[args.job](spark, *(folder.rstrip("/") for folder in (args.input, args.output, args.state)))


def console_main() -> int:
    return run(main, parser())


if __name__ == "__main__":
    sys.exit(console_main())
