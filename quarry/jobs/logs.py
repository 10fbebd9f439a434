"""Blob-log reports over the ``storage_blob_logs`` table of a tables folder.

Jobs that write (CSV export, publish) put their output in a fresh folder under the session's
checkpoint root and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.operators.ranking import limit_rows as first_rows
from quarry.operators.time_window import trailing_window
from quarry.plans import logs as plan
from quarry.session import work_dir
from quarry.sources.csv import read_csv, write_csv
from quarry.sources.publish import publish
from quarry.sources.tables import read_table, read_table_files

LOG_TABLE = "storage_blob_logs"
# The instant at which the trailing-day reports end when run over the stored tables.
AS_OF = "2026-03-15T00:00:00+00:00"


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_files(spark, tables_dir, LOG_TABLE)


def log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records with exact repeats removed."""
    return plan.deduplicated(_logs(spark, tables_dir))


def log_operation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures, bytes and mean duration per account, operation and day."""
    return plan.operation_summary(_logs(spark, tables_dir))


def log_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles per operation."""
    return plan.latency_percentiles(_logs(spark, tables_dir))


def log_container_read_latency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate read latency per container and day, to spot slow containers."""
    return plan.container_read_latency_daily(_logs(spark, tables_dir))


def log_distinct_callers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct callers per account."""
    return plan.distinct_callers(_logs(spark, tables_dir))


def log_top_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most requested objects per account."""
    return plan.top_objects(_logs(spark, tables_dir), k=10)


def log_error_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure share per UTC hour."""
    return plan.error_rate_by_hour(_logs(spark, tables_dir))


def log_slowest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten slowest requests."""
    return plan.slowest_requests(_logs(spark, tables_dir), n=10)


def log_caller_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request sessions per caller address (30-minute gaps)."""
    return plan.caller_sessions(_logs(spark, tables_dir))


def log_auth_failures_by_caller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """403 responses per caller and authentication type."""
    return plan.auth_failures_by_caller(_logs(spark, tables_dir))


def log_latest_access_per_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest request per object."""
    return plan.latest_access_per_object(_logs(spark, tables_dir))


def log_missing_object_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """404 responses per account and container."""
    return plan.missing_object_reads(_logs(spark, tables_dir))


def log_status_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per operation and status class."""
    return plan.status_pivot(_logs(spark, tables_dir))


def log_egress_by_container_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes sent per account, container and day."""
    return plan.egress_by_container_daily(_logs(spark, tables_dir))


def log_requests_by_user_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures and bytes sent per account and client family."""
    return plan.requests_by_user_agent(_logs(spark, tables_dir))


def trailing_window_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records of the day ending at the report instant."""
    return trailing_window(_logs(spark, tables_dir), "time_generated", as_of=AS_OF)


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most ten log records, whichever come first."""
    return first_rows(_logs(spark, tables_dir), 10)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table read by name, with its declared columns."""
    _logs(spark, tables_dir).createOrReplaceTempView(LOG_TABLE)
    return read_table(spark, LOG_TABLE, schemas.BLOB_LOGS)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log records written as a folder of CSV files and read back with their schema."""
    dest = work_dir(spark, "log_csv")
    write_csv(_logs(spark, tables_dir), dest)
    return read_csv(spark, dest, schema=schemas.BLOB_LOGS, multi_line=True)


def table_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all records, then only the 404s over them; read back the destination."""
    logs = _logs(spark, tables_dir)
    dest = work_dir(spark, "log_publish") + "/not_found"
    publish(logs, dest, fmt="parquet")
    publish(logs.where(F.col("status_code") == "404"), dest, fmt="parquet")
    return spark.read.parquet(dest)


def recent_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the ten most recent records of the last day as one CSV file; read it back."""
    dest = work_dir(spark, "recent_logs") + "/export"
    plan.export_recent(_logs(spark, tables_dir), dest, as_of=AS_OF, n=10)
    return read_csv(spark, dest, schema=schemas.BLOB_LOGS, multi_line=True)
