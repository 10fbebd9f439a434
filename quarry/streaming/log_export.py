"""Continuous CSV export of log records, one folder per UTC day of the event time.

Spark's file sink commits each micro-batch's files in a metadata log beside the output, so
after a restart every record appears exactly once; readers of the folder see committed
files only. A late record lands in the folder of its own event day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry import schemas
from quarry.functions.columns import utc_date
from quarry.sources.csv import COMMON_OPTIONS, WRITE_OPTIONS
from quarry.streaming.sources import run_to_end

DAY_COLUMN = "event_day"


def run_log_export_stream(logs: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Export every available log file's records as CSV under ``event_day=<date>/``."""
    query = (logs.withColumn(DAY_COLUMN, utc_date("time_generated"))
             .writeStream.format("csv")
             .options(**WRITE_OPTIONS)
             .partitionBy(DAY_COLUMN)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start(out_dir))
    run_to_end(query)


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """All exported records (committed files only), with the log table's columns."""
    return (spark.read.options(**COMMON_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schemas.BLOB_LOGS).csv(out_dir)
            .drop(DAY_COLUMN))
