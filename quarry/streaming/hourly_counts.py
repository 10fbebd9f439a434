"""Hourly request and failure counts per account over log records arriving as a stream.

Every record counts once, in its own hour, however late it comes. The records counted so far are
kept in narrow form (a digest and the counted fields), by event day and micro-batch. A new
micro-batch drops its own repeats, then those among the kept records of the days that it touches,
and is kept itself. A micro-batch that is replayed after a failure ignores what it wrote before
and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import is_failed_status, record_fingerprint, utc_date
from quarry.operators.dedup import DIGEST_COLUMNS
from quarry.schemas import schema_from_text
from quarry.sources.tables import read_parquet_or_empty
from quarry.streaming.sources import run_to_end

COUNTED_SCHEMA = schema_from_text(
    "_digest_a BIGINT, _digest_b BIGINT, time_generated TIMESTAMP, account_name STRING, "
    "status_code STRING, event_day DATE, stream_batch BIGINT")


def hourly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts per (hour, account) of the records counted so far."""
    hour = F.window("time_generated", "1 hour")
    return (read_parquet_or_empty(spark, f"{state_dir}/counted", COUNTED_SCHEMA)
            .groupBy(hour.alias("w"), "account_name")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_failed_status()).alias("failed"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "account_name", "requests", "failed"))


def run_hourly_counts_stream(logs: DataFrame, state_dir: str) -> DataFrame:
    """Process every available log file and return the hourly counts so far."""
    spark: SparkSession = logs.sparkSession

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(*record_fingerprint(batch), "time_generated", "account_name",
                               "status_code", utc_date("time_generated").alias("event_day")) \
            .distinct()
        days = [r[0] for r in batch.select(utc_date("time_generated")).distinct().collect()]
        counted = read_parquet_or_empty(batch.sparkSession, f"{state_dir}/counted", COUNTED_SCHEMA) \
            .where(F.col("event_day").isin(days) & (F.col("stream_batch") < batch_id))
        (records.join(counted, ["event_day", *DIGEST_COLUMNS], "left_anti")
         .withColumn("stream_batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_day", "stream_batch").parquet(f"{state_dir}/counted"))

    query = (logs.writeStream
             .foreachBatch(keep_new)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    run_to_end(query)
    return hourly_counts(spark, state_dir)
