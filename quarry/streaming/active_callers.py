"""Distinct callers per account over any period, from daily summaries instead of the log.

A summary holds the number of requests of an account on a day and a HyperLogLog sketch of its
callers, of at most 16 KB. Sketches can be united, so a period needs the summaries of its days only.
New records are summarised by themselves and stored beside what is there, late ones under their own
day; after many additions the state is written anew with one summary per account and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import caller_address, utc_date
from quarry.sources import increments
from quarry.streaming.sources import run_to_end

#: 2^14 counters: a standard error of 0.8%, so errors of 5% do not occur in practice.
SKETCH_SIZE = 14
#: Stored additions that are read together before the state is written anew.
MOST_PARTS = 60
SCHEMA = "account_name string, day date, requests bigint, callers binary, batch bigint"


def daily_summaries(logs: DataFrame) -> DataFrame:
    """Requests and a sketch of the callers per account and UTC day."""
    # The sketch would pass over an empty text, so each caller gets a letter in front.
    caller = F.concat(F.lit("c"), caller_address())
    return logs.groupBy("account_name", utc_date("time_generated").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.hll_sketch_agg(caller, SKETCH_SIZE).alias("callers"))


def _united(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("requests").alias("requests"),
                                        F.hll_union_agg("callers").alias("callers"))


def _estimated(united: DataFrame) -> DataFrame:
    return united.withColumn("callers", F.hll_sketch_estimate("callers").cast("double"))


def callers_between(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Requests and approximate distinct callers per account from one day to another."""
    return _estimated(_united(summaries.where(F.col("day").between(first_day, last_day)),
                              "account_name"))


def callers_by_last_day(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """The same for the periods of each length (``days``) that end on any day up to the newest."""
    newest = summaries.agg(F.max("day")).first()[0]
    last = F.least(F.date_add("day", F.col("days").cast("int") - 1), F.lit(newest).cast("date"))
    periods = summaries \
        .withColumn("days", F.explode(F.array(*map(F.lit, lengths)).cast("array<bigint>"))) \
        .withColumn("last_day", F.explode(F.sequence("day", last)))
    return _estimated(_united(periods, "account_name", "last_day", "days"))


def read_summaries(spark: SparkSession, state_dir: str) -> DataFrame:
    """All stored summaries; an account and day may have several, to be united."""
    parts = increments.completed(spark, f"{state_dir}/summaries")
    return spark.read.schema(SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], SCHEMA)


def run_caller_summaries_stream(logs: DataFrame, state_dir: str) -> DataFrame:
    """Add every log record that no earlier run took, and return the stored summaries.

    A micro-batch that is replayed after a failure finds its number in the state and is passed over.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_summaries(spark, state_dir)
        newest = stored.agg(F.max("batch")).first()[0]
        if newest is not None and newest >= batch_id:
            return
        rows = daily_summaries(batch)
        full = len(increments.completed(spark, f"{state_dir}/summaries")) >= MOST_PARTS
        if full:
            rows = _united(rows.unionByName(stored.drop("batch")), "account_name", "day")
        increments.add(rows.withColumn("batch", F.lit(batch_id).cast("bigint")),
                       f"{state_dir}/summaries", full)

    run_to_end(logs.writeStream.foreachBatch(add)
               .option("checkpointLocation", f"{state_dir}/checkpoint")
               .trigger(availableNow=True).start())
    return read_summaries(logs.sparkSession, state_dir)
