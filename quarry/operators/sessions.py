"""Sessions: maximal runs of one key's events with no gap longer than a limit.

The usual plan (a window over each key ordered by time) puts all of a key's events into
one task, which fails when one caller sends a third of all requests. This version never
sorts raw events:

1. Cut time into buckets exactly ``gap`` wide. Two events in one bucket are less than
   ``gap`` apart, so a session can only break *between* buckets.
2. Aggregate events per (key, bucket) to first time, last time and count. This is a plain
   hash aggregate with map-side combining, so a hot key is spread over its buckets and
   pre-reduced in every task.
3. Order each key's buckets (at most one per ``gap`` of elapsed time, a small number) and
   start a new session where a bucket's first event is more than ``gap`` after the previous
   bucket's last event.

The result is exact: identical to ordering every event.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap: dt.timedelta = dt.timedelta(minutes=30),
               start_alias: str = "session_start", end_alias: str = "session_end",
               count_alias: str = "requests") -> DataFrame:
    """One row per session of ``key``: first and last ``ts`` and the number of events.

    Consecutive events of a key belong to one session when the later one follows the earlier
    by at most ``gap``. Rows with a null ``ts`` are ignored; a null key is its own group.
    """
    gap_us = int(round(gap.total_seconds() * 1_000_000))
    if gap_us <= 0:
        raise ValueError("gap must be positive")
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    # Bucket start in microseconds: exact integer arithmetic, also before 1970.
    bucket = micros - F.pmod(micros, F.lit(gap_us))
    buckets = (df.where(F.col(ts).isNotNull())
               .groupBy(F.col(key).alias(key), bucket.alias("_bucket"))
               .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    by_time = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(by_time)
    gap_before = (F.unix_micros(F.col("_first").cast("timestamp"))
                  - F.unix_micros(prev_last.cast("timestamp")))
    starts = F.when(prev_last.isNull() | (gap_before > gap_us), 1).otherwise(0)
    numbered = (buckets.withColumn("_starts", starts)
                .withColumn("_session", F.sum("_starts").over(
                    by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy(key, "_session")
            .agg(F.min("_first").alias(start_alias), F.max("_last").alias(end_alias),
                 F.sum("_n").cast("bigint").alias(count_alias))
            .drop("_session"))
