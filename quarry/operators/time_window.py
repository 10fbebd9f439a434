"""Time filters over event-time columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _instant(value: dt.datetime | str | None) -> dt.datetime:
    if value is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def trailing_window(df: DataFrame, ts: str, duration: dt.timedelta = dt.timedelta(days=1),
                    as_of: dt.datetime | str | None = None,
                    day_partition: str | None = None) -> DataFrame:
    """Rows with ``as_of - duration <= ts < as_of``; ``as_of`` defaults to now (UTC).

    Naive datetimes are taken as UTC. The bounds are literals of the column's own type, so
    both reach the Parquet scan as pushed filters and row groups outside the span are skipped.
    ``day_partition`` names a date column holding the UTC day of ``ts`` (a partition column
    of the table, such as ``event_day``); when the table has it, the days of the span are
    also required of it, so whole day folders outside the span are never listed or opened.
    """
    end = _instant(as_of)
    start = end - duration
    dtype = df.schema[ts].dataType
    if isinstance(dtype, T.TimestampNTZType):
        lo = F.lit(start.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        hi = F.lit(end.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    else:
        lo = F.lit(start.isoformat()).cast("timestamp")
        hi = F.lit(end.isoformat()).cast("timestamp")
    window = df.where((F.col(ts) >= lo) & (F.col(ts) < hi))
    if day_partition and day_partition in df.columns:
        first_day, last_day = start.date().isoformat(), end.date().isoformat()
        window = window.where(F.col(day_partition).between(F.lit(first_day).cast("date"),
                                                           F.lit(last_day).cast("date")))
    return window
