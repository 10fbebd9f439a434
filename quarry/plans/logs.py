"""Blob-storage access-log reports.

Log records can arrive twice (exact copies, possibly days later). Reports that count
requests first remove exact repeats with ``distinct_records``, which shuffles a digest of
each record plus only the columns the report needs. Filters on record columns (a status
code, a non-null duration) run before deduplication: copies agree on every column, so
filtering first gives the same result on less data.

Text compares exactly. A request failed when its status code starts with '4' or '5'.
Days and hours are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import (
    caller_address,
    hour_start,
    is_failed_status,
    nan_to_null,
    object_key_part,
    utc_date,
)
from quarry.operators.dedup import distinct_records
from quarry.operators.ranking import limit_rows, top_k_per_group
from quarry.operators.sessions import sessionize
from quarry.operators.sketches import approx_distinct, approx_quantiles
from quarry.operators.time_window import trailing_window
from quarry.schemas import BLOB_LOG_COLUMNS
from quarry.sources.publish import publish


def deduplicated(logs: DataFrame) -> DataFrame:
    """One row per distinct record, all columns."""
    return distinct_records(logs)


def _distinct(logs: DataFrame, columns: list[str], deduplicated: bool) -> DataFrame:
    """The needed columns of distinct records; a table already free of repeats (for example
    one written from ``deduplicated``) is only projected, with no shuffle."""
    return logs.select(*columns) if deduplicated else distinct_records(logs, columns)


def operation_summary(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests, failures, bytes in and out and mean duration per account, operation, day."""
    records = _distinct(logs, ["account_name", "operation_name", "time_generated",
                               "status_code", "request_body_size", "response_body_size",
                               "duration_ms"], deduplicated)
    return (records.groupBy("account_name", "operation_name",
                            utc_date("time_generated").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_failed_status()).alias("failed"),
                 F.coalesce(F.sum("request_body_size"), F.lit(0)).cast("bigint")
                 .alias("bytes_in"),
                 F.coalesce(F.sum("response_body_size"), F.lit(0)).cast("bigint")
                 .alias("bytes_out"),
                 F.avg("duration_ms").alias("mean_duration_ms")))


def latency_percentiles(logs: DataFrame, fractions=(0.5, 0.95, 0.99),
                        deduplicated: bool = False) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of duration per operation."""
    records = _distinct(logs, ["operation_name", "duration_ms"], deduplicated)
    q = approx_quantiles("duration_ms", fractions)
    names = [f"p{round(f * 100)}_ms" for f in fractions]
    return (records.groupBy("operation_name")
            .agg(F.count("duration_ms").alias("requests"), q.alias("_q"))
            .select("operation_name", "requests",
                    *[F.get("_q", i).alias(n) for i, n in enumerate(names)]))


def distinct_callers(logs: DataFrame) -> DataFrame:
    """Approximate distinct caller addresses (port dropped) and exact requests per account."""
    return (logs.groupBy("account_name")
            .agg(approx_distinct(caller_address()).cast("double").alias("approx_callers"),
                 F.count(F.lit(1)).alias("requests")))


def top_objects(logs: DataFrame, k: int = 10, deduplicated: bool = False) -> DataFrame:
    """Each account's ``k`` most requested objects (ties: object key ascending)."""
    records = _distinct(logs, ["account_name", "object_key"], deduplicated)
    counts = records.groupBy("account_name", "object_key").agg(
        F.count(F.lit(1)).alias("requests"))
    return top_k_per_group(counts, "account_name",
                           [F.desc("requests"), F.asc("object_key")], k, rank_alias="obj_rank")


def error_rate_by_hour(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests, failures and failure share per UTC clock hour."""
    records = _distinct(logs, ["time_generated", "status_code"], deduplicated)
    return (records.groupBy(hour_start("time_generated").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_failed_status()).alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("requests")))


SLOW_REQUEST_COLUMNS = ["correlation_id", "time_generated", "account_name", "operation_name",
                        "object_key", "status_code", "duration_ms"]


def slowest_requests(logs: DataFrame, n: int = 10, deduplicated: bool = False) -> DataFrame:
    """The ``n`` slowest distinct requests (ties: correlation id, then time).

    Only candidates are deduplicated: every one of the ``n`` slowest distinct records has a
    duration at least the ``n``-th largest *distinct duration value* (``n`` distinct values
    each belong to at least one distinct record). That cutoff comes from a top-n over the
    distinct durations (a one-column aggregate, combined map-side), so the wide records that
    reach a shuffle are only those at or above it.
    """
    timed = logs.where(F.col("duration_ms").isNotNull())
    cutoff = (timed.select("duration_ms").distinct()
              .orderBy(F.desc("duration_ms")).limit(n)
              .agg(F.min("duration_ms"))).scalar()
    records = _distinct(timed.where(F.col("duration_ms") >= cutoff), SLOW_REQUEST_COLUMNS,
                        deduplicated)
    return limit_rows(records, n, [F.desc("duration_ms"), F.asc("correlation_id"),
                                   F.asc("time_generated")])


def caller_sessions(logs: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30),
                    deduplicated: bool = False) -> DataFrame:
    """Sessions of each caller address: runs of requests with no gap over ``gap``."""
    records = _distinct(logs, ["caller_ip_address", "time_generated"], deduplicated)
    callers = records.select(caller_address().alias("caller_ip"), "time_generated")
    return sessionize(callers, "caller_ip", "time_generated", gap)


def auth_failures_by_caller(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """403 responses per caller address and authentication type, with first and last time."""
    denied = logs.where(F.col("status_code") == "403")
    records = _distinct(denied, ["caller_ip_address", "authentication_type",
                                 "time_generated"], deduplicated)
    return (records.groupBy(caller_address().alias("caller_ip"), "authentication_type")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.min("time_generated").alias("first_seen"),
                 F.max("time_generated").alias("last_seen")))


def latest_access_per_object(logs: DataFrame) -> DataFrame:
    """Each object's latest request (ties: greatest correlation id) and its request count.

    One aggregate: the maximum of a struct ordered by (time, correlation id) carries the
    latest record's columns. It combines map-side like any other maximum, so the hottest
    object is one row per task before the shuffle (the struct's text fields make it a
    sort-based aggregate within each task).
    """
    latest = F.max(F.struct("time_generated", "correlation_id", "operation_name",
                            "status_code", "caller_ip_address"))
    return (logs.groupBy("object_key")
            .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("requests"))
            .select("object_key",
                    F.col("_latest.time_generated").alias("last_time"),
                    F.col("_latest.operation_name").alias("operation_name"),
                    F.col("_latest.status_code").alias("status_code"),
                    F.col("_latest.caller_ip_address").alias("caller_ip_address"),
                    "requests"))


def missing_object_reads(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """404 responses per account and container, with the number of distinct objects."""
    missing = logs.where(F.col("status_code") == "404")
    records = _distinct(missing, ["object_key"], deduplicated)
    return (records.groupBy(object_key_part("object_key", 1).alias("account_name"),
                            object_key_part("object_key", 2).alias("container_name"))
            .agg(F.count(F.lit(1)).alias("misses"),
                 F.count_distinct("object_key").alias("distinct_objects")))


def status_pivot(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests per operation with one column per status class (2xx to 5xx, other)."""
    records = _distinct(logs, ["operation_name", "status_code"], deduplicated)
    first = F.substring("status_code", 1, 1)
    classes = {f"s{d}xx": first == d for d in "2345"}
    other = ~F.coalesce(first.isin("2", "3", "4", "5"), F.lit(False))
    return (records.groupBy("operation_name")
            .agg(*[F.count_if(cond).alias(name) for name, cond in classes.items()],
                 F.count_if(other).alias("other_status")))


def recent_records(logs: DataFrame, as_of: dt.datetime | str | None = None,
                   duration: dt.timedelta = dt.timedelta(days=1), n: int = 10) -> DataFrame:
    """The ``n`` most recent records of the period ending at ``as_of``, all columns.

    Records count by event time, however late they arrived; exact repeats may both appear.
    On a log table partitioned by ``event_day`` only the days of the period are read.
    """
    window = trailing_window(logs, "time_generated", duration, as_of, day_partition="event_day")
    return limit_rows(window, n, [F.desc("time_generated"), F.asc("correlation_id")])


def egress_by_container_daily(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests and bytes sent per account, container and UTC day (egress cost per container).

    The container is the second part of the object key; account-level requests have none.
    """
    records = _distinct(logs, ["account_name", "object_key", "time_generated",
                               "response_body_size"], deduplicated)
    return (records.groupBy("account_name",
                            object_key_part("object_key", 2).alias("container_name"),
                            utc_date("time_generated").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum("response_body_size"), F.lit(0)).cast("bigint")
                 .alias("bytes_out")))


def container_read_latency_daily(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Successful reads per account, container and UTC day, how many of them have a server
    latency, and its approximate median and 95th percentile."""
    reads = logs.where("operation_name = 'GetBlob' AND status_code IN ('200', '206', '304')")
    records = _distinct(reads, ["account_name", "object_key", "time_generated",
                                "server_latency_ms"], deduplicated)
    latency = nan_to_null("server_latency_ms")
    return (records.groupBy("account_name",
                            object_key_part("object_key", 2).alias("container_name"),
                            utc_date("time_generated").alias("day"))
            .agg(F.count(F.lit(1)).alias("reads"), F.count(latency).alias("timed_reads"),
                 approx_quantiles(latency, [0.5, 0.95]).alias("_q"))
            .select("account_name", "container_name", "day", "reads", "timed_reads",
                    F.get("_q", 0).alias("p50_ms"), F.get("_q", 1).alias("p95_ms")))


def user_agent_family(c: str = "user_agent_header"):
    """The client's product token: the user agent up to its first '/' or space."""
    token = F.regexp_extract(F.col(c), r"^([^/ ]+)", 1)
    return F.when(token != "", token)


def requests_by_user_agent(logs: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Requests, failures and bytes sent per account and client family (user-agent product)."""
    records = _distinct(logs, ["account_name", "user_agent_header", "status_code",
                               "response_body_size"], deduplicated)
    return (records.groupBy("account_name", user_agent_family().alias("client"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(is_failed_status()).alias("failed"),
                 F.coalesce(F.sum("response_body_size"), F.lit(0)).cast("bigint")
                 .alias("bytes_out")))


def export_recent(logs: DataFrame, dest: str, as_of: dt.datetime | str | None = None,
                  duration: dt.timedelta = dt.timedelta(days=1), n: int = 10) -> str:
    """Publish the ``n`` most recent records of the period as one CSV file ``logs.csv`` in
    ``dest`` (newest first; a header even when no record qualifies), replacing the previous
    export only once the new file is complete. Returns ``dest``.
    """
    records = recent_records(logs, as_of, duration, n).select(*BLOB_LOG_COLUMNS)
    return publish(records, dest, single_file_name="logs.csv",
                   order_by=[F.desc("time_generated"), F.asc("correlation_id")])


# Reference SQL (DuckDB dialect) stating the same results over the raw table
# ``storage_blob_logs``; the tests compare each report with its statement.

_DISTINCT = "WITH d AS (SELECT DISTINCT * FROM storage_blob_logs) "
_FAILED = "(status_code LIKE '4%' OR status_code LIKE '5%')"
_CALLER = "regexp_replace(caller_ip_address, ':[^:]*$', '')"

DEDUPLICATED_SQL = "SELECT DISTINCT * FROM storage_blob_logs"

OPERATION_SUMMARY_SQL = _DISTINCT + f"""
SELECT account_name, operation_name, CAST(timezone('UTC', time_generated) AS DATE) AS day,
       count(*) AS requests, count(*) FILTER (WHERE {_FAILED}) AS failed,
       coalesce(sum(request_body_size), 0)::BIGINT AS bytes_in,
       coalesce(sum(response_body_size), 0)::BIGINT AS bytes_out,
       avg(duration_ms) AS mean_duration_ms
FROM d GROUP BY 1, 2, 3"""

TOP_OBJECTS_SQL = _DISTINCT + """,
c AS (SELECT account_name, object_key, count(*) AS requests FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY account_name
                                   ORDER BY requests DESC, object_key) AS obj_rank FROM c)
SELECT account_name, object_key, requests, obj_rank FROM r WHERE obj_rank <= 10"""

ERROR_RATE_BY_HOUR_SQL = _DISTINCT + f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', time_generated))) AS hour_start,
       count(*) AS requests, count(*) FILTER (WHERE {_FAILED}) AS errors,
       (count(*) FILTER (WHERE {_FAILED}))::DOUBLE / count(*) AS error_rate
FROM d GROUP BY 1"""

SLOWEST_REQUESTS_SQL = _DISTINCT + """
SELECT correlation_id, time_generated, account_name, operation_name, object_key,
       status_code, duration_ms
FROM d WHERE duration_ms IS NOT NULL
ORDER BY duration_ms DESC, correlation_id, time_generated LIMIT 10"""

CALLER_SESSIONS_SQL = _DISTINCT + f""",
c AS (SELECT {_CALLER} AS caller_ip, time_generated FROM d),
g AS (SELECT *, CASE WHEN lag(time_generated) OVER w IS NULL
                       OR time_generated - lag(time_generated) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts
      FROM c WINDOW w AS (PARTITION BY caller_ip ORDER BY time_generated)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY caller_ip ORDER BY time_generated
                                  ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT caller_ip, min(time_generated) AS session_start, max(time_generated) AS session_end,
       count(*) AS requests
FROM s GROUP BY caller_ip, session"""

AUTH_FAILURES_SQL = _DISTINCT + f"""
SELECT {_CALLER} AS caller_ip, authentication_type, count(*) AS failures,
       min(time_generated) AS first_seen, max(time_generated) AS last_seen
FROM d WHERE status_code = '403' GROUP BY 1, 2"""

LATEST_ACCESS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY object_key
                         ORDER BY time_generated DESC, correlation_id DESC) AS pos,
                  count(*) OVER (PARTITION BY object_key) AS requests
           FROM storage_blob_logs)
SELECT object_key, time_generated AS last_time, operation_name, status_code,
       caller_ip_address, requests
FROM r WHERE pos = 1"""

MISSING_OBJECT_READS_SQL = _DISTINCT + """
SELECT NULLIF(split_part(regexp_replace(object_key, '^/', ''), '/', 1), '') AS account_name,
       NULLIF(split_part(regexp_replace(object_key, '^/', ''), '/', 2), '') AS container_name,
       count(*) AS misses, count(DISTINCT object_key) AS distinct_objects
FROM d WHERE status_code = '404' GROUP BY 1, 2"""

STATUS_PIVOT_SQL = _DISTINCT + """
SELECT operation_name,
       count(*) FILTER (WHERE status_code LIKE '2%') AS s2xx,
       count(*) FILTER (WHERE status_code LIKE '3%') AS s3xx,
       count(*) FILTER (WHERE status_code LIKE '4%') AS s4xx,
       count(*) FILTER (WHERE status_code LIKE '5%') AS s5xx,
       count(*) FILTER (WHERE status_code IS NULL OR NOT (status_code LIKE '2%'
           OR status_code LIKE '3%' OR status_code LIKE '4%' OR status_code LIKE '5%'))
           AS other_status
FROM d GROUP BY operation_name"""

_WINDOW = ("time_generated >= TIMESTAMPTZ '2026-03-14 00:00:00+00' "
           "AND time_generated < TIMESTAMPTZ '2026-03-15 00:00:00+00'")

TRAILING_DAY_SQL = f"SELECT * FROM storage_blob_logs WHERE {_WINDOW}"

RECENT_RECORDS_SQL = f"""
SELECT * FROM storage_blob_logs WHERE {_WINDOW}
ORDER BY time_generated DESC, correlation_id LIMIT 10"""

ALL_RECORDS_SQL = "SELECT * FROM storage_blob_logs"

NOT_FOUND_RECORDS_SQL = "SELECT * FROM storage_blob_logs WHERE status_code = '404'"

EGRESS_BY_CONTAINER_DAILY_SQL = _DISTINCT + """
SELECT account_name,
       NULLIF(split_part(regexp_replace(object_key, '^/', ''), '/', 2), '') AS container_name,
       CAST(timezone('UTC', time_generated) AS DATE) AS day, count(*) AS requests,
       coalesce(sum(response_body_size), 0)::BIGINT AS bytes_out
FROM d GROUP BY 1, 2, 3"""

REQUESTS_BY_USER_AGENT_SQL = _DISTINCT + f"""
SELECT account_name,
       NULLIF(regexp_extract(user_agent_header, '^([^/ ]+)', 1), '') AS client,
       count(*) AS requests, count(*) FILTER (WHERE {_FAILED}) AS failed,
       coalesce(sum(response_body_size), 0)::BIGINT AS bytes_out
FROM d GROUP BY 1, 2"""

HOURLY_ACCOUNT_COUNTS_SQL = _DISTINCT + f"""
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', time_generated))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', time_generated)))
           + INTERVAL 1 HOUR AS window_end,
       account_name, count(*) AS requests, count(*) FILTER (WHERE {_FAILED}) AS failed
FROM d GROUP BY 1, 2, 3"""
