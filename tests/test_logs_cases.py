"""Log report cases: exact deduplication, sessions against a brute-force pass, window
bounds, and the error bounds of the approximate reports."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from quarry.jobs import logs as log_jobs
from quarry.operators import distinct_records, sessionize, trailing_window
from quarry.plans import logs as plan
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_digest_dedup_keeps_records_that_differ_anywhere(spark):
    t = dt.datetime(2026, 3, 1, 0, 0, 0, 1, tzinfo=UTC)
    rows = [("a", None, t), ("a", None, t), ("a", "", t), ("a ", None, t), ("A", None, t),
            ("a", None, t + dt.timedelta(microseconds=1)), (None, "a", t)]
    df = spark.createDataFrame(rows, "x string, y string, t timestamp")
    assert distinct_records(df, ["x"]).count() == 6
    assert distinct_records(df).count() == 6


def test_digest_dedup_equals_full_row_dedup(spark):
    logs = spark.read.parquet(f"{data_dir('odd')}/storage_blob_logs.parquet")
    narrow = distinct_records(logs, ["correlation_id", "time_generated"]).count()
    assert narrow == logs.dropDuplicates().count()


def _brute_sessions(events, gap):
    by_key = {}
    for key, ts in events:
        by_key.setdefault(key, []).append(ts)
    out = []
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for ts in times[1:]:
            if ts - prev > gap:
                out.append((key, start, prev, n))
                start, n = ts, 0
            prev = ts
            n += 1
        out.append((key, start, prev, n))
    return sorted(out, key=lambda r: (str(r[0]), r[1]))


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    gap = dt.timedelta(minutes=30)
    events = []
    for key in ["hot", "cold", None]:
        t = base
        for _ in range(400 if key == "hot" else 40):
            step = rng.choice([0, 1, 29 * 60, 30 * 60, 30 * 60 + 1, 3 * 3600])
            t = t + dt.timedelta(seconds=step, microseconds=rng.choice([0, 1]))
            events.append((key, t))
    # Exactly one gap apart counts as the same session; one microsecond more splits.
    events += [("edge", base), ("edge", base + gap), ("edge", base + 2 * gap
                                                      + dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(events, "k string, ts timestamp")
    got = sorted([tuple(r) for r in sessionize(df, "k", "ts", gap).collect()],
                 key=lambda r: (str(r[0]), r[1]))
    want = _brute_sessions(events, gap)
    norm = [(k, s.astimezone(UTC), e.astimezone(UTC), n) for k, s, e, n in got]
    assert norm == [(k, s, e, n) for k, s, e, n in want]
    assert [r for r in want if r[0] == "edge"] == [
        ("edge", base, base + gap, 2),
        ("edge", base + 2 * gap + dt.timedelta(microseconds=1),
         base + 2 * gap + dt.timedelta(microseconds=1), 1)]


def test_trailing_window_bounds(spark):
    ts = ["2024-01-28 23:59:59.999999", "2024-01-29 00:00:00", "2024-01-29 23:59:59.999999",
          "2024-01-30 00:00:00", None]
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(ts)], "event_id long, t string")
    for kind in ("timestamp", "timestamp_ntz"):
        typed = df.select("event_id", F.col("t").cast(kind).alias("ts"))
        kept = trailing_window(typed, "ts", dt.timedelta(days=1), "2024-01-30T00:00:00Z")
        assert sorted(r[0] for r in kept.collect()) == [2, 3]


def test_trailing_window_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan_text = log_jobs.trailing_window_filter(spark, data_dir("odd"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time_generated), GreaterThanOrEqual(time_generated" \
        in plan_text


def test_recent_records_empty_window(spark):
    logs = spark.read.parquet(f"{data_dir('odd')}/storage_blob_logs.parquet")
    assert plan.recent_records(logs, as_of="2030-01-01T00:00:00Z").count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1"])
def test_percentiles_within_a_tenth_of_a_percent(spark, tables):
    logs = spark.read.parquet(f"{data_dir(tables)}/storage_blob_logs.parquet")
    exact = {}
    for op, d in logs.dropDuplicates().select("operation_name", "duration_ms").collect():
        if d is not None:
            exact.setdefault(op, []).append(d)
    for row in plan.latency_percentiles(logs).collect():
        values = sorted(exact.get(row.operation_name, []))
        assert row.requests == len(values)
        for q, got in [(0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)]:
            if not values:
                assert got is None
                continue
            target = math.ceil(q * len(values))
            slack = max(1, math.ceil(0.001 * len(values)))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_read_latency_per_container_near_the_exact_percentiles(spark, tables):
    logs = spark.read.parquet(f"{data_dir(tables)}/storage_blob_logs.parquet")
    exact = {}
    reads = logs.dropDuplicates().where("operation_name = 'GetBlob'") \
        .where(F.col("status_code").isin("200", "206", "304"))
    for r in reads.select("account_name", "object_key", "server_latency_ms",
                          F.to_date("time_generated").alias("day")).collect():
        parts = (r.object_key or "").split("/")
        container = parts[2] if len(parts) > 2 and parts[2] else None
        exact.setdefault((r.account_name, container, r.day), []).append(r.server_latency_ms)
    got = plan.container_read_latency_daily(logs).collect()
    assert len(got) == len(exact)
    for row in got:
        every = exact[row.account_name, row.container_name, row.day]
        timed = sorted(v for v in every if v is not None and not math.isnan(v))
        assert (row.reads, row.timed_reads) == (len(every), len(timed))
        for q, value in [(0.5, row.p50_ms), (0.95, row.p95_ms)]:
            ranks = [i + 1 for i, v in enumerate(timed) if v == value]
            slack = max(1, 0.001 * len(timed))
            assert value is None if not timed else \
                min(abs(r - math.ceil(q * len(timed))) for r in ranks) <= slack


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1"])
def test_distinct_callers_within_five_percent(spark, tables):
    logs = spark.read.parquet(f"{data_dir(tables)}/storage_blob_logs.parquet")
    exact = {r[0]: (r[1], r[2]) for r in logs.groupBy("account_name").agg(
        F.count_distinct(F.regexp_replace("caller_ip_address", ":[^:]*$", "")),
        F.count(F.lit(1))).collect()}
    for account, approx, requests in plan.distinct_callers(logs).collect():
        want, n = exact[account]
        assert requests == n
        assert abs(approx - want) <= 0.05 * want


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_limit_rows_returns_table_records(spark, tables):
    logs = spark.read.parquet(f"{data_dir(tables)}/storage_blob_logs.parquet")
    got = log_jobs.limit_rows(spark, data_dir(tables))
    assert got.count() == min(10, logs.count())
    assert got.subtract(logs).count() == 0
    assert got.schema == logs.schema


@pytest.mark.parametrize("report", [plan.operation_summary, plan.top_objects,
                                    plan.error_rate_by_hour, plan.slowest_requests,
                                    plan.caller_sessions, plan.status_pivot,
                                    plan.missing_object_reads, plan.latency_percentiles],
                         ids=lambda f: f.__name__)
def test_reports_over_a_deduplicated_table_skip_their_own_dedup(spark, report):
    logs = spark.read.parquet(f"{data_dir('odd')}/storage_blob_logs.parquet")
    once = plan.deduplicated(logs).cache()
    want = sorted(map(repr, report(logs).collect()))
    assert sorted(map(repr, report(once, deduplicated=True).collect())) == want
    plan_text = report(once, deduplicated=True)._jdf.queryExecution().optimizedPlan().toString()
    assert "_digest_a" not in plan_text


def test_recent_records_prune_day_partitions(spark, tmp_path):
    logs = spark.read.parquet(f"{data_dir('odd')}/storage_blob_logs.parquet")
    path = str(tmp_path / "by_day")
    logs.withColumn("event_day", F.to_date("time_generated")).write \
        .partitionBy("event_day").parquet(path)
    by_day = spark.read.parquet(path)
    got = plan.recent_records(by_day, as_of="2026-03-15T00:00:00Z")
    want = plan.recent_records(logs, as_of="2026-03-15T00:00:00Z")
    assert [r.correlation_id for r in got.collect()] == [r.correlation_id for r in want.collect()]
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in text and "2026-03-14" in text
