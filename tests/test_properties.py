"""Property tests on generated rows: digest deduplication equals full-row deduplication, and
sessions equal a brute-force pass, whatever the mix of nulls, repeats and near-equal values."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import distinct_records, sessionize
from tests.test_logs_cases import _brute_sessions

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)

texts = st.sampled_from([None, "", " ", "a", "a ", "A", "é", "a,b", '"q"'])
numbers = st.sampled_from([None, 0.0, -0.0, 1.5, float("nan"), 1e300])
times = st.sampled_from([None, BASE, BASE + dt.timedelta(microseconds=1)])
rows = st.lists(st.tuples(texts, texts, numbers, times), min_size=0, max_size=30)

SLOW = settings(max_examples=25, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows)
def test_digest_dedup_equals_full_row_dedup(spark, data):
    df = spark.createDataFrame(data + data[:5], "a string, b string, x double, t timestamp")
    assert distinct_records(df, ["a"]).count() == df.dropDuplicates().count()


events = st.lists(st.tuples(st.sampled_from(["h", "c", None]),
                            st.integers(min_value=0, max_value=6 * 3600)),
                  min_size=1, max_size=60)


@SLOW
@given(events)
def test_sessions_equal_brute_force(spark, data):
    gap = dt.timedelta(minutes=30)
    evs = [(k, BASE + dt.timedelta(seconds=s)) for k, s in data]
    df = spark.createDataFrame(evs, "k string, ts timestamp")
    got = sorted(((k, s.astimezone(UTC), e.astimezone(UTC), n)
                  for k, s, e, n in sessionize(df, "k", "ts", gap).collect()),
                 key=lambda r: (str(r[0]), r[1]))
    assert got == _brute_sessions(evs, gap)


splits = st.lists(st.integers(min_value=0, max_value=3), min_size=7, max_size=7)


@SLOW
@given(splits)
def test_partial_totals_of_any_split_merge_to_the_whole(spark, assignment):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from quarry.operators import merge_totals, union_all
    from quarry.plans import orders as plan
    # Made-up order lines with a repeat, a refund, missing values and a null area.
    rows = [(1, 1, 0, Decimal("10.50"), 2), (1, 1, 0, Decimal("10.50"), 2),
            (2, 2, 2, Decimal("0.10"), 3), (3, 2, 2, Decimal("0.10"), -1),
            (4, 3, 2, None, 4), (5, 4, 10, Decimal("7.00"), None), (6, 5, None, Decimal("9.00"), 1)]
    df = spark.createDataFrame([(*r, b) for r, b in zip(rows, assignment)],
                               "id bigint, item_id bigint, area_id bigint, price decimal(18,2), "
                               "quantity bigint, part int")
    parts = [plan.area_totals_unrounded(df.where(F.col("part") == b)) for b in set(assignment)]
    merged = merge_totals(union_all(parts), "area_id", "total_amount")
    assert sorted(map(tuple, merged.collect())) == \
        sorted(map(tuple, plan.area_totals_unrounded(df).collect()))


offsets = st.lists(st.integers(min_value=-3 * 86_400_000_000, max_value=3 * 86_400_000_000),
                   min_size=1, max_size=40)


@SLOW
@given(offsets, st.integers(min_value=1, max_value=3 * 86_400_000_000))
def test_trailing_window_equals_brute_force(spark, micros, span):
    from quarry.operators import trailing_window
    as_of = BASE + dt.timedelta(days=1)
    stamps = [as_of + dt.timedelta(microseconds=m) for m in micros]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "i int, t timestamp")
    duration = dt.timedelta(microseconds=span)
    got = sorted(r.i for r in trailing_window(df, "t", duration, as_of).collect())
    assert got == [i for i, t in enumerate(stamps) if as_of - duration <= t < as_of]


ranked_rows = st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3", None]),
                                 st.sampled_from(["a", "b", "c", "d", "e"]),
                                 st.sampled_from([None, 1.0, 2.0, 2.0, 3.5])),
                       min_size=0, max_size=25, unique_by=lambda r: (r[0], r[1]))


# Characters that stress CSV quoting: separators, quotes, line breaks, escapes, non-ASCII.
TRICKY_CHARS = ["a", "b", " ", ",", '"', "\n", "\r\n", "\t", "\\", "%", "{", "}", "é", "Ø",
                "漢", ";", "'"]
tricky_text = st.one_of(st.none(), st.lists(st.sampled_from(TRICKY_CHARS), max_size=10)
                        .map("".join))
