"""Checks on the physical plans: everything stays on the JVM, the flagship scans its input
once, top-k limits before the shuffle, and deduplication shuffles narrow rows."""

from __future__ import annotations

import pytest

from quarry.commands.report import available_reports
from quarry.jobs import logs, ratings
from tests.conftest import data_dir

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "AggregateInPandas"]

# Every batch report (the streaming hourly counts use an Arrow pre-combine on purpose).
JOBS = [fn for name, fn in sorted(available_reports().items())
        if fn.__module__ != "quarry.jobs.streams"]


def executed(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, job):
    plan = executed(job(spark, data_dir("odd")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_flagship_scans_ratings_once(spark):
    plan = executed(ratings.top_categories_report(spark, data_dir("odd")))
    assert plan.count("FileScan parquet") == 1


def test_top_k_limits_before_shuffle(spark):
    df = logs.log_top_objects(spark, data_dir("odd"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dedup_shuffles_digest_not_whole_records(spark):
    df = logs.log_status_pivot(spark, data_dir("odd"))
    plan = executed(df)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("hashpartitioning(_digest_a" in line for line in exchanges)
    assert not any("user_agent_header" in line for line in exchanges)
    assert "SortAggregate" not in plan


def test_window_filter_pushed_to_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = logs.trailing_window_filter(spark, data_dir("odd"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "LessThan(time_generated" in plan
