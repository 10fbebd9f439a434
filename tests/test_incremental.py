"""Replay-safe merges: batch by batch equals all at once, and replays change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import incremental as plan
from quarry.plans import orders as order_sql
from tests.conftest import assert_same_rows, data_dir, rows_of


def test_merging_day_by_day_equals_merging_all(spark, duck, tmp_path):
    orders = spark.read.parquet(f"{data_dir('odd')}/order_lines.parquet")
    days = [r[0] for r in orders.select("batch_date").distinct().orderBy("batch_date").collect()]
    state = str(tmp_path / "one_by_one")
    for day in days:
        totals = plan.merge_order_batches(orders.where(F.col("batch_date") == day), state)
    assert_same_rows(totals, duck("odd").execute(
        order_sql.AREA_LINE_TOTALS_WITH_LAST_BATCH_SQL).fetchall())
    merged = rows_of(plan.merged_batches(spark, state, "batch_date").collect())
    assert [r[0] for r in merged] == days


def test_replaying_any_batch_changes_nothing(spark, tmp_path):
    orders = spark.read.parquet(f"{data_dir('odd')}/order_lines.parquet")
    state = str(tmp_path / "state")
    before = rows_of(plan.merge_order_day_batches(orders, state).collect())
    first_day = orders.select(F.min("batch_date")).first()[0]
    after = plan.merge_order_day_batches(orders.where(F.col("batch_date") == first_day), state)
    assert rows_of(after.collect()) == before


def test_rating_stats_replay(spark, duck, tmp_path):
    ratings = spark.read.parquet(f"{data_dir('odd')}/tourism_ratings.parquet")
    state = str(tmp_path / "state")
    plan.merge_rating_days(ratings, state)
    again = plan.merge_rating_days(ratings, state)
    assert_same_rows(again, duck("odd").execute(plan.RATING_STATS_SQL).fetchall())


def test_merging_an_empty_first_batch_gives_empty_totals(spark, tmp_path):
    orders = spark.read.parquet(f"{data_dir('odd')}/order_lines.parquet").where("false")
    totals = plan.merge_order_batches(orders, str(tmp_path / "state"))
    assert totals.count() == 0
    assert totals.columns == ["area_id", "n_lines", "total_amount", "last_batch_date"]
