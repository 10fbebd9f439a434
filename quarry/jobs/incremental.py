"""Replay-safe running totals over the raw tables.

Every batch of the table is merged (batches are written as their own partitions, so the
result is the same as merging them one by one in date order), then the latest batch is
merged a second time, as a restart would, which must change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import incremental as plan
from quarry.session import work_dir
from quarry.sources.publish import Publisher
from quarry.sources.tables import read_table_files


def _latest_batch(df: DataFrame, batch_col: str) -> DataFrame:
    return df.where(F.col(batch_col) == df.select(F.max(batch_col)).scalar())


def area_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area totals merged per order batch day, with the latest batch replayed."""
    orders = read_table_files(spark, tables_dir, "order_lines")
    state, publisher = work_dir(spark, "area_totals_upsert"), Publisher(spark)
    plan.merge_order_batches(orders, state, publisher)
    return plan.merge_order_batches(_latest_batch(orders, "batch_date"), state, publisher)


def order_day_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per order day and area, merged per batch day, latest batch replayed."""
    orders = read_table_files(spark, tables_dir, "order_lines")
    state, publisher = work_dir(spark, "order_day_totals_upsert"), Publisher(spark)
    plan.merge_order_day_batches(orders, state, publisher)
    return plan.merge_order_day_batches(_latest_batch(orders, "batch_date"), state, publisher)


def rating_stats_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating counts and sums per (country, category), merged per day, last day replayed."""
    ratings = read_table_files(spark, tables_dir, "tourism_ratings")
    state, publisher = work_dir(spark, "rating_stats_upsert"), Publisher(spark)
    plan.merge_rating_days(ratings, state, publisher)
    latest_day = plan.with_rating_day(ratings)
    replay = _latest_batch(latest_day, "rating_day").drop("rating_day")
    return plan.merge_rating_days(replay, state, publisher)
