"""Running totals kept current as batches arrive, safe to replay.

State folder layout::

    <state>/partials/<batch_col>=<value>/   partial aggregates of one batch (its own partition)
    <state>/totals/                         the merged totals, republished after each merge

Merging a batch writes its partial aggregates with *dynamic partition overwrite*: only that
batch's partition is replaced. Merging the same batch again (a retry, a restart, a replay)
writes identical rows into the same partition, so nothing changes; the partitions present
are the record of merged batches. Totals are the sum of all partials, re-derived and
republished after each merge.

Partials are small: one row per batch and output key (days x areas, days x countries x
categories), so re-deriving totals costs little next to reading a batch's raw rows, and
no raw row is ever read twice. They keep null keys, which the totals leave out, so a batch
without any usable key is on record as merged too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.columns import AMOUNT, nan_to_null, utc_date
from quarry.operators.aggregate import sum_product
from quarry.sources.publish import Publisher
from quarry.sources.tables import read_parquet_or_empty


def write_batch_partials(partials: DataFrame, state_dir: str, batch_col: str) -> None:
    """Replace the partials of every batch present in ``partials``, leaving other batches."""
    (partials.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col)
     .parquet(f"{state_dir}/partials"))


def read_partials(spark: SparkSession, state_dir: str,
                  schema: StructType | None = None) -> DataFrame:
    """The partials of every merged batch (with ``schema``, empty before any batch)."""
    if schema is None:
        return spark.read.parquet(f"{state_dir}/partials")
    return read_parquet_or_empty(spark, f"{state_dir}/partials", schema)


def merged_batches(spark: SparkSession, state_dir: str, batch_col: str) -> DataFrame:
    """The batches merged so far (one row each)."""
    return read_partials(spark, state_dir).select(batch_col).distinct()


def read_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/totals")


def merge(batches: DataFrame, state_dir: str, batch_col: str,
          partial: Callable[[DataFrame], DataFrame],
          total: Callable[[DataFrame], DataFrame],
          publisher: Publisher | None = None) -> DataFrame:
    """Merge one or more batches (rows carrying ``batch_col``) and return the new totals."""
    spark = batches.sparkSession
    partials = partial(batches)
    write_batch_partials(partials, state_dir, batch_col)
    (publisher or Publisher(spark)).publish(
        total(read_partials(spark, state_dir, partials.schema)), f"{state_dir}/totals",
        fmt="parquet")
    return read_totals(spark, state_dir)


# Area totals merged per order batch day.

def area_partials(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("batch_date", "area_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 sum_product("price", "quantity").alias("total_amount")))


def area_totals_from_partials(partials: DataFrame) -> DataFrame:
    return (partials.where(F.col("area_id").isNotNull()).groupBy("area_id")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("total_amount").cast(AMOUNT).alias("total_amount"),
                 F.max("batch_date").alias("last_batch_date")))


def merge_order_batches(orders: DataFrame, state_dir: str,
                        publisher: Publisher | None = None) -> DataFrame:
    """Upsert order-line batches (by ``batch_date``) into running area totals."""
    return merge(orders, state_dir, "batch_date", area_partials, area_totals_from_partials,
                 publisher)


# Totals per order day and area: a late line in a later batch updates its own order day.

def order_day_partials(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("batch_date", utc_date("ordered_at").alias("order_day"), "area_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 sum_product("price", "quantity").alias("total_amount")))


def order_day_totals_from_partials(partials: DataFrame) -> DataFrame:
    return (partials.where(F.col("area_id").isNotNull()).groupBy("order_day", "area_id")
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("total_amount").cast(AMOUNT).alias("total_amount")))


def merge_order_day_batches(orders: DataFrame, state_dir: str,
                            publisher: Publisher | None = None) -> DataFrame:
    """Upsert order-line batches into totals per (order day, area)."""
    return merge(orders, state_dir, "batch_date", order_day_partials,
                 order_day_totals_from_partials, publisher)


# Rating counts and sums per (country, category), merged per UTC day of rated_at.

def with_rating_day(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("rating_day", utc_date("rated_at"))


def rating_partials(ratings: DataFrame) -> DataFrame:
    r = nan_to_null("rating")
    return (ratings.groupBy("rating_day", "country", "category")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(r).alias("n_ratings"),
                 F.sum(r).alias("rating_sum")))


def rating_stats_from_partials(partials: DataFrame) -> DataFrame:
    return (partials.where(F.col("country").isNotNull()).groupBy("country", "category")
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                 F.sum("n_ratings").cast("bigint").alias("n_ratings"),
                 F.sum("rating_sum").alias("rating_sum"),
                 F.max("rating_day").alias("last_day")))


def merge_rating_days(ratings: DataFrame, state_dir: str,
                      publisher: Publisher | None = None) -> DataFrame:
    """Upsert daily rating batches into running counts and sums per (country, category)."""
    return merge(with_rating_day(ratings), state_dir, "rating_day", rating_partials,
                 rating_stats_from_partials, publisher)


# Reference SQL (DuckDB dialect) for the final state after every batch is merged.

RATING_STATS_SQL = """
SELECT country, category, count(*) AS n_rows,
       count(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS n_ratings,
       sum(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS rating_sum,
       max(CAST(timezone('UTC', rated_at) AS DATE)) AS last_day
FROM tourism_ratings WHERE country IS NOT NULL GROUP BY country, category"""
