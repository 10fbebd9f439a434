"""Counting which items share a basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_baskets(rows: DataFrame, basket: str, item: str, block: int = 256) -> DataFrame:
    """``item``, ``other`` and ``together``: in how many baskets both are, for each two different
    items that share one. Each two come once, with ``item`` the smaller. Repeated rows of
    ``basket`` and ``item`` count once; rows without either are left out.

    A basket of n items has about n * n / 2 pairs. One with more than ``block`` items is cut into
    blocks, and each two of its blocks meet in a group of their own, so no task has to make all
    pairs of a large basket.
    """
    held = rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    sizes = held.groupBy("basket").count().where(F.col("count") > block)
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    meetings = held.join(sizes, "basket", "left").select("basket", "item", blocks.alias("blocks")) \
        .withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .groupBy("basket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("last")) \
        .agg(F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("item"))).alias("left"),
             F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("item"))).alias("right"))
    a, b = F.col("a"), F.col("b")
    # Within a block every two items meet twice, in either order.
    return meetings.select((F.col("first") == F.col("last")).alias("within"), "right",
                           F.explode("left").alias("a")) \
        .select("within", "a", F.explode("right").alias("b")).where(~F.col("within") | (a < b)) \
        .groupBy(F.least(a, b).alias("item"), F.greatest(a, b).alias("other")) \
        .agg(F.count(F.lit(1)).alias("together"))
