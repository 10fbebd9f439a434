"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (BIGINT columns ``a`` and ``b``).

    Two nodes have the same root exactly when links join them; a root is one of its nodes.
    Each round merges every node into its least neighbour, under an order drawn anew for the
    round, and keeps the links that still join different nodes. Links shrink by a constant
    factor a round in expectation, even along chains. Every round is written to the shared
    work folder, so a lost executor costs at most one round. Null ends are left out.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    draw = random.Random(0)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = stored(links.select("a", "b").where("a <> b").distinct(), "links-0")
    roots, turn = None, 0
    while not links.isEmpty():
        turn += 1
        order = F.lit(draw.getrandbits(63))
        both = links.union(links.select("b", "a"))
        merged = stored(
            both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(order)).alias("least"))
            .select("a", F.least("least", F.col("a").bitwiseXOR(order)).bitwiseXOR(order)
                    .alias("into")), f"merged-{turn}")
        if roots is None:
            roots = merged.select(F.col("a").alias("node"), F.col("into").alias("root"))
        else:
            roots = stored(
                roots.join(merged, F.col("root") == F.col("a"), "left")
                .select("node", F.coalesce("into", "root").alias("root")), f"roots-{turn}")
        ends = merged.select(F.col("a").alias("b"), F.col("into").alias("b_into"))
        links = stored(
            links.join(merged, "a").join(ends, "b").where("into <> b_into")
            .select(F.least("into", "b_into").alias("a"), F.greatest("into", "b_into").alias("b"))
            .distinct(), f"links-{turn}")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
