"""Mixing sources to target weights: how much of each part of a corpus to train on.

The corpus is a tree, such as domain, language and source. A token budget is handed down it by
weight. A part that cannot use its share, even when repeated for the allowed epochs, leaves the
rest to its siblings by their weights; only what a whole family cannot use goes to the families
beside it. Each leaf then takes documents in a seeded order until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_dir

#: A part of the tree, as the values of its first levels.
Path = tuple[str | None, ...]
#: Slices of the seeded order that are counted to find where a leaf's budget is met.
SLICE_BITS = 16


def word_count(text: str | Column) -> Column:
    """Words of a text (runs without white space), as a measure of its tokens."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))


def fitting_share(available: Mapping[Path, int], weights: Mapping[Path, float]) -> float:
    """Share of the tokens that can be used without moving off the weights of the first level: its
    part of greatest weight is used whole, and the others give what they weigh beside it."""
    parts: dict[Path, int] = {}
    for leaf, tokens in available.items():
        parts[leaf[:1]] = parts.get(leaf[:1], 0) + tokens
    parts = {part: tokens for part, tokens in parts.items() if tokens}
    if not parts:
        return 1.0
    weight = {part: weights.get(part, 1.0) for part in parts}
    main = max(sorted(parts, key=str), key=weight.__getitem__)
    return min(1.0, parts[main] * sum(weight.values()) / weight[main] / sum(parts.values()))


def share_budget(available: Mapping[Path, int], weights: Mapping[Path, float],
                 budget: float) -> dict[Path, float]:
    """Budget of each leaf, from the tokens that each can give.

    ``weights`` has a weight for any part of the tree, by its path; others weigh 1. Siblings
    share in proportion to their weights.
    """
    children: dict[Path, dict[Path, int]] = {}
    for leaf, tokens in available.items():
        for depth in range(len(leaf)):
            family = children.setdefault(leaf[:depth], {})
            family[leaf[:depth + 1]] = family.get(leaf[:depth + 1], 0) + tokens
    shares: dict[Path, float] = {}

    def hand_down(part: Path, amount: float) -> None:
        if part not in children:
            shares[part] = amount
            return
        open_to_more = dict(children[part])
        while open_to_more:
            total = sum(weights.get(child, 1.0) for child in open_to_more)
            offer = {child: amount * weights.get(child, 1.0) / total if total else 0.0
                     for child in open_to_more}
            full = [child for child in open_to_more if offer[child] >= open_to_more[child]]
            for child in full or list(open_to_more):
                given = min(offer[child], open_to_more.pop(child))
                amount -= given
                hand_down(child, given)

    if available:
        hand_down((), min(budget, sum(available.values())))
    return shares


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[Path, float],
        share: float | None = None, epochs: int = 1, seed: int = 0, text: str = "text", key: str = "doc_id",
        max_leaves: int = 100_000) -> DataFrame:
    """The rows of ``docs`` chosen for a mix, with ``epoch`` (from 1) in place of any column of
    that name; a row comes once for each epoch that takes it.

    ``levels`` names the tree's levels from the top and how a row falls into them; null is a
    value like any other. The budget is ``share`` of the words in ``docs``; without it, what
    ``fitting_share`` finds for the weights and the words that there are. A leaf gives all its
    rows in each full epoch and, in the last, those that come first in that epoch's seeded order
    until its budget is met, the row that meets it included. Rows that share ``key`` have one
    place in the order. Only the leaves' totals come to the driver; a tree with more than
    ``max_leaves`` leaves is refused.
    """
    if share is not None and not 0 <= share <= epochs:
        raise ValueError("share must be from 0 to the number of epochs")
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "mix")
    names = [f"_level_{i}" for i in range(len(levels))]
    docs = docs.drop("epoch")
    # The input row is one value, so its columns may have any names.
    placed = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("id"), *[
        c.cast("string").alias(n) for n, c in zip(names, levels.values(), strict=True)])
    placed.select(*names, "id", word_count(F.col(f"row.{text}")).alias("words")) \
        .write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    totals = {tuple(row[:-1]): row[-1] for row in sizes.groupBy(*names).agg(F.sum("words"))
              .limit(max_leaves + 1).collect()}
    if len(totals) > max_leaves:
        raise ValueError(f"the tree has more than {max_leaves} leaves")
    share = fitting_share(totals, weights) if share is None else share
    shares = share_budget({leaf: n * epochs for leaf, n in totals.items()}, weights,
                          share * sum(totals.values()))
    plan = [(*leaf, *(divmod(round(amount), totals[leaf]) if totals[leaf] else (0, 0)))
            for leaf, amount in shares.items()]
    schema = ", ".join(f"{n} string" for n in names)
    leaves = spark.createDataFrame(plan, f"{schema}, full_epochs long, needed long")

    def in_leaf(rows: DataFrame, table: DataFrame) -> DataFrame:
        """``rows`` with the columns of their leaf; ``table`` has a row per leaf."""
        table = table.select(*[F.col(n).alias(f"{n}_") for n in names],
                             *[c for c in table.columns if c not in names])
        same = [rows[n].eqNullSafe(F.col(f"{n}_")) for n in names]
        return rows.join(F.broadcast(table), same).drop(*[f"{n}_" for n in names])

    def order(of: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("full_epochs"), F.col(of))

    # Where a leaf's last epoch ends: first the slice of the order, then the place within it.
    place = order("id")
    ordered = in_leaf(sizes, leaves).where("needed > 0").select(
        *names, "needed", "words", place.alias("place"),
        F.shiftright(place, 64 - SLICE_BITS).alias("slice"))
    per_leaf = Window.partitionBy(*names)
    slices = ordered.groupBy(*names, "needed", "slice").agg(F.sum("words").alias("words")) \
        .withColumn("up_to", F.sum("words").over(per_leaf.orderBy("slice"))) \
        .where("up_to >= needed").groupBy(*names) \
        .agg(F.min(F.struct("slice", (F.col("up_to") - F.col("words")).alias("before"))).alias("cut"))
    ends = in_leaf(ordered, slices).where("slice = cut.slice") \
        .withColumn("up_to", F.col("cut.before") + F.sum("words").over(per_leaf.orderBy("place"))) \
        .where("up_to >= needed").groupBy(*names).agg(F.min("place").alias("last_place"))
    ends.write.parquet(f"{folder}/ends")
    found = leaves.join(spark.read.parquet(f"{folder}/ends").withColumnsRenamed(
        {n: f"{n}_" for n in names}), [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in names], "left") \
        .select(*names, "full_epochs", "last_place")
    taken = F.col("full_epochs") + F.when(order("id") <= F.col("last_place"), 1).otherwise(0)
    return in_leaf(placed, found).withColumn("taken", taken).where("taken > 0") \
        .select("row.*", F.explode(F.sequence(F.lit(1).cast("long"), "taken")).alias("epoch"))
