"""Near-duplicate documents: groups of texts whose SimHash fingerprints differ in few bits.

Candidates come from the pigeonring principle. The 64 bits are cut into ``max_bits + 1``
segments arranged in a ring. If two fingerprints differ in at most ``max_bits`` bits, then from
some segment on, every chain of neighbouring segments has no more differing bits than its
proportional share of the budget. The first segment of that chain must be equal and the first
two may differ in one bit at most, which is an equality join on about 26 bits (for 4 bits of
difference): one side offers its own bits, the other also each variant with one bit flipped.
The longer chains are checked on the joined pairs before the whole distance is.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import use_text_batches
from quarry.llm.components import connected_components
from quarry.llm.simhash import fingerprint
from quarry.session import work_dir

BITS = 64


def _ring(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment: three at least, so that two and their place in the
    ring fit in one key."""
    count = max(max_bits, 2) + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:], strict=False)]


def _segment(bits: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1))


def _chains_hold(a: Column, b: Column, ring: list[tuple[int, int]], start: Column) -> Column:
    """Whether every chain from segment ``start`` on stays within its share of the budget."""
    differing = a.bitwiseXOR(b)
    holds = F.lit(False)
    for first in range(len(ring)):
        so_far, chain = F.lit(0), F.lit(True)
        for length in range(1, len(ring) + 1):
            low, width = ring[(first + length - 1) % len(ring)]
            so_far = so_far + F.bit_count(_segment(differing, low, width))
            if length > 2:
                chain = chain & (so_far <= length * (len(ring) - 1) // len(ring))
        holds = holds | ((start == first) & chain)
    return holds


def _flips(most: int) -> list[int]:
    """Every choice of up to ``most`` of the 64 bits, as BIGINT values."""
    chosen = (sum(1 << bit for bit in some) for count in range(most + 1)
              for some in combinations(range(BITS), count))
    return [value - (1 << BITS) if value >> (BITS - 1) else value for value in chosen]


def links_by_midpoints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, that join the distinct values of ``bits`` into the same groups as all
    pairs of at most ``max_bits`` differing bits would.

    Two such fingerprints have a value halfway between them. Around each value, all link to the
    least of the nearest, so the work per fingerprint is fixed, however many are alike.
    """
    flips = F.split(F.lit(",".join(map(str, _flips((max_bits + 1) // 2)))), ",")
    around = prints.select("bits", F.explode(flips.cast("array<long>")).alias("flip")) \
        .select("bits", "flip", F.col("bits").bitwiseXOR(F.col("flip")).alias("midpoint"))
    least = around.where(F.bit_count("flip") <= max_bits // 2) \
        .groupBy("midpoint").agg(F.min("bits").alias("least"))
    # Neither side is as small as the stored fingerprints let Spark expect.
    return around.join(least.hint("merge"), "midpoint").where("bits <> least") \
        .select(F.least("bits", "least").alias("a"), F.greatest("bits", "least").alias("b")) \
        .distinct()


def similar_fingerprints(prints: DataFrame, max_bits: int, crowd: int = 2000) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values of ``bits`` that differ in 1 to ``max_bits``
    bits.

    The join finds every such pair, but for buckets of more than ``crowd`` fingerprints, where
    pairs would grow with the square: those are linked into the same groups by their midpoints.
    """
    if not 1 <= max_bits <= 6:
        raise ValueError("max_bits must be from 1 to 6")
    ring = _ring(max_bits)
    bits, own, tried = F.col("bits"), [], []
    for first, (low, width) in enumerate(ring):
        next_low, next_width = ring[(first + 1) % len(ring)]
        key = F.shiftleft(_segment(bits, low, width), next_width).bitwiseOR(
            _segment(bits, next_low, next_width)).bitwiseOR(F.lit(first << 58))
        own.append(key)
        tried += [key, *(key.bitwiseXOR(F.lit(1 << flip)) for flip in range(next_width))]
    left = prints.select(bits.alias("a"), F.explode(F.array(*own)).alias("key"))
    right = prints.select(bits.alias("b"), F.explode(F.array(*tried)).alias("key"))
    crowded = left.groupBy("key").count().where(F.col("count") > crowd).select("key")
    many = None
    if not crowded.isEmpty():
        many = right.join(crowded, "key", "left_semi").select(F.col("b").alias("bits")).distinct()
        left = left.join(crowded, "key", "left_anti")
    left = left.withColumnRenamed("key", "own_key")
    a, b = F.col("a"), F.col("b")
    near = (F.col("own_key") == F.col("key")) & (a < b) \
        & (F.bit_count(a.bitwiseXOR(b)) <= max_bits) \
        & _chains_hold(a, b, ring, F.shiftright("own_key", 58))
    # Both sides hold many more rows than the files they come from, whose size Spark plans by: it
    # would send one of them whole to every executor, through the driver's memory.
    links = left.join(right.hint("merge"), near).select("a", "b")
    return links if many is None else links.union(links_by_midpoints(many, max_bits))


def near_duplicate_groups(docs: DataFrame, words: int, max_bits: int, text: str = "text",
                          key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its key, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key that links of at most ``max_bits`` bits reach.

    A null text counts as empty; texts without words have fingerprint zero, which is linked
    like any other. Null keys stay, and are the component only where no other key is in reach.
    Repeated rows stay repeated. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    use_text_batches(spark)
    folder = work_dir(spark, "near-duplicates")
    docs.select(F.col(key).alias("id"), fingerprint(F.col(text), words).alias("bits")) \
        .write.parquet(f"{folder}/fingerprints")
    marked = spark.read.parquet(f"{folder}/fingerprints")
    marked.groupBy("bits").agg(F.min("id").alias("first_id")).write.parquet(f"{folder}/distinct")
    prints = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(similar_fingerprints(prints, max_bits))
    grouped = prints.join(roots, F.col("bits") == F.col("node"), "left") \
        .select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    reached = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(reached, "root").select("bits", "component_id")
    return marked.join(labels, "bits").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id")
