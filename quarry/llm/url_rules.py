"""URL filters: judge addresses by a list of host and path rules.

The list may be long. A blocked Bloom filter of the listed entries (one 64-bit word per block)
turns away almost every address that no rule can fit; what it passes is joined exactly with the
rules, which removes its false positives. All of it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that an entry sets in its block.
PROBES = 4


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path (with its first slash) of a URL; both empty for null
    and for text without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _block(entry: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(blocks))


def _mask(entry: Column) -> Column:
    """The bits of an entry within its block."""
    mask, draw = F.lit(0).cast("long"), F.xxhash64(F.lit("bits"), entry)
    for i in range(PROBES):
        place = F.shiftrightunsigned(draw, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               blocks: int = 1 << 16) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are
    replaced.

    ``rules`` has ``host``, ``path`` (with its first slash) and ``verdict``. A rule fits its
    host and all subdomains where the URL's path starts with the rule's. The longest fitting
    rule wins, of equally long ones that with the longer host; among rules with the same host and
    path, the first verdict by name. Without one,
    ``rule`` is null and the verdict is ``default``. The filter takes at most ``blocks`` rows of
    16 bytes, so it can be sent to every executor however long the list is; a longer list only
    lets more false positives through to the exact join.
    """
    host, path = url_parts(F.col(url))
    pages = pages.drop("host", "path", "rule", "verdict").select(
        "*", host.alias("host"), path.alias("path"))
    rules = rules.select(F.lower("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         "verdict").dropna() \
        .groupBy("rule_host", "rule_path").agg(F.min("verdict").alias("rule_verdict"))
    listed = rules.withColumn("rule", F.concat("rule_host", "rule_path"))
    bloom = listed.groupBy(_block(F.col("rule"), blocks).alias("block")) \
        .agg(F.bit_or(_mask(F.col("rule"))).alias("word"))

    # Each address once: its host and parent domains, with each listed length of path.
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("rule_path"))).alias("lengths"))
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    entries = pages.select("host", "path").where("host <> ''").distinct() \
        .withColumn("lengths", lengths.scalar()) \
        .withColumn("start", F.explode(F.transform(
            F.filter("lengths", lambda n: n <= F.length("path")),
            lambda n: F.substring("path", F.lit(1), n)))) \
        .select("host", "path", "start", F.explode(parents).alias("parent")) \
        .withColumn("entry", F.concat("parent", "start"))
    hit = (_block(F.col("entry"), blocks) == F.col("block")) & (
        _mask(F.col("entry")).bitwiseAND(F.col("word")) == _mask(F.col("entry")))
    possible = entries.join(F.broadcast(bloom), hit, "left_semi")
    fitting = possible.join(listed, (F.col("parent") == F.col("rule_host"))
                            & (F.col("start") == F.col("rule_path")))
    longest = fitting.groupBy("host", "path").agg(F.max_by(
        F.struct("rule", "rule_verdict"), F.struct(F.length("rule"), F.length("parent"))).alias("best")) \
        .select("host", "path", "best.rule", F.col("best.rule_verdict").alias("verdict"))
    return pages.join(longest, ["host", "path"], "left").select(
        *pages.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
