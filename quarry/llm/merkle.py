"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A section ends at a blank line, a paragraph at a line end. Paragraphs are cut into leaves after
sentences and after words with certain last letters, so an edit moves no cut elsewhere. Every node's
digest is made from its children's, and the root also from the text's own SHA-256: equal roots mean
equal texts, and two versions of a text differ only along the branches that lead to an edit. All of
it is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECTION_END = r"(?<=\n\n)"
PARAGRAPH_END = r"(?<=\n)"
#: Last letters of the words that end a leaf, about one word in eight.
LAST_LETTERS = "ghlmxйхмьνنمه"
#: Characters that end a leaf in scripts that put no spaces between words: one in sixteen.
LAST_SIGNS = "".join(f"\\u{first:04x}-\\u{first + 15:04x}" for first in range(0x3000, 0xD800, 0x100))
LEAF_END = (rf"(?<=[.!?{LAST_LETTERS}][ ,.;:!?])"
            rf"|(?<=[\u0e40-\uffff&&[\u0e40-\u0e44{LAST_SIGNS}]])")
#: Bytes of text in a range of keys, which one task sorts.
RANGE_BYTES = 16 << 20


def text_tree(text: str | Column) -> Column:
    """Digests of a text's leaves, by section and paragraph; null counts as empty.

    The pieces keep their separators, so together they are the whole text.
    """
    def pieces(value: Column, end: str) -> Column:
        return F.split(value, end, -1)

    return F.transform(
        pieces(F.coalesce(text, F.lit("")), SECTION_END), lambda section: F.transform(
            pieces(section, PARAGRAPH_END), lambda paragraph: F.transform(
                pieces(paragraph, LEAF_END), lambda leaf: F.xxhash64(leaf))))


def section_digests(tree: str | Column) -> Column:
    """One digest per section, made from the digests of its paragraphs."""
    return F.transform(tree, lambda section: F.xxhash64(
        F.transform(section, lambda paragraph: F.xxhash64(paragraph))))


def root_digest(tree: str | Column, text: str | Column) -> Column:
    """The root's SHA-256, in hex, equal only for equal texts: of the digests of the sections and
    the text's own."""
    return F.sha2(F.concat_ws(",", section_digests(tree).cast("array<string>"),
                              F.sha2(F.coalesce(text, F.lit("")), 256)), 256)


def leaves(tree: str | Column) -> Column:
    """The different leaves of a tree."""
    return F.array_distinct(F.flatten(F.flatten(tree)))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of ``leaves`` that two trees have in common: 1 for equal texts, 0 without a common
    leaf (twice the common leaves over the leaves of both)."""
    return 2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def first_changed_paragraph(a: str | Column, b: str | Column) -> Column:
    """Number (from 1) of the first paragraph in which two trees differ; null if in none."""
    same = F.zip_with(F.flatten(a), F.flatten(b), lambda x, y: x.eqNullSafe(y))
    place = F.array_position(same, False)
    return F.when(place > 0, place)


def with_next_row(docs: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that has the next smaller ``key``.

    The row with the smallest key gets the columns of the row with the largest. Rows are sorted
    within key ranges, so no task sees the whole table: each range also receives the top rows of
    the range below it. Null keys come last; equal keys follow each other by ``columns``.
    """
    rank = F.coalesce(key, F.lit(-(1 << 63)))
    rows = docs.withColumn("_rank", rank).withColumn("_at", rank.cast("double"))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(rows.approxQuantile("_at", shares, 0.25 / buckets))) if shares else []
    cuts = cuts or [0.0]  # an empty table, or a single range
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_at",
                        outputCol="_range")
    rows = ranges.transform(rows)
    # One row per range: at most ``buckets`` of them, whatever the size of the table.
    found = rows.groupBy("_range").agg(F.max("_rank")).orderBy("_range").collect()
    if not found:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    homes, tops = zip(*found, strict=True)
    also = docs.sparkSession.createDataFrame(
        list(zip(tops, [*homes[1:], homes[0]], strict=True)), "_rank long, _also double")
    copies = F.explode(F.when(F.col("_also").isNull(), F.array(F.struct(
        F.col("_range").alias("home"), F.lit(False).alias("extra")))).otherwise(F.array(
            F.struct(F.col("_range").alias("home"), F.lit(False).alias("extra")),
            F.struct(F.col("_also").alias("home"), F.lit(True).alias("extra")))))
    spread = rows.join(F.broadcast(also), "_rank", "left").select(
        *docs.columns, "_rank", copies.alias("_copy"))
    order = Window.partitionBy("_copy.home").orderBy(
        "_copy.extra", F.desc("_rank"), F.xxhash64(*columns))
    return spread.select(
        *docs.columns, "_copy", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]) \
        .where(~F.col("_copy.extra")).drop("_copy")


def compare_with_edits(docs: DataFrame, text: str = "text", key: str = "doc_id",
                       buckets: int | None = None) -> DataFrame:
    """Fingerprint every text and a version of it that was edited at its end.

    The edit replaces the last third of the text by the start of the next document, in
    descending order of ``key``. Returns ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (roots), ``near_edited`` and ``near_next`` (how
    alike the trees are) and ``changed_paragraph`` (where the edit was found; null if nowhere). Null
    texts count as empty. Null keys come last, and rows with equal keys follow each other in an
    order of their own; a single row is its own next one. An empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("body"))
    if buckets is None:
        size = rows.agg(F.sum(F.octet_length("body").cast("long"))).first()[0] or 0
        buckets = 8 + size // RANGE_BYTES
    chars, replaced = F.length("body"), F.floor(F.length("body") / 3).cast("int")
    edited = F.concat(F.substring("body", F.lit(1), chars - replaced),
                      F.substring("next_body", F.lit(1), replaced))
    trees = with_next_row(rows.withColumn("tree", text_tree("body"))
                          .withColumn("leaves", leaves("tree")), "id", ["body", "leaves"], buckets) \
        .select("id", "body", "tree", "leaves", "next_leaves", chars.cast("long").alias("n_chars"),
                edited.alias("edited")) \
        .withColumn("edited_tree", text_tree("edited"))
    return trees.select(
        F.col("id").alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        root_digest("tree", "body").alias("fingerprint"),
        root_digest("edited_tree", "edited").alias("edited_fingerprint"),
        likeness("leaves", leaves("edited_tree")).alias("near_edited"),
        likeness("leaves", "next_leaves").alias("near_next"),
        first_changed_paragraph("tree", "edited_tree").alias("changed_paragraph"))
