"""Exact duplicates: rows whose texts are the same but for the case of A to Z.

A text can be copied into a large share of all rows, so copies are combined in three steps:
within each task, then among the groups that share a digest and a salt, then across the salts.
Every step groups on the digest and the whole text, so texts that only share a digest are never
merged. No step brings the copies themselves together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalised(text: str | Column) -> Column:
    """The text with A-Z in lower case; null as an empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def copy_winners(docs: DataFrame, text: str = "text", key: str = "doc_id",
                 salts: int = 16) -> DataFrame:
    """One row per different text: ``text_sha256``, ``keep_id`` (largest key; null if no copy
    has one) and ``group_size`` (rows with this text)."""
    rows = docs.select(F.col(key).alias("id"), normalised(F.col(text)).alias("content"))
    salted = rows.groupBy(F.sha2("content", 256).alias("text_sha256"),
                          F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"), "content") \
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return salted.groupBy("text_sha256", "content") \
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")) \
        .drop("content")


def exact_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``, dropped ones too: its key, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the text in lower-case A-Z, as UTF-8).

    Of equal texts the row with the largest key stays. Null texts count as empty. Rows that
    repeat the largest key are all marked as kept; ``drop_exact_duplicates`` leaves one.
    """
    rows = docs.select(F.col(key), F.sha2(normalised(F.col(text)), 256).alias("text_sha256"))
    return rows.join(copy_winners(docs, text, key), "text_sha256").select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, one per different text, with all their columns.

    Rows that share both text and key are ordered by a hash of the whole row, and the first
    one stays.
    """
    marked = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("id"),
                         F.sha2(normalised(F.col(text)), 256).alias("digest"))
    winners = copy_winners(docs, text, key).select("keep_id", "text_sha256")
    same = (F.col("digest") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("keep_id"))
    first = Window.partitionBy("digest", "id").orderBy(F.xxhash64("row"))
    return marked.join(winners, same, "left_semi") \
        .withColumn("place", F.row_number().over(first)).where("place = 1").select("row.*")
