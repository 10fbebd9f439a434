"""The corpus jobs over a tables folder: one ``(spark, tables_dir)`` function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (exact_duplicates, fill_in_middle, grading, language_id, merkle, mixing,
                        near_duplicates, pieces, secrets, source_divergence, token_counts,
                        url_rules)
from quarry.sources.tables import read_table_files

#: Words in a shingle and differing bits of a near duplicate.
SHINGLE_WORDS, NEAR_BITS = 4, 4
PIECE_MODEL = "piece_bpe_32k.model"
#: Tokens that a training sequence holds.
SEQUENCE = 512

#: Rules for addresses: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Weights of the corpus tree: curated sources before the bulk crawl, English first in both.
MIX_WEIGHTS = {("crawl",): 1.0, ("curated",): 3.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}
CRAWL = "src0"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_files(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(docs: DataFrame, share: float | None, epochs: int) -> DataFrame:
    """``docs`` mixed by domain (the bulk crawl or curated sources), language and source. Without a
    ``share``, curated documents are used whole and the crawl up to its weight beside them."""
    domain = F.when(F.col("source") == CRAWL, "crawl").otherwise("curated")
    return mixing.mix(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")},
                      MIX_WEIGHTS, share=share, epochs=epochs)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents for a mix as large as the corpus, with parts repeated up to twice."""
    return mix_sources(_documents(spark, tables_dir), share=1.0, epochs=2) \
        .select("doc_id", "lang", "source", "epoch", mixing.word_count("text").alias("words"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, those in encoded layers too."""
    return secrets.secret_report(_documents(spark, tables_dir))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version edited at its end."""
    return merkle.compare_with_edits(_documents(spark, tables_dir))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, tables_dir), SHINGLE_WORDS,
                                                 NEAR_BITS)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as tokens, and whether decoding gives its text again."""
    model = tokenizer_file(PIECE_MODEL)
    back = pieces.decode("pieces", model) == F.coalesce("text", F.lit(""))
    return pieces.encode(_documents(spark, tables_dir).select("doc_id", "text"), model) \
        .select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                back.alias("round_trip"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """The tokens of each document: doc_id, their number, and their ids."""
    return pieces.encode(docs.select("doc_id", "text"), tokenizer_file(PIECE_MODEL)) \
        .select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and how much of it fits in a training sequence."""
    return token_counts.count_tokens(_documents(spark, tables_dir),
                                     tokenizer_file("byte_bpe_50k.json"), SEQUENCE)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the rules allow or block the address of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table_files(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).drop("url")


def rating_grades(labels: DataFrame) -> DataFrame:
    """Grades of rated documents: 0 poor, 1 well written but toxic, 2 fit for training."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1) \
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grade(docs: DataFrame, tables_dir: str) -> Column:
    """Expected grade of each document of ``docs`` and chance of the best one."""
    labels = read_table_files(docs.sparkSession, tables_dir, "labels")
    return grading.grade("text", grading.train(docs, rating_grades(labels), levels=3))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is kept for training."""
    docs = _documents(spark, tables_dir)
    return docs.select("doc_id", document_grade(docs, tables_dir).alias("graded")).select(
        "doc_id", F.col("graded.expected").alias("expected_grade"),
        F.col("graded.tail").alias("fit_chance"), (F.col("graded.tail") >= 0.5).alias("kept"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact duplicates of each document, and whether it is the one that stays."""
    return exact_duplicates.exact_duplicate_groups(_documents(spark, tables_dir))


def middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is written for fill-in-the-middle training, and that it can be restored."""
    written = fill_in_middle.fill_in_middle(_documents(spark, tables_dir))
    return written.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one off."""
    return source_divergence.divergence(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the
    others, on which the accuracy can be measured."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang", (F.pmod(
        F.crc32(name.cast("binary")), F.lit(4)) == 2).alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_id.predicted("text", model).alias("guess")) \
        .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")
