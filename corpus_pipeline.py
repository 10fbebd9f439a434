"""The corpus pipeline: from raw documents to the tokens to train on.

Each stage takes the documents that the one before it kept, written as Parquet in between, so a
failed run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates, jobs, near_duplicates
from quarry.session import work_dir
from quarry.sources.tables import read_table_files


def keep_fit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely than not fit for training; null texts are judged as empty."""
    return docs.where(jobs.document_grade(docs, sf_dir)["tail"] >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, or one
    without only if no other is there. Rows equal in doc_id and text count as one document."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"),
                   F.sha2("text", 256).alias("digest"))
    groups = near_duplicates.near_duplicate_groups(
        docs.select(row.alias("row"), "text"), jobs.SHINGLE_WORDS, jobs.NEAR_BITS, key="row")
    others = groups.where("row <> component_id").select(F.col("row").alias("other"))
    return docs.join(others, row == F.col("other"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that bring domains, languages and sources to their weights, each at most once."""
    return jobs.mix_sources(docs, share=None, epochs=1).drop("epoch")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens."""
    return jobs.encode_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_fit),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs, folder = read_table_files(spark, sf_dir, "documents"), work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
