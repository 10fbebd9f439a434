"""Sizing the batches in which texts pass through Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Texts in a batch. Spark's default suits rows of a few numbers; that many texts, with what is
#: made of them, would take hundreds of megabytes in each Python worker.
TEXTS = 500


def use_text_batches(spark: SparkSession) -> None:
    """Let the session's Python functions take at most ``TEXTS`` rows at once from here on."""
    if not 0 < int(spark.conf.get(ROWS)) <= TEXTS:
        spark.conf.set(ROWS, str(TEXTS))
