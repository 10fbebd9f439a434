"""Listing the files under a folder or container as a table.

The listing is a distributed read of file metadata (the ``binaryFile`` source without its
``content`` column, so no file body is read). Like every Spark file source it leaves out
empty files and names starting with '_' or '.' (markers such as ``_SUCCESS``, temporary
folders), so it lists data files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, uri: str, glob: str | None = None) -> DataFrame:
    """``path, length, modification_time`` of every data file under ``uri``, recursively."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(uri).select("path", "length",
                                   F.col("modificationTime").alias("modification_time"))
