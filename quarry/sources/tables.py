"""Reading the raw tables.

A tables folder holds one Parquet dataset per table, ``<root>/<name>.parquet`` (a file or a
folder of part files). Parquet keeps the column types, so reads need no inference, and
filters and column selections reach the scan (row-group skipping, column pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the tables folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet output of an earlier step, read with its known schema (no inference); empty
    when the step has written nothing yet (no folder, or a folder without data files)."""
    from quarry.sources.publish import HadoopFileSystem

    if not HadoopFileSystem(spark, path).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> None:
    """Expose the tables of ``root`` to SQL as temporary views under their own names."""
    for name in names or list(schemas.TABLES):
        read_table_files(spark, root, name).createOrReplaceTempView(name)


def read_table(spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a named table (catalog table or view), failing instead of reading part of it.

    Missing or unreadable files raise: the session must not be set to skip them. With
    ``schema``, the table must have those columns with those types, in that order; further
    columns after them (partition columns such as a day) are allowed.
    """
    for key in ("spark.sql.files.ignoreCorruptFiles", "spark.sql.files.ignoreMissingFiles"):
        if spark.conf.get(key, "false").lower() == "true":
            raise RuntimeError(f"{key} is on; a read could silently return part of {name}")
    df = spark.read.table(name)
    if schema is not None:
        got = [(f.name, f.dataType) for f in df.schema.fields][:len(schema.fields)]
        want = [(f.name, f.dataType) for f in schema.fields]
        if got != want:
            raise ValueError(f"table {name} does not have the declared columns: {got} != {want}")
    return df
