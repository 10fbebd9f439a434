"""Loading landed files into tables with a declared schema, quarantining bad records.

Every load reads with the table's declared schema (never an inferred one) in permissive
mode: a record whose values do not parse keeps its raw text in a corrupt-record column and
is written, with the file it came from, to a quarantine folder instead of the table. CSV
columns are matched by header name, in whatever order a file has them. A file whose header
names other columns fails its batch; nothing of that batch is written.

Two ways to keep loads replay-safe:

* ``load_order_batches``: landed batches are folders ``batch_date=<day>/``; each batch
  overwrites its own partition of the table and of the quarantine, also when it has no rows
  for one of them, so loading a repaired or emptied batch again leaves nothing of the old one.
* ``load_new_files``: a file-stream source with a checkpoint remembers which files were
  loaded; each micro-batch is written as its own ``load_batch=<n>`` partition (replaced if
  the micro-batch is replayed after a failure), so after a restart no file is loaded twice
  and none is skipped.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.functions.columns import utc_date
from quarry.sources.csv import COMMON_OPTIONS
from quarry.sources.publish import HadoopFileSystem
from quarry.sources.tables import read_parquet_or_empty
from quarry.streaming.sources import DEFAULT_MAX_FILES_PER_TRIGGER, file_stream, run_to_end

CORRUPT = "_corrupt_record"
SOURCE_FILE = "source_file"
RAW_RECORD = "raw_record"
LOAD_BATCH = "load_batch"
EVENT_DAY = "event_day"
#: A stream of these lists new files; their content is not read unless it is selected.
FILE_LISTING = T.StructType().add("path", "string").add("modificationTime", "timestamp") \
    .add("length", "long").add("content", "binary")
#: Batches loaded, or file headers read, at the same time.
PARALLEL = 8


def _with_corrupt_column(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def csv_header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file, compressed or not; none if it is empty. Reads
    that line only, without a Spark job."""
    jvm, fs = spark.sparkContext._jvm, HadoopFileSystem(spark, file)
    path = fs.path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark.sparkContext._jsc.hadoopConfiguration()).getCodec(path)
    stream = fs.fs.open(path)
    try:
        content = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(content, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line]), ())) if line else ()


def read_landed_csv(spark: SparkSession, files: Sequence[str], schema: T.StructType,
                    multi_line: bool,
                    headers: Mapping[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The records of landed CSV files, with the corrupt-record column and the source file.

    There is one read per distinct header; ``headers`` has those already read. A file whose header does not name exactly the
    columns of ``schema`` raises; a file without any content has no records.
    """
    by_header: dict[tuple[str, ...], list[str]] = {}
    if headers is None:
        with ThreadPoolExecutor(PARALLEL) as pool:
            headers = dict(zip(files, pool.map(partial(csv_header, spark), files), strict=True))
    for file in files:
        names = headers[file]
        if names and sorted(names) != sorted(schema.names):
            raise ValueError(f"{file} has columns {names}, not {schema.names}")
        if names:
            by_header.setdefault(names, []).append(file)
    options = {**COMMON_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "enforceSchema": "false", "multiLine": str(multi_line).lower()}
    full = _with_corrupt_column(schema)
    records = spark.createDataFrame([], T.StructType([*full, T.StructField(SOURCE_FILE,
                                                                           T.StringType())]))
    for names, same in by_header.items():
        ordered = _with_corrupt_column(T.StructType([schema[n] for n in names]))
        records = records.unionByName(
            spark.read.options(**options).schema(ordered).csv(same)
            .withColumn(SOURCE_FILE, F.col("_metadata.file_path")))
    return records


def _json_options() -> dict[str, str]:
    return {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
            "timestampFormat": COMMON_OPTIONS["timestampFormat"]}


def _is_valid(required: Sequence[str]) -> Column:
    """Whether a record parsed and has all ``required`` columns."""
    ok = F.col(CORRUPT).isNull()
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return ok


def _split_valid(parsed: DataFrame, columns: Sequence[str],
                 required: Sequence[str] = (),
                 keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Valid rows (declared columns) and quarantined rows (file, raw text), both with ``keep``."""
    ok = _is_valid(required)
    raw = F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*[F.col(c) for c in columns])))
    valid = parsed.where(ok).select(*columns, *keep)
    rejected = parsed.where(~ok).select(SOURCE_FILE, raw.alias(RAW_RECORD), *keep)
    return valid, rejected


def _write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _write_split(parsed: DataFrame, columns: Sequence[str], required: Sequence[str],
                 table_dir: str, quarantine_dir: str, partition: str,
                 day_of: Column | None = None) -> tuple[set, set]:
    """Write valid records to the table and rejected ones to the quarantine, by ``partition``, and
    return the partitions filled in either. With ``day_of``, the table is partitioned by that day
    first.

    Writing the table notes the files with rejected records. Only those are parsed again for the
    quarantine, which costs less than keeping every parsed record on disk until then.
    """
    ok, noted = _is_valid(required), Observation()
    valid, _ = _split_valid(parsed.observe(
        noted, F.collect_set(F.when(ok, F.col(partition))).alias("valid"),
        F.collect_set(F.when(~ok, F.struct(SOURCE_FILE, partition))).alias("rejected")),
        columns, required, [partition])
    if day_of is None:
        _write_partitions(valid, table_dir, [partition])
    else:
        _write_partitions(valid.withColumn(EVENT_DAY, day_of), table_dir, [EVENT_DAY, partition])
    HadoopFileSystem(parsed.sparkSession, quarantine_dir).mkdirs(quarantine_dir)
    refused = noted.get["rejected"]
    if refused:
        again = parsed.where(F.col(SOURCE_FILE).isin(sorted({row[SOURCE_FILE] for row in refused})))
        _, rejected = _split_valid(again, columns, required, [partition])
        _write_partitions(rejected, quarantine_dir, [partition])
    return set(noted.get["valid"]), {row[partition] for row in refused}


def _empty_partitions(rows: DataFrame, path: str, days: Sequence[str]) -> None:
    """Leave batches without rows nothing of what an earlier load gave them. A table without any
    partition gets one empty one, so that it can be read."""
    fs = HadoopFileSystem(rows.sparkSession, path)
    there = {p.rsplit("batch_date=", 1)[-1] for p in fs.list(path) if "batch_date=" in p}
    for day in [d for d in days if d in there] or ([] if there else days[:1]):
        rows.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite") \
            .parquet(f"{path}/batch_date={day}")


def load_order_batches(spark: SparkSession, landing_root: str, table_dir: str,
                       quarantine_dir: str, batch_dates: Sequence[str] | None = None) -> DataFrame:
    """Load landed order-line CSV batches into the orders table, partitioned by batch day.

    ``batch_dates`` picks batches (``YYYY-MM-DD``); all landed batches by default. A batch that
    fails keeps its previous partition, does not stop the others, and is named in the error
    raised after them. Returns the orders table.
    """
    root, fs = landing_root.rstrip("/"), HadoopFileSystem(spark, landing_root)
    if batch_dates is None:
        names = [path.rsplit("/", 1)[-1] for path in fs.list(root)]
        batch_dates = [n.partition("=")[2] for n in names if n.startswith("batch_date=")]

    days: dict[str, list[str]] = {}
    errors: dict[str, Exception] = {}
    for day in batch_dates:
        try:
            files = [f for f in fs.list(f"{root}/batch_date={day}")
                     if not f.rsplit("/", 1)[-1].startswith(("_", "."))]
            days[day] = files
        except Exception as error:
            errors[day] = error
    with ThreadPoolExecutor(PARALLEL) as pool:
        headers = dict(zip([f for files in days.values() for f in files], pool.map(
            partial(csv_header, spark), [f for files in days.values() for f in files]), strict=True))
    for day, files in list(days.items()):
        wrong = [f for f in files if headers[f]
                 and sorted(headers[f]) != sorted(schemas.ORDER_LINE_FILE.names)]
        if wrong:
            errors[day] = ValueError(f"{wrong[0]} has columns {headers[wrong[0]]}")
            del days[day]

    # All batches are parsed in one go, by header. Order lines have no text columns, so no record
    # spans lines and files can be split.
    parsed = read_landed_csv(spark, [f for files in days.values() for f in files],
                             schemas.ORDER_LINE_FILE, multi_line=False, headers=headers) \
        .withColumn("batch_date", F.regexp_extract(SOURCE_FILE, r".*/batch_date=([^/]+)/", 1)
                    .cast("date"))
    columns = schemas.ORDER_LINE_FILE.names
    written = _write_split(parsed, columns, [], table_dir, quarantine_dir, "batch_date")
    for rows, folder, filled in zip(_split_valid(parsed, columns), (table_dir, quarantine_dir),
                                    written, strict=True):
        _empty_partitions(rows, folder, sorted(set(days) - {str(day) for day in filled}))
    if errors:
        raise ValueError(f"batches not loaded: {errors}") from next(iter(errors.values()))
    stored = T.StructType([*schemas.ORDER_LINE_FILE, T.StructField("batch_date", T.DateType())])
    return read_parquet_or_empty(spark, table_dir, stored)


def load_new_files(stream: DataFrame, columns: Sequence[str], required: Sequence[str],
                   table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                   day_of: Column | None = None,
                   parse: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Load every file not loaded before from a file stream, then stop.

    ``parse`` turns a micro-batch into records with the declared columns, the corrupt-record
    column and the source file; by default the stream carries those itself. Rows missing a
    ``required`` column are quarantined like unparseable ones. With ``day_of`` (a date
    expression over the row), the table is partitioned by that day first,
    ``<day>/load_batch=<n>``, so readers of a day range prune whole folders; a replayed batch
    still rewrites only its own partitions.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).withColumn(LOAD_BATCH, F.lit(batch_id).cast("bigint"))
        _write_split(parsed, columns, required, table_dir, quarantine_dir, LOAD_BATCH, day_of)

    query = (stream.writeStream.foreachBatch(load_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    run_to_end(query)


def read_loaded(spark: SparkSession, table_dir: str, schema: T.StructType,
                by_day: bool = False) -> DataFrame:
    """The loaded table with its declared columns (the partition columns dropped)."""
    partitions = [T.StructField(EVENT_DAY, T.DateType())] if by_day else []
    stored = T.StructType(schema.fields + partitions
                          + [T.StructField(LOAD_BATCH, T.LongType())])
    return read_parquet_or_empty(spark, table_dir, stored).select(
        *[f.name for f in schema.fields])


def load_rating_files(spark: SparkSession, landing_dir: str, table_dir: str,
                      quarantine_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
                      multi_line: bool = True) -> DataFrame:
    """Append newly landed ratings CSV files to the ratings table; returns the table.

    The stream only lists the new files, at most ``max_files_per_trigger`` at once, so that each
    can be read by its own header. Turn ``multi_line`` off where no site name holds a line
    break: large files are then read by many tasks.
    """
    def parse(batch: DataFrame) -> DataFrame:
        files = [row.path for row in batch.collect()]
        return read_landed_csv(batch.sparkSession, files, schemas.RATINGS, multi_line)

    stream = file_stream(spark, landing_dir, FILE_LISTING, fmt="binaryFile",
                         max_files_per_trigger=max_files_per_trigger).select("path")
    load_new_files(stream, schemas.RATINGS.names, [], table_dir, quarantine_dir, checkpoint_dir,
                   parse=parse)
    return read_loaded(spark, table_dir, schemas.RATINGS)


def ingest_log_files(spark: SparkSession, landing_dir: str, table_dir: str,
                     quarantine_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER
                     ) -> DataFrame:
    """Append newly landed log export files (JSON lines, 52 fields) to the log table,
    partitioned by the UTC day of ``time_generated`` and then by load batch.

    A record without ``time_generated`` cannot be placed in time and is quarantined too.
    """
    stream = (file_stream(spark, landing_dir, _with_corrupt_column(schemas.BLOB_LOGS),
                          fmt="json", max_files_per_trigger=max_files_per_trigger,
                          options=_json_options())
              .withColumn(SOURCE_FILE, F.col("_metadata.file_path")))
    load_new_files(stream, schemas.BLOB_LOG_COLUMNS, ["time_generated"], table_dir,
                   quarantine_dir, checkpoint_dir, day_of=utc_date("time_generated"))
    return read_loaded(spark, table_dir, schemas.BLOB_LOGS, by_day=True)
