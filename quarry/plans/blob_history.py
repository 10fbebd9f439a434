"""Versions of every blob over time, folded from the daily listings.

A version is a longest series of successive runs that list a blob with the same etag. It is valid
from its first run until the next run after its last one, so the versions valid on a day are what
that day's run listed.

The stored history grows by the runs that it lacks. Only the versions that the latest run still
listed can change then, so a call reads and writes these and the new listings, and leaves older
versions where they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from quarry.plans.inventory import BLOB_KEY
from quarry.sources import increments

#: What a version keeps of its last run.
LISTED = ["content_length", "creation_time", "last_modified"]
VERSION_COLUMNS = [*BLOB_KEY, "valid_from", "valid_to", "etag", *LISTED]
#: Stored parts of a history that are read together before it is written anew as one.
MOST_PARTS = 60


def _days(runs: DataFrame, column: str) -> list[dt.date]:
    """The different days in a column, in order: one value per run, whatever a run lists."""
    return sorted(row[0] for row in runs.select(column).distinct().collect())


def _listed(inventory: DataFrame) -> DataFrame:
    """Each blob of each run once, as the start of a version of its own."""
    state = F.max(F.struct("etag", *LISTED)).alias("state")
    return inventory.groupBy(*BLOB_KEY, F.col("inventory_date").alias("run")).agg(state) \
        .select(*BLOB_KEY, "run", F.col("run").alias("start"), "state")


def _folded(rows: DataFrame, days: list[dt.date]) -> DataFrame:
    """Versions from rows of blob, ``run``, ``start`` and ``state``; ``days`` are all runs from the
    first one in ``rows`` on."""
    steps = rows.sparkSession.createDataFrame(
        [(day, place, after) for place, (day, after) in enumerate(
            zip(days, [*days[1:], None], strict=False))], "run date, place int, next_run date")
    in_order = Window.partitionBy(*BLOB_KEY).orderBy("place")
    goes_on = (F.lag("place").over(in_order) == F.col("place") - 1) \
        & F.lag("state.etag").over(in_order).eqNullSafe(F.col("state.etag"))
    # One row per run, so it is broadcast: a join by day would send a whole listing to one task.
    return rows.join(F.broadcast(steps), "run") \
        .withColumn("new", F.when(goes_on, 0).otherwise(1)) \
        .withColumn("version", F.sum("new").over(in_order)) \
        .groupBy(*BLOB_KEY, "version").agg(
            F.min("start").alias("valid_from"),
            F.max(F.struct("place", "next_run", "state")).alias("last")) \
        .select(*BLOB_KEY, "valid_from", F.col("last.next_run").alias("valid_to"), "last.state.*") \
        .select(*VERSION_COLUMNS)


def version_history(inventory: DataFrame) -> DataFrame:
    """One row per version of a blob over all runs of a listing; ``valid_to`` is null for the
    versions that the latest run lists. Copies within a run count once."""
    return _folded(_listed(inventory), _days(inventory, "inventory_date"))


def _stored(inventory: DataFrame, history_dir: str) -> DataFrame:
    """Rows of the stored history: its versions and, with ``is_run``, one row per run in it."""
    spark = inventory.sparkSession
    days = {name: StructField(name, DateType()) for name in ("valid_from", "valid_to")}
    schema = StructType([days.get(name) or inventory.schema[name] for name in VERSION_COLUMNS]) \
        .add("is_run", "boolean")
    parts = increments.completed(spark, history_dir)
    if not parts:
        return spark.createDataFrame([], schema)
    # Versions that had not ended are in every part, and those of the last one are up to date.
    read = spark.read.schema(schema).parquet
    newest = read(parts[-1])
    older = [read(*parts[:-1]).where("valid_to is not null")] if parts[1:] else []
    return newest.unionByName(older[0]) if older else newest


def read_history(inventory: DataFrame, history_dir: str) -> DataFrame:
    """The stored history of the blobs of ``inventory``; empty if nothing is stored yet."""
    return _stored(inventory, history_dir).where("not is_run").drop("is_run")


def state_on(history: DataFrame, day: dt.date | Column) -> DataFrame:
    """The versions valid on a day: what its run listed, or the last run before it."""
    day = F.lit(day)
    return history.where((F.col("valid_from") <= day)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def add_runs(inventory: DataFrame, history_dir: str) -> list[dt.date]:
    """Add the runs of ``inventory`` that the stored history lacks, and return them.

    Runs may arrive in any order. One that is older than the newest stored run changes versions
    that had ended, so the history is written anew; of the runs around it, only what the history
    keeps is known, which is the size and times of each version's last run.
    """
    spark = inventory.sparkSession
    stored = _stored(inventory, history_dir)
    known = _days(stored.where("is_run"), "valid_from")
    new = [day for day in _days(inventory, "inventory_date") if day not in set(known)]
    if not new:
        return []
    days = sorted({*known, *new})
    # Versions that ended before the first new run stay. Others go on from the run before it.
    before = max((day for day in known if day < new[0]), default=None)
    affected = [day for day in known if before is None or day >= before]
    versions = stored.where("not is_run")
    ended = versions.where(F.col("valid_to") <= new[0])
    open_runs = F.filter(F.array(*map(F.lit, affected)).cast("array<date>"), lambda day: (
        day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
    going_on = versions.where(F.col("valid_to").isNull() | (F.col("valid_to") > new[0])) \
        .select("*", F.explode(open_runs).alias("run")) \
        .select(*BLOB_KEY, "run", F.when(F.col("run") == F.lit(before), F.col("valid_from"))
                .otherwise(F.col("run")).alias("start"), F.struct("etag", *LISTED).alias("state"))
    listed = _listed(inventory.where(F.col("inventory_date").isin(new)))
    folded = _folded(going_on.unionByName(listed), [d for d in days if before is None or d >= before])
    late = bool(known) and new[0] < known[-1]
    full = late or not known or len(increments.completed(spark, history_dir)) >= MOST_PARTS
    runs = spark.createDataFrame([(day, day) for day in (days if full else new)],
                                 "valid_from date, valid_to date").withColumn("is_run", F.lit(True))
    rows = folded.unionByName(ended.drop("is_run")) if full else folded
    increments.add(rows.withColumn("is_run", F.lit(False))
                   .unionByName(runs, allowMissingColumns=True), history_dir, full)
    return new


# Reference SQL (DuckDB dialect).

VERSION_HISTORY_SQL = """
WITH runs AS (SELECT d, row_number() OVER (ORDER BY d) AS place, lead(d) OVER (ORDER BY d) AS after
              FROM (SELECT DISTINCT inventory_date AS d FROM blob_inventory)),
listed AS (SELECT DISTINCT account_name, container_name, blob_name, inventory_date, etag,
                  content_length, creation_time, last_modified FROM blob_inventory),
series AS (SELECT *, place - row_number() OVER (
             PARTITION BY account_name, container_name, blob_name, etag ORDER BY place) AS run_group
           FROM listed JOIN runs ON inventory_date = d)
SELECT account_name, container_name, blob_name, min(d) AS valid_from,
       arg_max(coalesce(after, DATE '9999-12-31'), place) AS valid_to, etag,
       arg_max(content_length, place) AS content_length,
       arg_max(creation_time, place) AS creation_time,
       arg_max(last_modified, place) AS last_modified
FROM series GROUP BY account_name, container_name, blob_name, etag, run_group"""
VERSION_HISTORY_SQL = f"""
SELECT * REPLACE (nullif(valid_to, DATE '9999-12-31') AS valid_to) FROM ({VERSION_HISTORY_SQL})"""
