"""Blob-inventory reports: the latest listing, usage, changes between runs, cold data.

An inventory run lists every live blob once per day; a rerun can list a blob twice (exact
copies), so each report counts a blob (account, container, name) once per run. Names
compare as exact text.

The latest run is found with a scalar subquery (``max(inventory_date)``), which Spark
evaluates first and then applies as a plain filter, so on a date-partitioned inventory
only the latest partition is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.time_window import trailing_window

BLOB_KEY = ["account_name", "container_name", "blob_name"]
SNAPSHOT_COLUMNS = ["content_length", "creation_time", "last_modified", "etag", "access_tier",
                    "content_type"]


def latest_run_date(inventory: DataFrame) -> Column:
    """The greatest inventory_date, as a scalar subquery."""
    return inventory.select(F.max("inventory_date")).scalar()


def latest_run(inventory: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Blobs of the latest run with ``columns`` (all listed properties by default), each once.

    A rerun's rows are exact copies, so a hash ``distinct`` over the key and the wanted
    columns collapses them; only those columns are shuffled.
    """
    latest = inventory.where(F.col("inventory_date") == latest_run_date(inventory))
    return latest.select(*BLOB_KEY, *(SNAPSHOT_COLUMNS if columns is None else columns)) \
        .distinct()


def runs_by_blob(inventory: DataFrame, columns: list[str]) -> DataFrame:
    """Every run's blobs with ``columns``, each blob once per run."""
    return inventory.select("inventory_date", *BLOB_KEY, *columns).distinct()


def latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Every live blob of the latest run with its listed properties."""
    return latest_run(inventory)


def is_hidden_path(name: str | Column) -> Column:
    """True when some '/'-separated part of the name starts with '_' or '.'."""
    c = F.col(name) if isinstance(name, str) else name
    return c.rlike(r"(^|/)[_.]")


def data_files(inventory: DataFrame) -> DataFrame:
    """Data files of the latest run: non-empty, and no hidden part ('_SUCCESS', '_temporary/')."""
    latest = latest_run(inventory, ["content_length", "last_modified"])
    return latest.where((F.col("content_length") > 0) & ~is_hidden_path("blob_name"))


def container_usage(inventory: DataFrame) -> DataFrame:
    """Blobs and bytes per container and access tier in the latest run (null tier kept)."""
    return (latest_run(inventory, ["access_tier", "content_length"])
            .groupBy("account_name", "container_name", "access_tier")
            .agg(F.count(F.lit(1)).alias("blobs"),
                 F.sum("content_length").cast("bigint").alias("total_bytes")))


def growth_daily(inventory: DataFrame) -> DataFrame:
    """Blobs, bytes and empty blobs per account for every run."""
    return (runs_by_blob(inventory, ["content_length"])
            .groupBy("inventory_date", "account_name")
            .agg(F.count(F.lit(1)).alias("blobs"),
                 F.sum("content_length").cast("bigint").alias("total_bytes"),
                 F.count_if(F.col("content_length") == 0).alias("empty_blobs")))


def changes_between_runs(inventory: DataFrame) -> DataFrame:
    """Blobs added, deleted or modified (new etag) between each run and the run before it.

    Runs are compared with the latest earlier run present, so a missing day is skipped.
    Rerun copies are collapsed first by a hash aggregate that combines map-side (so even a
    blob listed many times costs one row per task), then each blob's short history is
    ordered by a window over the blob key. The run in which a blob is seen before and after
    is compared with the previous and next run overall, from the small table of run dates.
    No full outer join of whole listings is needed.
    """
    runs = inventory.select("inventory_date").distinct()
    in_order = Window.orderBy("inventory_date")
    # One row per run date: bounded by the days covered, not by the data, so it is broadcast
    # (a join on the date would send a whole run's rows to one task).
    run_steps = F.broadcast(runs.select(
        "inventory_date", F.lag("inventory_date").over(in_order).alias("_prev_run"),
        F.lead("inventory_date").over(in_order).alias("_next_run")))
    blobs = runs_by_blob(inventory, ["etag"])
    history = Window.partitionBy(*BLOB_KEY).orderBy("inventory_date")
    listed = (blobs.select("inventory_date", *BLOB_KEY, "etag",
                           F.lag("inventory_date").over(history).alias("_seen_before"),
                           F.lag("etag").over(history).alias("_etag_before"),
                           F.lead("inventory_date").over(history).alias("_seen_after"))
              .join(run_steps, "inventory_date"))
    had_before = F.col("_seen_before") == F.col("_prev_run")
    added = F.col("_prev_run").isNotNull() & (F.col("_seen_before").isNull() | ~had_before)
    modified = had_before & (F.col("etag") != F.col("_etag_before"))
    deleted = F.col("_next_run").isNotNull() & (
        F.col("_seen_after").isNull() | (F.col("_seen_after") != F.col("_next_run")))

    def change(cond, day: str, kind: str):
        return F.when(cond, F.struct(F.col(day).alias("day"), F.lit(kind).alias("kind")))

    # A listed blob can be added (or modified) in its run and deleted in the next one:
    # every change of a row is emitted from one pass over the history.
    changes = F.filter(F.array(change(added, "inventory_date", "added"),
                               change(modified, "inventory_date", "modified"),
                               change(deleted, "_next_run", "deleted")),
                       lambda c: c.isNotNull())
    return (listed.select(*BLOB_KEY, F.explode(changes).alias("_c"))
            .select(F.col("_c.day").alias("inventory_date"), *BLOB_KEY,
                    F.col("_c.kind").alias("change")))


def tier_changes(inventory: DataFrame) -> DataFrame:
    """Blobs whose access tier differs from the one listed in the run before (null counts as
    a tier of its own), with the old and new tier.

    Only blobs listed in both runs compare; the previous run is the latest earlier run
    present. Same plan as ``changes_between_runs``: copies collapsed map-side, then one
    window over each blob's short history.
    """
    runs = inventory.select("inventory_date").distinct()
    # One row per run date (bounded by the days covered): broadcast, as in changes_between_runs.
    run_steps = F.broadcast(runs.select("inventory_date", F.lag("inventory_date").over(
        Window.orderBy("inventory_date")).alias("_prev_run")))
    history = Window.partitionBy(*BLOB_KEY).orderBy("inventory_date")
    listed = (runs_by_blob(inventory, ["access_tier"])
              .select("inventory_date", *BLOB_KEY, "access_tier",
                      F.lag("inventory_date").over(history).alias("_seen_before"),
                      F.lag("access_tier").over(history).alias("old_tier"))
              .join(run_steps, "inventory_date"))
    changed = ((F.col("_seen_before") == F.col("_prev_run"))
               & ~F.col("old_tier").eqNullSafe(F.col("access_tier")))
    return listed.where(changed).select("inventory_date", *BLOB_KEY, "old_tier",
                                        F.col("access_tier").alias("new_tier"))


SUCCESSFUL_READ_STATUSES = ["200", "206", "304"]


def _reads_before_latest_run(inventory: DataFrame, logs: DataFrame, days: int) -> DataFrame:
    """Successful reads of the ``days`` before the latest run (its day's midnight, UTC).

    The run date is fetched first, a single value, so that the time range reaches the log scan.
    """
    run_day = inventory.agg(F.max("inventory_date")).first()[0]
    if run_day is None:
        return logs.limit(0)
    return trailing_window(logs, "time_generated", dt.timedelta(days=days), run_day.isoformat(),
                           day_partition="event_day") \
        .where((F.col("operation_name") == "GetBlob")
               & F.col("status_code").isin(*SUCCESSFUL_READ_STATUSES))


def cold_blobs(inventory: DataFrame, logs: DataFrame, days: int = 14) -> DataFrame:
    """Non-empty blobs of the latest run that no successful GetBlob read in the prior days.

    The window is [R - days, R) with R the latest run date at midnight UTC. Read keys are
    made distinct before the anti join, so a hot object (a tenth of all requests) becomes
    one row per task before the shuffle instead of a skewed join key.
    """
    latest = latest_run(inventory, ["content_length", "access_tier", "last_modified"]) \
        .where(F.col("content_length") > 0)
    reads = (_reads_before_latest_run(inventory, logs, days)
             .select("object_key").distinct())
    keyed = latest.withColumn("object_key", F.concat(F.lit("/"), "account_name", F.lit("/"),
                                                     "container_name", F.lit("/"), "blob_name"))
    return (keyed.join(reads, "object_key", "left_anti")
            .select(*BLOB_KEY, "content_length", "access_tier", "last_modified"))


def rarely_read_hot_blobs(inventory: DataFrame, logs: DataFrame, days: int = 30,
                          max_reads: int = 1) -> DataFrame:
    """Non-empty Hot-tier blobs of the latest run read successfully at most ``max_reads``
    times in the ``days`` before the run: candidates for a cooler tier.

    Reads are counted per object key first (map-side combined, so the hottest object is one
    row per task), then joined to the latest listing.
    """
    latest = (latest_run(inventory, ["content_length", "access_tier", "last_modified"])
              .where((F.col("content_length") > 0) & (F.col("access_tier") == "Hot")))
    reads = (_reads_before_latest_run(inventory, logs, days)
             .groupBy("object_key").agg(F.count(F.lit(1)).alias("reads")))
    keyed = latest.withColumn("object_key", F.concat(F.lit("/"), "account_name", F.lit("/"),
                                                     "container_name", F.lit("/"), "blob_name"))
    return (keyed.join(reads, "object_key", "left")
            .select(*BLOB_KEY, "content_length", "last_modified",
                    F.coalesce("reads", F.lit(0)).cast("bigint").alias("reads"))
            .where(F.col("reads") <= max_reads))


def owner_usage(containers: DataFrame, inventory: DataFrame) -> DataFrame:
    """Containers, blobs and bytes per owner from container metadata (latest run).

    Blobs are first totalled per container, so the join sees one row per container.
    """
    per_container = (latest_run(inventory, ["content_length"])
                     .groupBy("account_name", "container_name")
                     .agg(F.count(F.lit(1)).alias("_blobs"),
                          F.sum("content_length").alias("_bytes")))
    owned = containers.select("account_name", "container_name",
                              F.col("metadata.owner").alias("owner"))
    return (owned.join(per_container, ["account_name", "container_name"], "left")
            .groupBy("owner")
            .agg(F.count(F.lit(1)).alias("containers"),
                 F.coalesce(F.sum("_blobs"), F.lit(0)).cast("bigint").alias("blobs"),
                 F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("total_bytes")))


# Reference SQL (DuckDB dialect) stating the same results over the raw tables
# ``blob_inventory``, ``blob_containers`` and ``storage_blob_logs``.

_LATEST = """
WITH latest AS (
  SELECT DISTINCT ON (account_name, container_name, blob_name) *
  FROM blob_inventory WHERE inventory_date = (SELECT max(inventory_date) FROM blob_inventory))
"""

LATEST_SNAPSHOT_SQL = _LATEST + """
SELECT account_name, container_name, blob_name, content_length, creation_time, last_modified,
       etag, access_tier, content_type FROM latest"""

DATA_FILES_SQL = _LATEST + """
SELECT account_name, container_name, blob_name, content_length, last_modified FROM latest
WHERE content_length > 0 AND NOT regexp_matches(blob_name, '(^|/)[_.]')"""

CONTAINER_USAGE_SQL = _LATEST + """
SELECT account_name, container_name, access_tier, count(*) AS blobs,
       sum(content_length)::BIGINT AS total_bytes
FROM latest GROUP BY 1, 2, 3"""

GROWTH_DAILY_SQL = """
WITH runs AS (SELECT DISTINCT ON (inventory_date, account_name, container_name, blob_name) *
              FROM blob_inventory)
SELECT inventory_date, account_name, count(*) AS blobs,
       sum(content_length)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE content_length = 0) AS empty_blobs
FROM runs GROUP BY 1, 2"""

CHANGES_SQL = """
WITH runs AS (SELECT DISTINCT ON (inventory_date, account_name, container_name, blob_name)
                     inventory_date, account_name, container_name, blob_name, etag
              FROM blob_inventory),
dates AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev
          FROM (SELECT DISTINCT inventory_date AS d FROM runs)),
cur AS (SELECT r.* FROM runs r JOIN dates ON r.inventory_date = dates.d
        WHERE dates.prev IS NOT NULL),
earlier AS (SELECT dates.d AS inventory_date, r.account_name, r.container_name, r.blob_name,
                   r.etag
            FROM runs r JOIN dates ON r.inventory_date = dates.prev),
paired AS (
  SELECT coalesce(c.inventory_date, e.inventory_date) AS inventory_date,
         coalesce(c.account_name, e.account_name) AS account_name,
         coalesce(c.container_name, e.container_name) AS container_name,
         coalesce(c.blob_name, e.blob_name) AS blob_name,
         CASE WHEN e.blob_name IS NULL THEN 'added' WHEN c.blob_name IS NULL THEN 'deleted'
              WHEN c.etag <> e.etag THEN 'modified' END AS change
  FROM cur c FULL OUTER JOIN earlier e
    ON c.inventory_date = e.inventory_date AND c.account_name = e.account_name
   AND c.container_name = e.container_name AND c.blob_name = e.blob_name)
SELECT * FROM paired WHERE change IS NOT NULL"""

TIER_CHANGES_SQL = """
WITH runs AS (SELECT DISTINCT inventory_date, account_name, container_name, blob_name,
                     access_tier FROM blob_inventory),
dates AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev
          FROM (SELECT DISTINCT inventory_date AS d FROM runs))
SELECT c.inventory_date, c.account_name, c.container_name, c.blob_name,
       p.access_tier AS old_tier, c.access_tier AS new_tier
FROM runs c JOIN dates ON c.inventory_date = dates.d
JOIN runs p ON p.inventory_date = dates.prev AND p.account_name = c.account_name
 AND p.container_name = c.container_name AND p.blob_name = c.blob_name
WHERE p.access_tier IS DISTINCT FROM c.access_tier"""

COLD_BLOBS_SQL = _LATEST + """,
r AS (SELECT timezone('UTC', max(inventory_date)::TIMESTAMP) AS run_start FROM blob_inventory),
reads AS (SELECT DISTINCT object_key FROM storage_blob_logs, r
          WHERE operation_name = 'GetBlob' AND status_code IN ('200', '206', '304')
            AND time_generated >= run_start - INTERVAL 14 DAY AND time_generated < run_start)
SELECT account_name, container_name, blob_name, content_length, access_tier, last_modified
FROM latest
WHERE content_length > 0
  AND '/' || account_name || '/' || container_name || '/' || blob_name
      NOT IN (SELECT object_key FROM reads)"""

RARELY_READ_HOT_BLOBS_SQL = _LATEST + """,
r AS (SELECT timezone('UTC', max(inventory_date)::TIMESTAMP) AS run_start FROM blob_inventory),
reads AS (SELECT object_key, count(*) AS reads FROM storage_blob_logs, r
          WHERE operation_name = 'GetBlob' AND status_code IN ('200', '206', '304')
            AND time_generated >= run_start - INTERVAL 30 DAY AND time_generated < run_start
          GROUP BY object_key)
SELECT account_name, container_name, blob_name, content_length, last_modified,
       coalesce(reads, 0) AS reads
FROM latest LEFT JOIN reads
  ON '/' || account_name || '/' || container_name || '/' || blob_name = reads.object_key
WHERE content_length > 0 AND access_tier = 'Hot' AND coalesce(reads, 0) <= 1"""

OWNER_USAGE_SQL = _LATEST + """,
per_container AS (SELECT account_name, container_name, count(*) AS blobs,
                         sum(content_length) AS bytes FROM latest GROUP BY 1, 2)
SELECT c.metadata.owner AS owner, count(*) AS containers,
       coalesce(sum(p.blobs), 0)::BIGINT AS blobs, coalesce(sum(p.bytes), 0)::BIGINT AS total_bytes
FROM blob_containers c LEFT JOIN per_container p
  ON c.account_name = p.account_name AND c.container_name = p.container_name
GROUP BY 1"""
