"""Who reached which blobs: anonymous use of containers, and readers of each version of a file.

Repeated log records count once. Both reports filter the log before they compare records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import caller_address
from quarry.operators.dedup import distinct_records
from quarry.operators.joins import as_of_join

CONTAINER = ["account_name", "container_name"]


def container_exposure(containers: DataFrame, logs: DataFrame) -> DataFrame:
    """Each container's public access setting beside what anonymous callers did there.

    Containers that only the log names are not ``listed``. Successful and redirected requests count.
    """
    anonymous = logs.where((F.col("authentication_type") == "Anonymous")
                           & F.substring("status_code", 1, 1).isin("2", "3"))
    path = F.split("object_key", "/", 4)
    is_read = F.col("category").eqNullSafe("StorageRead")
    use = distinct_records(anonymous, ["object_key", "category", "response_body_size",
                                       "time_generated"]) \
        .select("*", F.get(path, 1).alias("account_name"), F.get(path, 2).alias("container_name")) \
        .where("container_name != ''") \
        .groupBy(*CONTAINER).agg(
            F.count_if(is_read).alias("anonymous_reads"),
            F.count_if(~is_read).alias("anonymous_changes"),
            F.count_distinct("object_key").alias("objects"),
            F.sum("response_body_size").alias("bytes_sent"),
            F.max("time_generated").alias("last_seen"))
    listed = containers.select(*CONTAINER, "public_access", F.lit(True).alias("listed"))
    return listed.join(use, CONTAINER, "full").select(
        *CONTAINER, F.coalesce("listed", F.lit(False)).alias("listed"), "public_access",
        *[F.coalesce(name, F.lit(0)).alias(name)
          for name in ("anonymous_reads", "anonymous_changes", "objects", "bytes_sent")],
        "last_seen")


def version_readers(logs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reads of each version of a blob per user and caller address.

    A read got the version that was modified last before it, by all listings of the blob. Reads from
    before the first known version have a null version.
    """
    gets = logs.where((F.col("operation_name") == "GetBlob")
                      & F.col("status_code").isin("200", "206"))
    reads = distinct_records(gets, ["object_key", "time_generated", "requester_upn",
                                    "caller_ip_address"])
    versions = inventory.select(
        F.concat(F.lit("/"), F.concat_ws("/", *CONTAINER, "blob_name")).alias("object_key"),
        "last_modified", "etag")
    return as_of_join(reads, versions, ["object_key"], "time_generated", ["last_modified", "etag"],
                      counted=gets.select("object_key")) \
        .groupBy("object_key", "last_modified", "etag", "requester_upn",
                 caller_address().alias("caller_ip")) \
        .agg(F.count(F.lit(1)).alias("reads"), F.min("time_generated").alias("first_read"),
             F.max("time_generated").alias("last_read"))


# Reference SQL (DuckDB dialect).

CONTAINER_EXPOSURE_SQL = """
WITH used AS (
  SELECT split_part(object_key, '/', 2) AS account_name,
         split_part(object_key, '/', 3) AS container_name, *  EXCLUDE (account_name)
  FROM (SELECT DISTINCT * FROM storage_blob_logs)
  WHERE authentication_type = 'Anonymous' AND status_code[1] IN ('2', '3')),
totals AS (
  SELECT account_name, container_name,
         count(*) FILTER (category = 'StorageRead') AS anonymous_reads,
         count(*) FILTER (category IS DISTINCT FROM 'StorageRead') AS anonymous_changes,
         count(DISTINCT object_key) AS objects, sum(response_body_size)::BIGINT AS bytes_sent,
         max(time_generated) AS last_seen
  FROM used WHERE container_name <> '' GROUP BY ALL)
SELECT account_name, container_name, c.created_at IS NOT NULL AS listed, public_access,
       coalesce(anonymous_reads, 0), coalesce(anonymous_changes, 0), coalesce(objects, 0),
       coalesce(bytes_sent, 0), last_seen
FROM blob_containers c FULL JOIN totals USING (account_name, container_name)"""

VERSION_READERS_SQL = """
WITH versions AS (
  SELECT DISTINCT '/' || account_name || '/' || container_name || '/' || blob_name AS object_key,
         last_modified, etag FROM blob_inventory),
records AS (
  SELECT *, row_number() OVER () AS record FROM (SELECT DISTINCT * FROM storage_blob_logs)
  WHERE operation_name = 'GetBlob' AND status_code IN ('200', '206')),
reads AS (
  SELECT r.object_key, v.last_modified, v.etag, requester_upn, time_generated,
         regexp_replace(caller_ip_address, ':[^:]*$', '') AS caller_ip
  FROM records r LEFT JOIN versions v
    ON v.object_key = r.object_key AND v.last_modified <= r.time_generated
  QUALIFY row_number() OVER (PARTITION BY record
                             ORDER BY v.last_modified DESC NULLS LAST, v.etag DESC) = 1)
SELECT object_key, last_modified, etag, requester_upn, caller_ip, count(*) AS reads,
       min(time_generated) AS first_read, max(time_generated) AS last_read
FROM reads GROUP BY ALL"""
