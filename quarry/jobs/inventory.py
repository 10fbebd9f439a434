"""Blob-inventory reports over the ``blob_inventory`` and ``blob_containers`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import blob_access
from quarry.plans import inventory as plan
from quarry.plans.blob_history import version_history
from quarry.sources.tables import read_table_files


def _inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_files(spark, tables_dir, "blob_inventory")


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty, non-hidden data files of the latest inventory run."""
    return plan.data_files(_inventory(spark, tables_dir))


def container_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blobs and bytes per container and access tier, latest run."""
    return plan.container_usage(_inventory(spark, tables_dir))


def inventory_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blobs added, deleted or modified between consecutive runs."""
    return plan.changes_between_runs(_inventory(spark, tables_dir))


def inventory_tier_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blobs whose access tier changed since the previous run."""
    return plan.tier_changes(_inventory(spark, tables_dir))


def cold_blobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty blobs nobody read successfully in the 14 days before the latest run."""
    logs = read_table_files(spark, tables_dir, "storage_blob_logs")
    return plan.cold_blobs(_inventory(spark, tables_dir), logs, days=14)


def hot_tier_blobs_rarely_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot-tier blobs read at most once in the 30 days before the latest run."""
    logs = read_table_files(spark, tables_dir, "storage_blob_logs")
    return plan.rarely_read_hot_blobs(_inventory(spark, tables_dir), logs, days=30, max_reads=1)


def owner_storage_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Containers, blobs and bytes per metadata owner, latest run."""
    containers = read_table_files(spark, tables_dir, "blob_containers")
    return plan.owner_usage(containers, _inventory(spark, tables_dir))


def latest_inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every live blob of the latest run, reruns collapsed."""
    return plan.latest_snapshot(_inventory(spark, tables_dir))


def inventory_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blobs and bytes per account for every run."""
    return plan.growth_daily(_inventory(spark, tables_dir))


def blob_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every blob with the days it was valid."""
    return version_history(_inventory(spark, tables_dir))


def container_exposure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public access setting of each container beside what anonymous callers did there."""
    containers = read_table_files(spark, tables_dir, "blob_containers")
    logs = read_table_files(spark, tables_dir, "storage_blob_logs")
    return blob_access.container_exposure(containers, logs)


def blob_version_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who read which version of a file."""
    logs = read_table_files(spark, tables_dir, "storage_blob_logs")
    return blob_access.version_readers(logs, _inventory(spark, tables_dir))
