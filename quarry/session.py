"""Spark session settings and the shared work folder.

Every job is plain DataFrame / SQL code; the session only fixes the defaults the reports rely
on: UTC session time, adaptive execution (coalescing, skew-join splitting), RocksDB state for
streaming, and no web UI.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Never skip unreadable or vanished input files: a partial read must fail the job.
    "spark.sql.files.ignoreCorruptFiles": "false",
    "spark.sql.files.ignoreMissingFiles": "false",
}


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 200 MB); adaptive
    execution coalesces what turns out too small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.files.ignoreCorruptFiles",
                "spark.sql.files.ignoreMissingFiles"):
        spark.conf.set(key, settings[key])
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None)
    return root or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a file system every executor sees (HDFS, an object store).
    """
    root = _configured_root(spark)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the shared file system.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
        root = _configured_root(spark)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs "
            "that write intermediate results or streaming checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is configured."""
    if not _configured_root(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex}"
