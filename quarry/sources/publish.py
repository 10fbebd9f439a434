"""Publishing a result to a destination folder, replacing what was there only on success.

The new content is written to a hidden sibling folder first. Only when that write has
completed is the destination swapped: the previous content is moved aside to a hidden
sibling ``.<name>.replaced-<stamp>`` (kept, for the storage's retention rules to expire),
and the staged folder takes the destination's name. A failed write leaves the previous
content in place and readable.

Renames are atomic on HDFS and local disks; on object stores a rename is a copy, so there
the swap is ordered but not atomic.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from quarry.sources.csv import WRITE_OPTIONS


class HadoopFileSystem:
    """The Hadoop file system of a path (local disk, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def list(self, p: str) -> list[str]:
        return [s.getPath().toString() for s in self.fs.listStatus(self.path(p))]

    def is_dir(self, p: str) -> bool:
        return self.fs.getFileStatus(self.path(p)).isDirectory()

    def delete_own(self, p: str, recursive: bool) -> None:
        """Delete what this run wrote itself (never called on a caller's path)."""
        self.fs.delete(self.path(p), recursive)


def _split(dest: str) -> tuple[str, str]:
    """Parent folder and name of a destination; a bare name is in the current folder."""
    dest = dest.rstrip("/")
    parent, slash, name = dest.rpartition("/")
    if not name or name.endswith(":") or parent.endswith((":", ":/")):
        raise ValueError(f"cannot publish to {dest!r}: name a folder inside a container")
    return (parent if slash else "."), name


class Publisher:
    """Publishes results for one run of a job.

    When it replaces content that it published itself earlier in the same run (a streaming
    job republishing after every micro-batch, a merge republishing totals), the replaced
    version is discarded; content found from an earlier run is moved aside and kept.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._published: set[str] = set()

    def publish(self, df: DataFrame, dest: str, fmt: str = "csv",
                partition_by: Sequence[str] = (), single_file_name: str | None = None,
                order_by: Sequence[Column] | None = None,
                options: dict[str, str] | None = None) -> str:
        """Write ``df`` to ``dest`` and replace the previous content only after success.

        ``single_file_name`` writes exactly one data file under that name inside ``dest``
        (for small reports; rows in ``order_by`` order). CSV output uses the round-trip
        options of ``sources.csv``. Returns ``dest``.
        """
        parent, name = _split(dest)
        dest = f"{parent}/{name}"
        run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        staging = f"{parent}/.{name}.staging-{run}"
        fs = HadoopFileSystem(self.spark, dest)
        fs.mkdirs(parent)

        out = df
        if single_file_name:
            out = out.repartition(1)
            if order_by:
                out = out.sortWithinPartitions(*order_by)
        writer = out.write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            writer = writer.options(**WRITE_OPTIONS)
        writer = writer.options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        try:
            writer.save(staging)
        except Exception:
            if fs.exists(staging):
                fs.delete_own(staging, recursive=True)
            raise

        if single_file_name:
            parts = [p for p in fs.list(staging) if p.rsplit("/", 1)[-1].startswith("part-")]
            if len(parts) != 1:
                raise RuntimeError(f"expected one data file in {staging}, found {len(parts)}")
            fs.rename(parts[0], f"{staging}/{single_file_name}")
            for p in fs.list(staging):
                base = p.rsplit("/", 1)[-1]
                if base != single_file_name and (base.startswith(".") or base.startswith("_")):
                    fs.delete_own(p, recursive=False)

        replaced = None
        if fs.exists(dest):
            replaced = f"{parent}/.{name}.replaced-{run}"
            fs.rename(dest, replaced)
        try:
            fs.rename(staging, dest)
        except Exception:
            if replaced:
                fs.rename(replaced, dest)
            fs.delete_own(staging, recursive=True)
            raise
        if replaced and dest in self._published:
            fs.delete_own(replaced, recursive=True)
        self._published.add(dest)
        return dest


def publish(df: DataFrame, dest: str, fmt: str = "csv", partition_by: Sequence[str] = (),
            single_file_name: str | None = None, order_by: Sequence[Column] | None = None,
            options: dict[str, str] | None = None) -> str:
    """Publish once: see ``Publisher.publish``. Previous content is moved aside and kept."""
    return Publisher(df.sparkSession).publish(df, dest, fmt, partition_by, single_file_name,
                                              order_by, options)
