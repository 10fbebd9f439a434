"""A stored state that grows by one folder with each run that succeeds.

A run writes everything that it adds in one go, to a folder of its own:
``<state>/<number>-<full|more>-<id>``. Only a folder whose write has completed counts, so a failed
run changes nothing and leaves the state readable; the next run simply starts again. A ``full``
folder holds the whole state, and the folders before it no longer count.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.publish import HadoopFileSystem

FULL, MORE = "full", "more"


def completed(spark: SparkSession, state_dir: str) -> list[str]:
    """The folders that make up the state, oldest first."""
    fs = HadoopFileSystem(spark, state_dir)
    if not fs.exists(state_dir):
        return []
    folders = sorted(path for path in fs.list(state_dir) if fs.exists(f"{path}/_SUCCESS"))
    full = [place for place, path in enumerate(folders) if f"-{FULL}-" in path.rsplit("/", 1)[-1]]
    return folders[full[-1]:] if full else folders


def add(rows: DataFrame, state_dir: str, full: bool = False,
        partition_by: Sequence[str] = ()) -> str:
    """Write ``rows`` as the newest part of the state; ``full`` if they replace all before."""
    spark = rows.sparkSession
    last = [path.rsplit("/", 1)[-1] for path in completed(spark, state_dir)][-1:]
    number = int(last[0].partition("-")[0]) + 1 if last else 0
    folder = f"{state_dir.rstrip('/')}/{number:08d}-{FULL if full else MORE}-{uuid.uuid4().hex}"
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true") \
        .partitionBy(*partition_by).parquet(folder)
    return folder
