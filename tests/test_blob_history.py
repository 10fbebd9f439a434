"""The blob history: versions against every run, and a stored history that grows by runs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import blob_history
from tests.conftest import data_dir, rows_of

SCHEMA = ("inventory_date date, account_name string, container_name string, blob_name string, "
          "etag string, content_length long, creation_time timestamp, last_modified timestamp")


def listing(spark, days=9, blobs=30, seed=1):
    """Made-up runs in which blobs come, change, go, and go back to an earlier etag."""
    draw, rows = random.Random(seed), []
    for day in range(1, days + 1):
        for blob in range(blobs):
            if draw.random() < 0.8 and day != 4:
                etag = draw.choice("aaab")
                rows.append((dt.date(2026, 3, day), "acc", "c", f"b{blob}", etag, ord(etag),
                             dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)))
    return spark.createDataFrame([*rows, *rows[:5]], SCHEMA)


def assert_law(inventory, history):
    """The versions valid on a run's day are what the run listed."""
    for day in {r[0] for r in inventory.select("inventory_date").distinct().collect()}:
        columns = [*blob_history.BLOB_KEY, "etag"]
        run = inventory.where(F.col("inventory_date") == day).select(*columns).distinct()
        assert rows_of(blob_history.state_on(history, day).select(*columns).collect()) \
            == rows_of(run.collect())


@pytest.mark.parametrize("batches", [[[1, 2, 3], [5], [6, 7], [8, 9]], [[2, 7, 8], [1, 9], [3, 5], [6]]])
def test_history_grows_by_the_runs_it_lacks(spark, tmp_path, monkeypatch, batches):
    monkeypatch.setattr(blob_history, "MOST_PARTS", 3)
    inventory, folder = listing(spark), str(tmp_path / "history")
    seen = []
    for batch in batches:
        seen += batch
        so_far = inventory.where(F.dayofmonth("inventory_date").isin(seen))
        assert [d.day for d in blob_history.add_runs(so_far, folder)] == sorted(batch)
        assert blob_history.add_runs(so_far, folder) == []
        got = blob_history.read_history(inventory, folder)
        assert rows_of(got.collect()) == rows_of(blob_history.version_history(so_far).collect())
    assert_law(inventory, blob_history.read_history(inventory, folder))


def test_failed_call_leaves_the_history_readable(spark, tmp_path):
    inventory, folder = listing(spark), str(tmp_path / "history")
    first = inventory.where("inventory_date < '2026-03-06'")
    blob_history.add_runs(first, folder)
    before = rows_of(blob_history.read_history(inventory, folder).collect())
    broken = inventory.withColumn("content_length", F.when(
        F.col("inventory_date") == "2026-03-08", F.raise_error(F.lit("unreadable")).cast("long"))
        .otherwise(F.col("content_length")))
    with pytest.raises(Exception, match="unreadable"):
        blob_history.add_runs(broken, folder)
    assert rows_of(blob_history.read_history(inventory, folder).collect()) == before
    blob_history.add_runs(inventory, folder)
    assert_law(inventory, blob_history.read_history(inventory, folder))


def test_versions_of_the_listed_runs(spark):
    inventory = spark.read.parquet(f"{data_dir('sf0.001')}/blob_inventory.parquet")
    assert_law(inventory, blob_history.version_history(inventory))
    assert blob_history.version_history(inventory.limit(0)).count() == 0
