"""Failure and edge cases of publishing, merging and the commands."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from quarry.commands import country_report, recent_logs
from quarry.plans import incremental
from quarry.sources import publish as publishing
from tests.conftest import data_dir


def test_failed_swap_keeps_the_previous_content(spark, tmp_path, monkeypatch):
    dest = str(tmp_path / "out")
    publishing.publish(spark.range(3), dest, fmt="parquet")
    rename = publishing.HadoopFileSystem.rename

    def fail_into_place(self, source, target):
        if ".staging-" in source and target.endswith("/out"):
            raise OSError("no rename")
        return rename(self, source, target)

    monkeypatch.setattr(publishing.HadoopFileSystem, "rename", fail_into_place)
    with pytest.raises(OSError):
        publishing.publish(spark.range(5), dest, fmt="parquet")
    assert spark.read.parquet(dest).count() == 3
    assert not [f for f in os.listdir(tmp_path) if ".staging-" in f]


def test_batch_without_usable_keys_is_on_record(spark, tmp_path):
    orders = spark.createDataFrame(
        [(None, dt.date(2026, 3, 1), dt.datetime(2026, 3, 1), Decimal(1), 1)],
        "area_id long, batch_date date, ordered_at timestamp, price decimal(18,2), quantity long")
    for name, merge in (("areas", incremental.merge_order_batches),
                        ("days", incremental.merge_order_day_batches)):
        state = str(tmp_path / name)
        assert merge(orders, state).count() == 0
        assert incremental.merged_batches(spark, state, "batch_date").count() == 1


def test_command_keeps_the_spelling_of_keys(spark, tmp_path):
    # Made-up ratings of two countries whose names are numbers.
    (tmp_path / "in.csv").write_text("country,category,rating\n01,1,4\n1,1,2\n")
    args = ["--input", str(tmp_path / "in.csv"), "--output", str(tmp_path / "out")]
    country_report.main(spark, country_report.parser().parse_args(args))
    lines = (tmp_path / "out" / "country_report.csv").read_text().splitlines()
    assert lines[1:] == ["01,4.0,1,4.0", "1,2.0,1,2.0"]


def test_export_of_a_log_table_without_a_column_fails(spark, tmp_path):
    logs = spark.read.parquet(f"{data_dir('sf0.001')}/storage_blob_logs.parquet")
    logs.drop("uri").write.parquet(str(tmp_path / "logs.parquet"))
    args = ["--table", str(tmp_path / "logs.parquet"), "--output", str(tmp_path / "out")]
    with pytest.raises(ValueError):
        recent_logs.main(spark, recent_logs.parser().parse_args(args))
