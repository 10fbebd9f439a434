"""The daily sales report: redelivered lines, refused records and failed runs. All made up."""

from __future__ import annotations

import csv
import os
import subprocess
import sys

import pytest

from quarry.plans import daily_sales
from tests.test_commands import ROOT

HEADER = "id,item_id,area_id,price,quantity,ordered_at\n"
LINES = ["1,5,7,2.50,2,2026-03-02T10:00:00Z\n", "1,6,7,1.00,-1,2026-03-02T10:00:00Z\n",
         "2,5,8,,1,2026-03-02T11:00:00Z\n", "3,5,,9.00,1,2026-03-02T11:00:00Z\n",
         "2,5,7,0.10,3,2026-03-03T11:00:00Z\n"]


@pytest.fixture
def sales(tmp_path):
    def land(day, *lines):
        folder = tmp_path / "in" / f"batch_date={day}"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(HEADER + "".join(lines))

    def report():
        with open(tmp_path / "out" / daily_sales.REPORT_FILE, encoding="utf-8") as file:
            return list(csv.reader(file))[1:]

    land.report, land.paths = report, [str(tmp_path / name) for name in ("in", "state", "out")]
    return land


FIRST = [["7", "1", "2", "4.00"], ["8", "1", "1", "0.00"]]
BOTH = [["7", "2", "3", "4.30"], ["8", "1", "1", "0.00"]]


def test_lines_delivered_again_count_once(spark, sales):
    sales("2026-03-02", *LINES[:3], LINES[0])
    sales("2026-03-03", LINES[1], LINES[3])
    assert daily_sales.refresh(spark, *sales.paths) == ["2026-03-02", "2026-03-03"]
    assert sales.report() == FIRST
    assert daily_sales.refresh(spark, *sales.paths) == [] and sales.report() == FIRST
    sales("2026-03-09", *LINES, LINES[0].replace("2.50", "cheap"))
    assert daily_sales.refresh(spark, *sales.paths) == ["2026-03-09"] and sales.report() == BOTH
    refused = spark.read.parquet(f"{sales.paths[1]}/quarantine").collect()
    assert [(str(r.batch_date), "cheap" in r.raw_record) for r in refused] == [("2026-03-09", True)]


def test_lines_that_differ_only_in_item_or_time_all_count(spark, sales):
    line = LINES[0]
    sales("2026-03-02", line, line.replace(",5,", ",6,", 1), line.replace(",5,", ",,", 1), line)
    daily_sales.refresh(spark, *sales.paths)
    assert sales.report() == [["7", "1", "3", "15.00"]]
    sales("2026-03-03", line, line.replace("T10", "T11"), line.replace("2026-03-02T10:00:00Z", ""))
    daily_sales.refresh(spark, *sales.paths)
    assert sales.report() == [["7", "1", "5", "25.00"]]


def test_first_run_compares_lines_with_nothing(spark, sales):
    lines = spark.range(3).selectExpr("id", "id AS area_id")
    known = daily_sales._state(spark, sales.paths[1], daily_sales.ORDER)
    unseen = daily_sales._unseen(lines, known, ["area_id", "id"])
    assert "Join" not in unseen._jdf.queryExecution().optimizedPlan().toString()
    assert unseen.count() == 3


def test_failed_runs_lose_and_repeat_nothing(spark, sales, monkeypatch):
    sales("2026-03-02", *LINES[:3])
    daily_sales.refresh(spark, *sales.paths)
    sales("2026-03-04", *LINES[2:])
    for step in ("add_batches", "publish"):  # before and after the state has grown
        with monkeypatch.context() as broken:
            broken.setattr(daily_sales, step, lambda *_, **__: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                daily_sales.refresh(spark, *sales.paths)
        assert sales.report() == FIRST
    daily_sales.refresh(spark, *sales.paths)
    assert sales.report() == BOTH


def test_command(sales):
    sales("2026-03-02", *LINES)
    call = [sys.executable, "-m", "quarry.commands.daily_sales", "--master", "local[2]"]
    for flag, path in zip(("--input", "--state", "--output"), sales.paths, strict=True):
        call += [flag, path]
    env = {**os.environ, "PYTHONPATH": str(ROOT)}
    assert subprocess.run(call, cwd=ROOT, env=env, timeout=600).returncode == 0
    assert sales.report() == BOTH
    sales("not-a-day", *LINES)
    assert subprocess.run(call, cwd=ROOT, env=env, timeout=600).returncode != 0
    assert sales.report() == BOTH
