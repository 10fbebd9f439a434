"""The standalone programs, run as separate processes: outputs, replacement, exit codes."""

from __future__ import annotations

import csv
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import data_dir

ROOT = Path(__file__).resolve().parents[1]


def run(module: str, *args: str) -> subprocess.CompletedProcess:
    env = {**os.environ, "PYTHONPATH": str(ROOT)}
    return subprocess.run([sys.executable, "-m", f"quarry.commands.{module}",
                           "--master", "local[2]", *args],
                          cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)


def read(path: Path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as f:
        return list(csv.reader(f))


def test_area_totals_command(tmp_path):
    orders = tmp_path / "orders.csv"
    # Made-up order lines with a repeated row, a refund, missing values and a null area.
    orders.write_text("id,item_id,area_id,price,quantity\n1,1,0,10.50,2\n1,1,0,10.50,2\n"
                      "2,2,2,0.10,3\n3,2,2,0.10,-1\n4,3,2,,4\n5,4,10,7.00,\n6,5,,9.00,1\n")
    out = tmp_path / "area_totals"
    done = run("area_totals", "--input", str(orders), "--output", str(out), "--times", "2000")
    assert done.returncode == 0, done.stderr
    assert read(out / "area_totals.csv") == [["area_id", "total_amount"], ["0", "84000.00"],
                                             ["2", "400.00"], ["10", "0.00"]]


def test_country_report_command_and_ranking(tmp_path):
    ratings = f"{data_dir('odd')}/tourism_ratings.parquet"
    out = tmp_path / "report"
    done = run("country_report", "--input", ratings, "--output", str(out))
    assert done.returncode == 0, done.stderr
    rows = read(out / "country_report.csv")
    assert rows[0] == ["country", "country_rating", "category", "category_rating"]
    assert len(rows) > 1
    done = run("country_report", "--input", ratings, "--output", str(out), "--category-ranking")
    assert done.returncode == 0, done.stderr
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["category_ranking.csv"]


def test_recent_logs_command_empty_and_failure(tmp_path):
    logs = f"{data_dir('sf0.01')}/storage_blob_logs.parquet"
    out = tmp_path / "logs"
    done = run("recent_logs", "--table", logs, "--output", str(out),
               "--as-of", "2026-03-15T00:00:00Z")
    assert done.returncode == 0, done.stderr
    rows = read(out / "logs.csv")
    assert len(rows) == 11 and len(rows[0]) == 52
    assert rows[1][1].endswith("Z") and len(rows[1][1].split(".")[1]) == 7
    done = run("recent_logs", "--table", logs, "--output", str(out),
               "--as-of", "2031-01-01T00:00:00Z")
    assert done.returncode == 0, done.stderr
    assert len(read(out / "logs.csv")) == 1
    failed = run("recent_logs", "--table", str(tmp_path / "missing.parquet"),
                 "--output", str(out))
    assert failed.returncode != 0
    assert len(read(out / "logs.csv")) == 1


def test_report_command_runs_a_named_report(tmp_path):
    out = tmp_path / "sessions"
    done = run("report", "--report", "log_caller_sessions", "--tables", data_dir("odd"),
               "--output", str(out), "--format", "csv", "--single-file")
    assert done.returncode == 0, done.stderr
    rows = read(out / "log_caller_sessions.csv")
    assert rows[0] == ["caller_ip", "session_start", "session_end", "requests"]
    assert run("report", "--report", "no_such_report", "--tables", data_dir("odd"),
               "--output", str(out)).returncode != 0
    listed = run("report", "--list")
    assert listed.returncode == 0 and "top_categories_report" in listed.stdout.split()


def test_country_report_reads_capitalised_headers_and_extra_columns(tmp_path):
    ratings = tmp_path / "ratings.csv"
    # Made-up ratings in the shape of a raw export: capitalised names, an extra column.
    ratings.write_text("Site,Country,Category,Rating\n"
                       "s1,A,lake,5\ns2,A,lake,4\ns3,A,lake,3\ns4,A,hill,3\ns5,A,park,2\n"
                       "s6,A,cave,2\ns7,A,,9\ns8,B,lake,1\ns9,B,lake,NaN\ns10,B,hill,\n"
                       "s11,C,reef,\ns12,,cave,5\n")
    out = tmp_path / "report"
    done = run("country_report", "--input", str(ratings), "--output", str(out))
    assert done.returncode == 0, done.stderr
    assert read(out / "country_report.csv") == [
        ["country", "country_rating", "category", "category_rating"],
        ["A", "4.0", "lake", "4.0"], ["A", "4.0", "hill", "3.0"], ["A", "4.0", "cave", "2.0"],
        ["B", "1.0", "lake", "1.0"], ["B", "1.0", "hill", ""], ["C", "", "reef", ""]]


def test_recent_logs_command_over_a_day_partitioned_table(spark, tmp_path):
    table = str(tmp_path / "logs_by_day")
    logs = spark.read.parquet(f"{data_dir('sf0.01')}/storage_blob_logs.parquet")
    logs.withColumn("event_day", F.to_date("time_generated")).write \
        .partitionBy("event_day").parquet(table)
    out = tmp_path / "export"
    done = run("recent_logs", "--table", table, "--output", str(out),
               "--as-of", "2026-03-15T00:00:00Z")
    assert done.returncode == 0, done.stderr
    rows = read(out / "logs.csv")
    assert len(rows) == 11 and len(rows[0]) == 52


def test_area_totals_command_real_copies_match_folded(tmp_path):
    orders = f"{data_dir('odd')}/order_lines.parquet"
    folded, copied = tmp_path / "folded", tmp_path / "copied"
    assert run("area_totals", "--input", orders, "--output", str(folded),
               "--times", "25").returncode == 0
    assert run("area_totals", "--input", orders, "--output", str(copied), "--times", "25",
               "--materialize-copies").returncode == 0
    assert read(folded / "area_totals.csv") == read(copied / "area_totals.csv")
