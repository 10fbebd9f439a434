"""CSV round trips, declared-schema reads, publishing, file listing and table reads."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import union_all
from quarry.sources.files import list_files
from quarry.sources.publish import Publisher, publish
from quarry.sources.tables import read_table

UTC = dt.timezone.utc
SCHEMA = "name STRING, note STRING, at TIMESTAMP, amount DECIMAL(18,2), score DOUBLE"
# Made-up text values that stress CSV quoting: commas, quotes, outer spaces, JSON, non-ASCII.
TRICKY = [
    ("a,b", ' "quoted" ', dt.datetime(2026, 3, 1, 1, 2, 3, 123456, tzinfo=UTC),
     Decimal("25000000.00"), float("nan")),
    ("  spaced  ", '{"k": [1, 2]}', None, Decimal("-0.05"), 1e10),
    ("Çamlı, Ølberg", "line one\nline two", dt.datetime(2026, 3, 1, tzinfo=UTC), None, None),
    ("100%20off", None, None, Decimal("0.00"), -0.0),
]


def test_publish_replaces_previous_content(spark, tmp_path):
    dest = str(tmp_path / "out" / "report")
    first = spark.createDataFrame([(1,), (2,)], "v int")
    second = spark.createDataFrame([(3,)], "v int")
    publish(first, dest, fmt="parquet")
    publish(second, dest, fmt="parquet")
    assert [r.v for r in spark.read.parquet(dest).collect()] == [3]


def test_failed_publish_keeps_previous_content(spark, tmp_path):
    dest = str(tmp_path / "report")
    publish(spark.createDataFrame([(1,)], "v int"), dest, fmt="parquet")
    failing = spark.range(5).select(
        F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
        .cast("int").alias("v"))
    with pytest.raises(Exception):
        publish(failing, dest, fmt="parquet")
    assert [r.v for r in spark.read.parquet(dest).collect()] == [1]


def test_single_file_publish_is_ordered(spark, tmp_path):
    dest = str(tmp_path / "sorted")
    df = spark.range(50).select((F.col("id") * 7 % 50).alias("v"))
    publish(df, dest, single_file_name="values.csv", order_by=[F.asc("v")])
    names = [f for f in os.listdir(dest) if not f.startswith(".")]
    assert names == ["values.csv"]
    lines = open(os.path.join(dest, "values.csv")).read().split()
    assert lines == ["v"] + [str(i) for i in range(50)]


def test_publisher_discards_only_its_own_replaced_versions(spark, tmp_path):
    dest = str(tmp_path / "live")
    publish(spark.createDataFrame([(0,)], "v int"), dest, fmt="parquet")
    publisher = Publisher(spark)
    for i in range(1, 4):
        publisher.publish(spark.createDataFrame([(i,)], "v int"), dest, fmt="parquet")
    kept = [f for f in os.listdir(tmp_path) if f.startswith(".live.replaced-")]
    assert len(kept) == 1
    assert [r.v for r in spark.read.parquet(str(tmp_path / kept[0])).collect()] == [0]
    assert [r.v for r in spark.read.parquet(dest).collect()] == [3]


def test_list_files_skips_empty_and_hidden(spark, tmp_path):
    root = tmp_path / "container"
    (root / "x").mkdir(parents=True)
    (root / "a.txt").write_text("a")
    (root / "x" / "b.txt").write_text("bb")
    (root / "empty.txt").write_text("")
    (root / "_hidden").write_text("h")
    got = sorted((os.path.relpath(r.path.replace("file:", ""), root), r.length)
                 for r in list_files(spark, str(root)).collect())
    assert got == [("a.txt", 1), ("x/b.txt", 2)]


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, 2), (1, 2)], "a int, b int")
    c = spark.createDataFrame([(3, 4)], "c int, a int")
    got = union_all([a, c])
    assert got.columns == ["a", "b", "c"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, None), (1, 2, None),
                                                       (4, None, 3)]


def test_read_table_fails_on_a_missing_file(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(100).repartition(4).write.parquet(path)
    spark.read.parquet(path).createOrReplaceTempView("vanishing")
    df = read_table(spark, "vanishing")
    victim = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))[0]
    os.remove(os.path.join(path, victim))
    with pytest.raises(Exception):
        df.count()


def test_list_files_with_a_name_pattern(spark, tmp_path):
    root = tmp_path / "c"
    (root / "d").mkdir(parents=True)
    (root / "a.csv").write_text("x")
    (root / "d" / "b.csv").write_text("yy")
    (root / "d" / "c.json").write_text("{}")
    got = sorted(r.length for r in list_files(spark, str(root), glob="*.csv").collect())
    assert got == [1, 2]


def test_publish_destination_parts():
    from quarry.sources.publish import _split
    assert _split("report") == (".", "report")
    assert _split("out/report/") == ("out", "report")
    assert _split("s3a://bucket/reports/daily") == ("s3a://bucket/reports", "daily")
    for bad in ("file:///", "s3a://bucket", ""):
        with pytest.raises(ValueError):
            _split(bad)


def test_read_table_checks_the_declared_schema(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "id bigint, name string").createOrReplaceTempView("named")
    declared = spark.createDataFrame([], "id bigint, name string").schema
    assert read_table(spark, "named", declared).count() == 1
    other = spark.createDataFrame([], "id int, name string").schema
    with pytest.raises(ValueError):
        read_table(spark, "named", other)
