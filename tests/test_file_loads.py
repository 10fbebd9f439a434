"""Landed files that were repaired, emptied, reordered or broken. All of them are made up."""

from __future__ import annotations

import pytest

from quarry.sources import loads
from quarry.sources.loads import ingest_log_files, load_order_batches, load_rating_files

HEADER = "id,item_id,area_id,price,quantity,ordered_at\n"
GOOD = "1,1,1,2.50,2,2026-03-02T10:00:00Z\n"
BAD = "2,1,1,2.50,lots,2026-03-02T10:00:00Z\n"


@pytest.fixture
def load(spark, tmp_path):
    """Lands one batch file and loads that batch: ids in the table, records in quarantine."""
    def run(day, content):
        folder = tmp_path / "in" / f"batch_date={day}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "part.csv").write_text(content)
        table = load_order_batches(spark, str(tmp_path / "in"), str(tmp_path / "t"),
                                   str(tmp_path / "q"), [day])
        return sorted(r.id for r in table.collect()), spark.read.parquet(str(tmp_path / "q")).count()
    return run


def test_repaired_and_emptied_batches_leave_nothing_old(load):
    assert load("2026-03-02", HEADER + GOOD + BAD) == ([1], 1)
    assert load("2026-03-02", HEADER + GOOD + BAD.replace("lots", "3")) == ([1, 2], 0)
    assert load("2026-03-03", HEADER + GOOD.replace("1", "7", 1)) == ([1, 2, 7], 0)
    assert load("2026-03-02", HEADER) == ([7], 0)
    assert load("2026-03-03", "") == ([], 0)


@pytest.fixture
def written(monkeypatch):
    """The folders that parsed records are written to, in order."""
    calls, write = [], loads._write_partitions

    def noted(rows, path, partition_by):
        calls.append(path.rsplit("/", 1)[-1])
        write(rows, path, partition_by)
    monkeypatch.setattr(loads, "_write_partitions", noted)
    return calls


def test_batches_are_parsed_again_only_for_rejected_records(load, written):
    assert load("2026-03-01", HEADER + GOOD + BAD) == ([1], 1)
    assert written == ["t", "q"]
    written.clear()
    assert load("2026-03-02", HEADER + GOOD) == ([1, 1], 1)
    assert written == ["t"]


def test_batches_of_one_load_keep_their_own_rejected_records(spark, tmp_path):
    for day, lines in (("01", GOOD + BAD), ("02", GOOD), ("03", BAD + "\n" + BAD), ("04", "")):
        (tmp_path / "in" / f"batch_date=2026-03-{day}").mkdir(parents=True)
        (tmp_path / "in" / f"batch_date=2026-03-{day}" / "part.csv").write_text(HEADER + lines)
    paths = [str(tmp_path / name) for name in ("in", "t", "q")]
    for _ in range(2):
        table = load_order_batches(spark, *paths)
        assert sorted(str(r.batch_date) for r in table.collect()) == ["2026-03-01", "2026-03-02"]
        refused = spark.read.parquet(paths[2]).collect()
        assert sorted((str(r.batch_date), r.raw_record) for r in refused) == [
            ("2026-03-01", BAD.strip()), ("2026-03-03", BAD.strip()), ("2026-03-03", BAD.strip())]


def test_columns_follow_the_header(spark, load, tmp_path):
    assert load("2026-03-02", "quantity,id,area_id,price,item_id,ordered_at\n"
                              "9,5,1,2.50,3,2026-03-02T10:00:00Z\n") == ([5], 0)
    row = spark.read.parquet(str(tmp_path / "t")).first()
    assert (row.quantity, row.item_id) == (9, 3)


def test_wrong_header_fails_only_its_batch(spark, load, tmp_path):
    load("2026-03-02", HEADER + GOOD)
    with pytest.raises(ValueError):
        load("2026-03-02", HEADER.replace("price", "cost") + GOOD)
    other = tmp_path / "in" / "batch_date=2026-03-03"
    other.mkdir()
    (other / "part.csv").write_text(HEADER + GOOD.replace("1", "7", 1))
    with pytest.raises(ValueError, match="2026-03-02"):
        load_order_batches(spark, str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "q"))
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [1, 7]


def test_rating_files_with_different_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "rating_id,site_name,country,category,rating,visitors,rated_at\n"
        "1,Site,Peru,Lake,4.5,10,2026-03-01T00:00:00Z\n")
    (tmp_path / "in" / "b.csv").write_text(
        "site_name,rating_id,category,country,rating,visitors,rated_at\n"
        "\"Two\nlines\",2,Park,Chile,3.5,10,2026-03-01T00:00:00Z\n")
    paths = [str(tmp_path / name) for name in ("in", "table", "bad", "checkpoint")]
    rows = load_rating_files(spark, *paths).select("rating_id", "site_name", "country").collect()
    assert sorted(map(tuple, rows)) == [(1, "Site", "Peru"), (2, "Two\nlines", "Chile")]


def test_log_files_are_parsed_again_only_for_rejected_records(spark, tmp_path, written):
    good = '{"tenant_id":"%s","time_generated":"2026-03-0%dT23:59:59.999999Z"}\n'
    paths = [str(tmp_path / name) for name in ("in", "t", "q", "checkpoint")]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(good % ("a", 1) + good % ("a", 1) + good % ("", 2))
    assert ingest_log_files(spark, *paths).count() == 3
    assert written == ["t"]
    (tmp_path / "in" / "b.json").write_text('{"tenant_id":"late"}\n' + good % ("b", 1) + "{broken\n")
    table = ingest_log_files(spark, *paths)
    assert written == ["t", "t", "q"]
    assert sorted((r.tenant_id, r.time_generated.microsecond) for r in table.collect()) == [
        (name, 999999) for name in ("", "a", "a", "b")]
    refused = spark.read.parquet(paths[2]).collect()
    assert sorted((r.source_file.rsplit("/", 1)[-1], r.raw_record) for r in refused) == [
        ("b.json", '{"tenant_id":"late"}'), ("b.json", "{broken")]
