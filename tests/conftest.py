"""Shared fixtures: one local Spark session, the test tables, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from quarry.session import build_session, ensure_checkpoint_root

TABLES = ["tourism_ratings", "order_lines", "storage_blob_logs", "blob_inventory",
          "blob_containers"]


def data_dir(name: str) -> str:
    """A tables folder under TEST_DATA_DIR: 'odd', 'sf0.001', 'sf0.01' or 'sf0.1'."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(app_name="quarry-tests", master="local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_root(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections over a tables folder, one per folder name."""
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def connect(name: str) -> duckdb.DuckDBPyConnection:
        if name not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                            f"read_parquet('{data_dir(name)}/{t}.parquet')")
            cache[name] = con
        return cache[name]

    return connect


def normalise(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def rows_of(records, ordered: bool = False) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in records]
    if not ordered:
        out.sort(key=lambda r: tuple((v is None, str(v)) for v in r))
    return out


def assert_same_rows(spark_df, duck_rows, ordered: bool = False) -> None:
    got = rows_of([tuple(r) for r in spark_df.collect()], ordered)
    want = rows_of(duck_rows, ordered)
    assert len(got) == len(want)
    assert got == want
