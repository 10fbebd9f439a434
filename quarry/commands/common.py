"""Shared plumbing of the command-line programs."""

from __future__ import annotations

import argparse
import sys
import traceback
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import build_session
from quarry.sources.csv import COMMON_OPTIONS


def run(main: Callable[[SparkSession, argparse.Namespace], None],
        parser: argparse.ArgumentParser, argv: list[str] | None = None) -> int:
    """Parse arguments, run ``main`` in a session, and turn any failure into exit status 1."""
    args = parser.parse_args(argv)
    try:
        spark = build_session(app_name=parser.prog, master=args.master)
        main(spark, args)
    except Exception:
        traceback.print_exc(file=sys.stderr)
        return 1
    return 0


def base_parser(prog: str, description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=prog, description=description)
    parser.add_argument("--master", default=None,
                        help="Spark master (leave unset when a launcher provides it)")
    return parser


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table (``.parquet``) or a CSV file or folder with a header.

    CSV columns stay text, so keys such as ``01`` keep their spelling; ``typed`` casts the
    others.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return spark.read.options(**COMMON_OPTIONS).option("mode", "FAILFAST").csv(path)


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    names = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in names]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}; found {df.columns}")


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns, leaving the rest unchanged."""
    return df.select(*[F.col(c).cast(types[c.lower()]).alias(c.lower())
                       if c.lower() in types else F.col(c) for c in df.columns])
