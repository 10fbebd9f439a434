"""Clean ratings: one spelling per country and category, no repeats, unusable ratings set aside.

    python -m quarry.commands.clean_ratings --input /data/ratings.parquet \
        --output /data/clean_ratings --quarantine /data/rejected_ratings

Both folders are Parquet tables. Each is replaced only once its new content is complete, the clean
table last.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry import schemas
from quarry.commands.common import base_parser, read_input, require_columns, run, typed
from quarry.plans.clean_ratings import clean, rejected
from quarry.sources.publish import publish


def parser() -> argparse.ArgumentParser:
    p = base_parser("clean_ratings", __doc__.splitlines()[0])
    p.add_argument("--input", required=True, help="ratings: Parquet, or CSV with a header")
    p.add_argument("--output", required=True, help="folder of the clean table")
    p.add_argument("--quarantine", required=True, help="folder of the rejected ratings")
    return p


def main(spark: SparkSession, args: argparse.Namespace) -> None:
    ratings = read_input(spark, args.input)
    require_columns(ratings, schemas.RATINGS.names, "ratings")
    ratings = typed(ratings, {f.name: f.dataType.simpleString() for f in schemas.RATINGS})
    publish(rejected(ratings), args.quarantine, fmt="parquet")
    publish(clean(ratings), args.output, fmt="parquet")


def console_main() -> int:
    return run(main, parser())


if __name__ == "__main__":
    sys.exit(console_main())
