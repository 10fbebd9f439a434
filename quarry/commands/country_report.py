"""Country report: each country's mean rating beside its k best categories, published.

    python -m quarry.commands.country_report --input ratings.csv --output out/report --k 3
    python -m quarry.commands.country_report --input ratings.csv --output out/report \
        --category-ranking

Writes one CSV file into the output folder, replacing the previous report only once the new
one is complete: ``country_report.csv`` by default, or ``category_ranking.csv`` (every
category's mean rating, lowest first) with ``--category-ranking``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.commands.common import base_parser, read_input, require_columns, run, typed
from quarry.plans.ratings import category_ranking, report_order, top_categories
from quarry.sources.publish import publish

RATING_TYPES = {"country": "string", "category": "string", "rating": "double"}


def parser() -> argparse.ArgumentParser:
    p = base_parser("country_report", __doc__.splitlines()[0])
    p.add_argument("--input", required=True, help="ratings: CSV with a header, or Parquet")
    p.add_argument("--output", required=True, help="destination folder of the report")
    p.add_argument("--k", type=int, default=3, help="categories listed per country")
    p.add_argument("--category-ranking", action="store_true",
                   help="publish the category ranking instead of the country report")
    return p


def main(spark: SparkSession, args: argparse.Namespace) -> None:
    ratings = read_input(spark, args.input)
    require_columns(ratings, ["country", "category", "rating"], "ratings")
    ratings = typed(ratings, RATING_TYPES)
    if args.category_ranking:
        publish(category_ranking(ratings), args.output, single_file_name="category_ranking.csv",
                order_by=[F.asc_nulls_last("rating"), F.asc("category")])
    else:
        publish(top_categories(ratings, k=args.k), args.output,
                single_file_name="country_report.csv", order_by=report_order())


def console_main() -> int:
    return run(main, parser())


if __name__ == "__main__":
    sys.exit(console_main())
