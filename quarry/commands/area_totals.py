"""Area totals: price times quantity per delivery area, enlarged, rounded once, published.

    python -m quarry.commands.area_totals --input orders.csv --output out/area_totals \
        --times 2000

Writes one CSV file ``area_totals.csv`` (``area_id,total_amount``, ordered by area, amounts
in plain notation) into the output folder, replacing the previous result only once the new
one is complete.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.commands.common import base_parser, read_input, require_columns, run, typed
from quarry.plans.orders import area_totals
from quarry.sources.publish import publish

ORDER_TYPES = {"id": "bigint", "item_id": "bigint", "area_id": "bigint",
               "price": "decimal(18,2)", "quantity": "bigint"}


def parser() -> argparse.ArgumentParser:
    p = base_parser("area_totals", __doc__.splitlines()[0])
    p.add_argument("--input", required=True, help="order lines: CSV with a header, or Parquet")
    p.add_argument("--output", required=True, help="destination folder of the report")
    p.add_argument("--times", type=int, default=2000,
                   help="enlargement factor; 1 or less means 1 (default 2000)")
    p.add_argument("--materialize-copies", action="store_true",
                   help="make the copies for real and total them (a load test; same result)")
    return p


def main(spark: SparkSession, args: argparse.Namespace) -> None:
    orders = read_input(spark, args.input)
    require_columns(orders, ["area_id", "price", "quantity"], "order lines")
    totals = area_totals(typed(orders, ORDER_TYPES), times=args.times,
                         materialize_copies=args.materialize_copies)
    publish(totals, args.output, single_file_name="area_totals.csv",
            order_by=[F.asc("area_id")])


def console_main() -> int:
    return run(main, parser())


if __name__ == "__main__":
    sys.exit(console_main())
