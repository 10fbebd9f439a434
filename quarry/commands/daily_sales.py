"""Daily sales: take newly landed order batches and publish the sales report per area.

    python -m quarry.commands.daily_sales --input /landing/orders --state /data/state/sales \
        --output /data/reports/area_sales

The state folder remembers the batches taken; keep it between runs. The report is replaced only
once the new one is complete. After a failed run, the same command goes on where that one stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry.commands.common import base_parser, run
from quarry.plans.daily_sales import refresh


def parser() -> argparse.ArgumentParser:
    p = base_parser("daily_sales", __doc__.splitlines()[0])
    p.add_argument("--input", required=True, help="folder of batch_date=<day> folders of CSV files")
    p.add_argument("--state", required=True, help="state folder of this job")
    p.add_argument("--output", required=True, help="folder of the published report")
    return p


def main(spark: SparkSession, args: argparse.Namespace) -> None:
    days = refresh(spark, args.input, args.state, args.output)
    print(f"batches taken: {', '.join(days) or 'none'}")


def console_main() -> int:
    return run(main, parser())


if __name__ == "__main__":
    sys.exit(console_main())
