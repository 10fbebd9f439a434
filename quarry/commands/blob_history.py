"""Blob history: fold new inventory runs into the stored versions of every blob.

    python -m quarry.commands.blob_history --listing /data/blob_inventory.parquet \
        --history /data/blob_history

Runs that the history has are left out, so the same call can be repeated. After a failed call the
history is as it was.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry.commands.common import base_parser, run
from quarry.plans.blob_history import add_runs


def parser() -> argparse.ArgumentParser:
    p = base_parser("blob_history", __doc__.splitlines()[0])
    p.add_argument("--listing", required=True, help="inventory runs, as Parquet")
    p.add_argument("--history", required=True, help="folder of the stored history")
    return p


def main(spark: SparkSession, args: argparse.Namespace) -> None:
    days = add_runs(spark.read.parquet(args.listing), args.history)
    print(f"runs added: {', '.join(map(str, days)) or 'none'}")


def console_main() -> int:
    return run(main, parser())


if __name__ == "__main__":
    sys.exit(console_main())
