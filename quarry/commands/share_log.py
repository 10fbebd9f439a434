"""Shared log: add new access log records to a copy without signatures, users and addresses.

    LOG_SHARE_SECRET=... python -m quarry.commands.share_log --input /landing/logs \
        --state /data/state/shared_log --output /data/shared_log

The secret makes the pseudonyms; keep it, since another one gives others. It is never written out.
The state folder remembers the files taken. After a failed run, the same command goes on where that
one stopped.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from quarry import schemas
from quarry.commands.common import base_parser, run
from quarry.streaming.shared_log import run_shared_log_stream
from quarry.streaming.sources import DEFAULT_MAX_FILES_PER_TRIGGER, file_stream

SECRET_VARIABLE = "LOG_SHARE_SECRET"


def parser() -> argparse.ArgumentParser:
    p = base_parser("share_log", __doc__.splitlines()[0])
    p.add_argument("--input", required=True, help="folder in which Parquet log files land")
    p.add_argument("--state", required=True, help="state folder of this job")
    p.add_argument("--output", required=True, help="folder of the shared log")
    return p


def main(spark: SparkSession, args: argparse.Namespace) -> None:
    secret = os.environ.get(SECRET_VARIABLE)
    if not secret:
        raise ValueError(f"set {SECRET_VARIABLE} to the secret for the pseudonyms")
    logs = file_stream(spark, args.input, schemas.BLOB_LOGS,
                       max_files_per_trigger=DEFAULT_MAX_FILES_PER_TRIGGER)
    run_shared_log_stream(logs, secret, args.output, f"{args.state.rstrip('/')}/checkpoint")


def console_main() -> int:
    return run(main, parser())


if __name__ == "__main__":
    sys.exit(console_main())
