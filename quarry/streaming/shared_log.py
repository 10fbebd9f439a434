"""A copy of the access log that is fit to share, kept current as records arrive.

Addresses lose their query text, which holds access signatures. Users and caller addresses become
pseudonyms: keyed digests (HMAC-SHA-256), which nobody can find again by trying all addresses
without the secret.

The digests are made in Python. As part of a Spark expression the secret would be written to plans
and event logs; here it only travels inside the serialised function.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.functions.columns import caller_address
from quarry.streaming.sources import run_to_end

ADDRESSES = ["uri", "source_uri", "destination_uri", "referrer_header"]


def shareable(logs: DataFrame, secret: str) -> DataFrame:
    """The log records without query text, and with pseudonyms of users and callers."""
    if not secret:
        raise ValueError("pseudonyms need a secret that is not empty")
    key = secret.encode()

    @F.pandas_udf("string")
    def pseudonym(values: pd.Series) -> pd.Series:
        known = {value: hmac.digest(key, value.encode(), "sha256").hex()
                 for value in values.dropna().unique()}
        return values.map(known).astype(object).where(values.notna(), None)

    return logs.withColumns(
        {name: F.substring_index(name, "?", 1) for name in ADDRESSES}
        | {"requester_upn": pseudonym("requester_upn"),
           "caller_ip_address": pseudonym(caller_address())})


def run_shared_log_stream(logs: DataFrame, secret: str, out_dir: str, checkpoint_dir: str) -> None:
    """Add every log record that no earlier run took to the shared copy, as Parquet."""
    run_to_end(shareable(logs, secret).writeStream.format("parquet")
               .option("checkpointLocation", checkpoint_dir)
               .trigger(availableNow=True).start(out_dir))


def read_shared_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The shared records (committed files only)."""
    return spark.read.schema(schemas.BLOB_LOGS).parquet(out_dir)
