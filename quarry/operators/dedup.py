"""Removing exact repeats of records.

Log records can arrive twice. A repeat equals its original in every column (nulls equal to
nulls), so deduplication must compare whole records. When a report needs only a few columns,
``distinct_records`` groups on a 128-bit digest of the whole record and carries just the
needed columns through the shuffle, instead of moving every wide column of every record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import record_fingerprint

DIGEST_COLUMNS = ["_digest_a", "_digest_b"]


def distinct_records(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct record.

    With ``keep`` the result has only those columns (still one row per distinct *whole*
    record, so two records that differ only in dropped columns both stay).
    """
    if keep is None:
        return df.dropDuplicates()
    digested = df.select(*record_fingerprint(df), *[F.col(c) for c in keep])
    # Group on the digest *and* the kept columns (which the digest determines) with no
    # aggregate functions: a hash aggregate with map-side combining, no sort.
    return digested.distinct().drop(*DIGEST_COLUMNS)
