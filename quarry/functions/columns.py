"""Scalar column expressions.

Everything here compiles to Catalyst expressions, so it stays inside whole-stage codegen;
nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money columns: DECIMAL(18,2) prices times BIGINT quantities, summed without loss.
AMOUNT = T.DecimalType(38, 2)

# The fraction is optional when parsing and always written with six digits.
MICROS_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
MICROS_TIMESTAMP_NTZ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so means and sums skip it the way missing values are skipped."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def line_amount(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity, exact to the cent; null when either side is null."""
    return (_col(price) * _col(quantity)).cast(AMOUNT)


def round_half_even(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` places with ties going to the even digit (banker's rounding)."""
    return F.bround(_col(c), scale)


def as_text(c: str | Column) -> Column:
    """A key rendered as text, for joining keys that arrive with different types."""
    return _col(c).cast("string")


def caller_address(c: str | Column = "caller_ip_address") -> Column:
    """The caller's address: everything before the last ':' (the port), or the whole value."""
    return F.regexp_replace(_col(c), r":[^:]*$", "")


def is_failed_status(c: str | Column = "status_code") -> Column:
    """A request failed when its HTTP status is a 4xx or 5xx code."""
    c = _col(c)
    return c.startswith("4") | c.startswith("5")


def status_class(c: str | Column = "status_code") -> Column:
    """'2xx', '3xx', '4xx' or '5xx' from the status text; 'other' for anything else or null."""
    first = F.substring(_col(c), 1, 1)
    return (F.when(first.isin("2", "3", "4", "5"), F.concat(first, F.lit("xx")))
            .otherwise(F.lit("other")))


def object_key_part(c: str | Column, index: int) -> Column:
    """Part ``index`` (1-based) of a '/account/container/blob' key, null when it is absent."""
    parts = F.split(F.regexp_replace(_col(c), r"^/", ""), "/")
    part = F.get(parts, index - 1)
    return F.when(part != "", part)


def utc_date(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC clock hour holding the instant."""
    return F.window(_col(ts), "1 hour").start


def record_fingerprint(df: DataFrame) -> list[Column]:
    """A 128-bit digest of a whole record, as two BIGINT columns ``_digest_a``, ``_digest_b``.

    Each column contributes its null flag and its value, in column order, so a null and an
    empty string differ and values cannot shift between columns. Two 64-bit xxHash chains
    with different seeds give 128 bits: among 10^12 distinct records the expected number of
    colliding pairs is about 10^-15. Negative zero is folded into zero, so equal numbers
    digest equally. Grouping on two longs lets a shuffle move 16 bytes per record instead of
    every column of a wide record, and the digest is computed in generated code.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        parts += [F.isnull(c), c]
    return [F.xxhash64(*parts).alias("_digest_a"),
            F.xxhash64(F.lit("second digest"), *parts).alias("_digest_b")]
