"""Column expressions shared by the reports; all are built-in Spark functions (JVM-side)."""

from quarry.functions.columns import (
    as_text,
    caller_address,
    hour_start,
    is_failed_status,
    line_amount,
    nan_to_null,
    object_key_part,
    record_fingerprint,
    round_half_even,
    status_class,
    utc_date,
)

__all__ = [
    "as_text",
    "caller_address",
    "hour_start",
    "is_failed_status",
    "line_amount",
    "nan_to_null",
    "object_key_part",
    "record_fingerprint",
    "round_half_even",
    "status_class",
    "utc_date",
]
