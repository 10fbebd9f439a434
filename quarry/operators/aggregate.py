"""Grouped aggregates: means, money totals, merging partial totals, row counts.

All of them plan as partial aggregation -> hash exchange -> final aggregation, so a hot key
(one country or area with a third of the rows) is combined on the map side before it
reaches the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.columns import AMOUNT, nan_to_null


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def mean_of(value: str | Column) -> Column:
    """Mean of the non-null, non-NaN values; null when there are none."""
    v = nan_to_null(value)
    return F.try_divide(F.sum(v), F.count(v))


def group_mean(df: DataFrame, keys: str | Sequence[str], value: str, alias: str,
               drop_null_keys: bool = True) -> DataFrame:
    """Mean of ``value`` per key; NaN counts as missing, null keys are left out by default."""
    keys = _keys(keys)
    if drop_null_keys:
        df = _drop_null_keys(df, keys)
    return df.groupBy(*keys).agg(mean_of(value).alias(alias))


def sum_product(left: str | Column, right: str | Column) -> Column:
    """Sum of left * right over rows where both are present; 0 when no row has both."""
    l = F.col(left) if isinstance(left, str) else left
    r = F.col(right) if isinstance(right, str) else right
    return F.coalesce(F.sum((l * r).cast(AMOUNT)), F.lit(0).cast(AMOUNT)).cast(AMOUNT)


def group_sum_product(df: DataFrame, keys: str | Sequence[str], left: str, right: str,
                      alias: str = "total_amount", drop_null_keys: bool = True) -> DataFrame:
    """Unrounded total of ``left * right`` per key (price times quantity per area)."""
    keys = _keys(keys)
    if drop_null_keys:
        df = _drop_null_keys(df, keys)
    return df.groupBy(*keys).agg(sum_product(left, right).alias(alias))


def merge_totals(partials: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Add partial totals (per batch, per day, per worker) into final totals per key.

    Because a sum of sums is the sum, the result does not depend on how the rows were split.
    """
    keys = _keys(keys)
    dtype = partials.schema[value].dataType
    total = F.sum(value)
    if isinstance(dtype, T.DecimalType):
        total = total.cast(AMOUNT)
    return partials.groupBy(*keys).agg(total.alias(value))


def row_count(df: DataFrame, alias: str = "n_rows") -> DataFrame:
    """One row holding the number of rows, repeats and rows with nulls included."""
    return df.agg(F.count(F.lit(1)).alias(alias))
