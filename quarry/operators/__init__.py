"""Generic DataFrame -> DataFrame steps, parameterised by column names."""

from quarry.operators.aggregate import (
    group_mean,
    group_sum_product,
    mean_of,
    merge_totals,
    row_count,
    sum_product,
)
from quarry.operators.combine import inner_join, replicate, union_all
from quarry.operators.dedup import distinct_records
from quarry.operators.pairs import shared_baskets
from quarry.operators.sessions import sessionize
from quarry.operators.sketches import approx_distinct, approx_quantiles
from quarry.operators.time_window import trailing_window

__all__ = [
    "approx_distinct",
    "approx_quantiles",
    "distinct_records",
    "group_mean",
    "group_sum_product",
    "inner_join",
    "mean_of",
    "merge_totals",
    "replicate",
    "row_count",
    "sessionize",
    "shared_baskets",
    "sum_product",
    "trailing_window",
    "union_all",
]
