"""Approximate aggregates with bounded error.

Both sketches merge across tasks (partial aggregation), so they run in one pass with no
per-key sort and a hot key costs no more than others.

* ``approx_quantiles``: Greenwald-Khanna summaries (``percentile_approx``). With
  ``accuracy`` A the returned value's rank is within n / A of the exact rank.
* ``approx_distinct``: HyperLogLog++ (``approx_count_distinct``), relative standard
  deviation ``rsd``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank error n / 20000 = 0.005% of n, well inside a 0.1% tolerance.
DEFAULT_ACCURACY = 20_000
# 1% standard deviation: a 5% error bound is five standard deviations away.
DEFAULT_RSD = 0.01


def approx_quantiles(value: str | Column, fractions: Sequence[float],
                     accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of approximate quantiles of the non-null values, one per fraction.

    The quantile for fraction q is (approximately) the smallest value v with at least
    q * n values <= v, i.e. the value of rank ceil(q * n).
    """
    return F.percentile_approx(value, [float(q) for q in fractions], accuracy)


def approx_distinct(value: str | Column, rsd: float = DEFAULT_RSD) -> Column:
    """Approximate number of distinct non-null values."""
    return F.approx_count_distinct(value, rsd)
