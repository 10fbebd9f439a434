"""Stacking tables and enlarging them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Stack tables, keeping duplicates; columns match by name, missing ones become null."""
    frames = list(dfs)
    if not frames:
        raise ValueError("union_all needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def replicate(df: DataFrame, n: int) -> DataFrame:
    """Every row ``n`` times, columns unchanged; ``n`` of 1 or less returns ``df`` itself.

    Each input partition produces its own copies (a generator, not a join), so the work is
    spread the same way as the input and no row is shipped between tasks.
    """
    if n <= 1:
        return df
    copy = "_replicate_copy"
    return (df.withColumn(copy, F.explode(F.sequence(F.lit(1), F.lit(int(n)))))
            .drop(copy))


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of two tables that agree in ``keys``, each key kept once, then the other columns of
    ``left`` and of ``right``.

    Null keys match nothing, and repeated keys give every combination. Another column that both
    tables have is refused, as its name would stand for two.
    """
    clash = sorted(set(left.columns) & set(right.columns) - set(keys))
    if clash:
        raise ValueError(f"both tables have columns {clash}")
    return left.join(right, list(keys))
