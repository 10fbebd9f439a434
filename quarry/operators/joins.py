"""Left joins that stay even when few keys hold most of the rows.

A join sends all rows of a key to one task. Here the busiest keys are each spread over many tasks,
and what is joined to them is repeated as often. Their number is fixed, so the list of them is small
enough to broadcast whatever the input, and no other key can hold more than a thousandth of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSIEST_KEYS = 1000
SHARES = 64


def spread_left_join(rows: DataFrame, details: DataFrame, keys: Sequence[str],
                     counted: DataFrame | None = None) -> DataFrame:
    """``rows`` with the columns of ``details``, which has one row per key at most.

    Rows with a null key stay, without details. ``counted`` has the keys of ``rows`` about as often
    as they do, for where ``rows`` is costly to compute twice.
    """
    keys = list(keys)
    busiest = (rows if counted is None else counted).dropna(subset=keys).groupBy(*keys).count() \
        .orderBy(F.desc("count"), *keys).limit(BUSIEST_KEYS) \
        .select(*keys, F.lit(SHARES).alias("_shares"))
    # Null keys match nothing, so they can go anywhere.
    missing = F.greatest(*[F.col(key).isNull() for key in keys], F.lit(False))
    shares = F.when(missing, SHARES).otherwise(F.coalesce("_shares", F.lit(1)))
    spread = rows.join(F.broadcast(busiest), keys, "left") \
        .withColumn("_share", F.pmod(F.xxhash64(*rows.columns), shares).cast("int"))
    repeated = details.join(F.broadcast(busiest), keys, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1)))
    return spread.drop("_shares").join(repeated.drop("_shares"), [*keys, "_share"], "left") \
        .select(*rows.columns, *[name for name in details.columns if name not in keys])


def as_of_join(events: DataFrame, states: DataFrame, keys: Sequence[str], time: str,
               state: Sequence[str], counted: DataFrame | None = None) -> DataFrame:
    """Each event with the newest state of its key that began no later than the event's ``time``.

    ``state`` names the columns to add, first the one that says when a state began. Of states that
    began together, the one with the greatest other columns counts. Events before the first state
    get nulls. The states of one key are held together, so they should be few, such as one a day.
    """
    known = states.groupBy(*keys).agg(F.collect_set(F.struct(*state)).alias("_states"))
    began = F.filter("_states", lambda one: one[state[0]] <= F.col(time))
    return spread_left_join(events, known, keys, counted) \
        .withColumn("_state", F.array_max(began)) \
        .select(*events.columns, *[F.col("_state")[name].alias(name) for name in state])
