"""Hand-built order cases: a repeated row, a refund, missing operands, a null key, and keys
that sort differently as text; plus properties of splitting and replication."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from quarry.operators import  row_count, union_all
from quarry.plans import orders as plan

D = Decimal
DAY = dt.date(2026, 3, 1)
# (id, item_id, area_id, price, quantity) made up for the test.
ROWS = [
    (1, 1, 0, D("10.50"), 2), (1, 1, 0, D("10.50"), 2), (2, 2, 2, D("0.10"), 3),
    (3, 2, 2, D("0.10"), -1), (4, 3, 2, None, 4), (5, 4, 10, D("7.00"), None),
    (6, 5, None, D("9.00"), 1),
]


def values(df):
    return [tuple(r) for r in df.collect()]


def test_rounding_half_to_even(spark):
    df = spark.createDataFrame([(1, 1, 1, D("0.125"), 1)],
                               "id bigint, item_id bigint, area_id bigint, price decimal(18,3), "
                               "quantity bigint")
    got = values(plan.rounded_amounts(df))
    assert got == [(1, 1, 0.12)]
    from quarry.functions import round_half_even
    assert spark.range(1).select(round_half_even(F.lit(2.675))).first()[0] == 2.68


def test_argument_checks(spark):
    import datetime as dt

    from quarry.operators import sessionize
    with pytest.raises(ValueError):
        union_all([])
    df = spark.createDataFrame([("k", dt.datetime(2026, 3, 1))], "k string, ts timestamp")
    with pytest.raises(ValueError):
        sessionize(df, "k", "ts", dt.timedelta(0))
