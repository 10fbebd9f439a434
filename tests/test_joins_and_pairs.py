"""Joins by key, and items that share baskets."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from quarry.operators import inner_join, shared_baskets
from quarry.plans.orders import bought_together


def test_inner_join_keeps_keys_once(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k long, x string")
    right = spark.createDataFrame([(1, 10), (1, 11), (None, 12), (3, 13)], "k long, y long")
    got = inner_join(left, right, ["k"])
    assert got.columns == ["k", "x", "y"]
    assert sorted(map(tuple, got.collect())) == [(1, "a", 10), (1, "a", 11), (1, "b", 10), (1, "b", 11)]
    with pytest.raises(ValueError, match="x"):
        inner_join(left, left, ["k"])


@pytest.mark.parametrize("block", [3, 256])
def test_pairs_of_a_basket_that_holds_most_items(spark, block):
    rows = [(0, i) for i in range(40)] + [(b, i) for b in range(1, 9) for i in range(b, 40, 2 * b)]
    table = spark.createDataFrame([*rows, *rows[:9], (None, 1), (3, None)], "basket long, item long")
    want = Counter(pair for b in range(9)
                   for pair in combinations(sorted(i for of, i in rows if of == b), 2))
    got = shared_baskets(table, "basket", "item", block).collect()
    assert {(r.item, r.other): r.together for r in got} == want and len(got) == len(want)


def test_refunds_and_ties(spark):
    # Made-up lines: order 2 returns item 8, and item 9 is always bought alone.
    lines = spark.createDataFrame(
        [(1, 7, 1), (1, 8, None), (1, 6, 2), (2, 7, 1), (2, 8, -1), (3, 9, 1), (3, 9, 1)],
        "id long, item_id long, quantity long")
    got = sorted(map(tuple, bought_together(lines, k=1).collect()))
    assert got == [(6, 7, 1, 1, 1), (7, 6, 1, 2, 1), (8, 6, 1, 1, 1)]
