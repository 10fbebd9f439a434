"""Joins with hot keys, null keys and ties, against plain Python. All rows are made up."""

from __future__ import annotations

from quarry.operators import joins


def test_hot_and_null_keys_keep_every_row(spark, monkeypatch):
    monkeypatch.setattr(joins, "BUSIEST_KEYS", 2)
    keys = ["hot"] * 300 + ["warm"] * 20 + ["a", "b", "c"] + [None] * 30
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    details = spark.createDataFrame([("hot", 1), ("a", 2), ("c", None), (None, 9), ("unused", 3)],
                                    "key string, size int")
    got = joins.spread_left_join(rows, details, ["key"])
    assert got.columns == ["id", "key", "size"]
    sizes = {"hot": 1, "a": 2}
    assert sorted(map(tuple, got.collect())) == [(i, key, sizes.get(key))
                                                 for i, key in enumerate(keys)]
    assert joins.spread_left_join(rows.limit(0), details, ["key"]).count() == 0
    assert joins.spread_left_join(rows, details.limit(0), ["key"]).where("size is null").count() \
        == len(keys)


def test_as_of_join_takes_the_newest_state(spark):
    events = [(key, time) for key in ("x", "y", None) for time in range(8) for _ in range(3)]
    states = [("x", 2, "a"), ("x", 2, "b"), ("x", 5, "a"), ("x", 2, "b"), ("y", 7, None),
              ("y", None, "z"), (None, 0, "n")]
    got = joins.as_of_join(spark.createDataFrame(events, "key string, time int"),
                           spark.createDataFrame(states, "key string, since int, name string"),
                           ["key"], "time", ["since", "name"])

    def state(key, time):
        known = [(since, name or "") for k, since, name in states
                 if k == key and key is not None and since is not None and since <= time]
        since, name = max(known, default=(None, None))
        return since, name or None

    assert sorted(map(str, map(tuple, got.collect()))) == sorted(
        str((key, time, *state(key, time))) for key, time in events)
