"""The clean ratings table: spellings, rejected rows and the command. All ratings are made up."""

from __future__ import annotations

import datetime as dt
from quarry.plans.clean_ratings import clean
from tests.conftest import data_dir, rows_of
from tests.test_commands import run

AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def rating(number, country, category="Museum", value=3.0):
    return (number, "Site", country, category, value, 10, AT)


RATINGS = [
    rating(1, "Perú"), rating(1, "　PERÚ\n"), rating(1, "PERÚ", value=None),
    rating(2, "Peru"), rating(3, " \t "), rating(3, None), rating(3, ""),
    rating(4, "chad", value=float("nan")), rating(5, "Chad", value=5.1), rating(6, "chad", "MUSEUM"),
    rating(7, "Chad  A", value=1.0), rating(7, "Chad A", value=0.9)]


def test_cleaning_again_changes_nothing(spark):
    once = clean(spark.read.parquet(f"{data_dir('odd')}/tourism_ratings.parquet")).cache()
    assert rows_of(map(tuple, clean(once).collect())) == rows_of(map(tuple, once.collect()))
    assert clean(once.limit(0)).count() == 0
