"""Odd documents for the tests of the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits long"


@pytest.fixture(scope="session")
def odd(spark):
    """Small rows with nulls, empty and long texts, ties, repeats and a clashing column."""
    long = " ".join(f"word{i % 700} and\n\nso on." for i in range(6000))
    texts = ["Same text here, twice over.", "same TEXT here, twice over.", None, "", " \n ",
             "Été ÉTÉ", long, long + " end", "a b", "don't   stop\n\n now 🙂", "x" * 3000]
    rows = [(i, t, None if i % 4 == 0 else "en", "src0" if i % 2 else None, None, 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no key", "en", "s", 1, 7)], SCHEMA)
