"""Language identification: its slopes, its accuracy on held-out documents, and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import jobs, language_id
from tests.conftest import data_dir


def test_backpropagation_follows_the_error():
    draw = np.random.default_rng(2)
    windows = draw.integers(1, 256, (5, 12)).astype(np.uint8)
    windows[2, 7:] = 0  # a text that ends early
    answers = draw.integers(0, 3, 5)
    w = language_id.fit(windows, answers, ["a", "b", "c"], steps=0).weights
    model = language_id.LanguageModel(["a", "b", "c"], w)

    def error():
        """Mean error over all bytes, from the two directions read one byte at a time."""
        total = 0.0
        for window, answer in zip(windows, answers, strict=True):
            text = window[window > 0]
            states = []
            for way, order in ((0, window), (1, window[::-1])):
                state, seen = np.zeros((1, language_id.UNITS), np.float32), []
                for byte in order:
                    state = language_id._step(w, way, state, np.array([byte]))[0]
                    seen.append(state[0].astype(float))
                states.append(seen if way == 0 else seen[::-1])
            for forward, backward, _ in zip(*states, text):
                said = forward @ w["out"][0] + backward @ w["out"][1] + w["bias"]
                total += np.log(np.exp(said).sum()) - said[answer]
        return total / np.count_nonzero(windows)

    slope = language_id._gradient(w, windows, answers)
    for name, value in model.weights.items():
        flat, step = value.reshape(-1), 1e-2
        for place in np.argsort(-np.abs(slope[name].reshape(-1)))[:3]:
            before = flat[place]
            flat[place] = before + step
            higher = error()
            flat[place] = before - step
            lower = error()
            flat[place] = before
            assert np.isclose((higher - lower) / (2 * step), slope[name].reshape(-1)[place],
                              rtol=0.03, atol=1e-4)


def test_held_out_accuracy(spark):
    tables = data_dir("sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    guesses = jobs.document_languages(spark, tables).join(docs.select("doc_id", "lang"), "doc_id")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert guesses.where("held_out").select(right).first()[0] > 0.96
    assert guesses.where("score < 0 or score > 1").isEmpty() and guesses.count() == docs.count()


def test_odd_texts(odd):
    model = language_id.train(odd)
    texts = odd.select("text", language_id.predicted("text", model).alias("p")).collect()
    assert {(r.p.lang, r.p.score) for r in texts if not (r.text or "").strip()} == {("und", 0.0)}
    assert {r.p.lang for r in texts if (r.text or "").strip()} == {"en"}
    empty = language_id.train(odd.limit(0))
    assert {r.p.lang for r in odd.select(language_id.predicted("text", empty).alias("p")).collect()} \
        == {"und"}


def test_long_texts_do_not_depend_on_their_neighbours():
    w = language_id.fit(np.ones((2, 4), np.uint8), np.array([0, 1]), ["a", "b"], steps=0)
    texts = [b"one", b"some words " * 400, b"", b"x" * 256]
    together = language_id.chances(texts, w)
    for text, found in zip(texts, together, strict=True):
        assert np.allclose(language_id.chances([text], w)[0], found, atol=1e-5)
        assert np.isclose(found.sum(), bool(text), atol=1e-4)
