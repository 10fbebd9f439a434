"""Language identification: a bidirectional gated recurrent network over the bytes of a text.

One layer reads the text forwards and one backwards. Each has a single gate, which decides both how
much of the old state a new one is made from and how much of it stays. The two states at a byte give
it a chance for each language, and a document's chances are the mean over its bytes. The network is
trained in numpy by backpropagation through time, on short windows of a bounded sample of documents.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: State values of each direction.
UNITS = 16
#: Bytes of a training window, and windows taken from a sampled document.
WINDOW, WINDOWS = 64, 4
#: Texts are read in blocks of so many bytes, side by side; each also reads ``MARGIN`` bytes on both
#: sides, from which its states build up. ``BLOCKS`` are read at once.
BLOCK, MARGIN, BLOCKS = 256, 24, 2048
#: The language of a text without letters.
UNDETERMINED = "und"

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """The languages it tells apart, and its weights. In every direction (0 and 1), ``byte_gate``
    and ``byte_new`` say what a byte adds, ``gate`` and ``new`` what the state does, and ``out``
    what it says about each language; ``bias`` is common to both."""

    languages: list[str]
    weights: Weights


def _step(w: Weights, way: int, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next states, and what the way back needs: twice the gate, the part of the old state in
    the new one, and the new one."""
    gate = w["byte_gate"][way].take(byte, axis=0)
    gate += state @ w["gate"][way]
    np.tanh(gate, out=gate)
    gate += 1
    old = state @ w["new"][way]
    new = old * gate
    new += w["byte_new"][way].take(byte, axis=0)
    np.tanh(new, out=new)
    following = new - state
    following *= gate
    following *= np.float32(0.5)
    following += state
    return following, gate, old, new


def _gradient(w: Weights, windows: np.ndarray, answers: np.ndarray) -> Weights:
    """Slope of the mean error over all bytes of ``windows`` (0 where a text has ended)."""
    count, steps = windows.shape
    states = np.zeros((2, steps + 1, count, UNITS), np.float32)
    kept = [[None] * steps for _ in range(2)]
    columns = np.stack([windows.T, windows.T[::-1]])
    for way in range(2):
        for at in range(steps):
            states[way, at + 1], *kept[way][at] = _step(w, way, states[way, at], columns[way, at])
    forward, backward = states[0, 1:], states[1, :0:-1]
    error = forward @ w["out"][0] + backward @ w["out"][1] + w["bias"]
    error = np.exp(error - error.max(axis=2, keepdims=True))
    error /= error.sum(axis=2, keepdims=True)
    error[:, np.arange(count), answers] -= 1
    error *= (windows.T > 0)[:, :, None] / np.float32(max(1, np.count_nonzero(windows)))
    slope = {name: np.zeros_like(value) for name, value in w.items()}
    slope["bias"] = error.sum(axis=(0, 1))
    for way, seen, errors in ((0, forward, error), (1, backward, error)):
        slope["out"][way] = np.tensordot(seen, errors, ([0, 1], [0, 1]))
    present = np.zeros((256, steps * count), np.float32)
    for way, errors in ((0, error), (1, error[::-1])):
        by_gate, by_new = np.empty((2, steps, count, UNITS), np.float32)
        pull = np.zeros((count, UNITS), np.float32)
        for at in range(steps - 1, -1, -1):
            pull += errors[at] @ w["out"][way].T
            state, (gate, old, new) = states[way, at], kept[way][at]
            of_new = pull * gate * np.float32(0.5) * (1 - new * new)
            of_gate = pull * (new - state) * np.float32(0.5) + of_new * old
            of_gate *= gate * (2 - gate)
            of_old = of_new * gate
            pull = pull * (1 - np.float32(0.5) * gate) + of_old @ w["new"][way].T \
                + of_gate @ w["gate"][way].T
            slope["new"][way] += state.T @ of_old
            slope["gate"][way] += state.T @ of_gate
            by_gate[at], by_new[at] = of_gate, of_new
        present[:] = 0
        present[columns[way].ravel(), np.arange(steps * count)] = 1
        slope["byte_gate"][way] = present @ by_gate.reshape(-1, UNITS)
        slope["byte_new"][way] = present @ by_new.reshape(-1, UNITS)
    return slope


def fit(windows: np.ndarray, answers: np.ndarray, languages: list[str], steps: int = 250,
        batch: int = 256, seed: int = 0) -> LanguageModel:
    """Train on ``windows`` (a row of bytes each) whose languages are ``answers`` (places in
    ``languages``). Every language has the same share of the batches."""
    draw, count = np.random.default_rng(seed), len(languages)

    def start(*shape: int) -> np.ndarray:
        return (draw.standard_normal(shape) / np.sqrt(UNITS)).astype(np.float32)

    w = {"byte_gate": start(2, 256, UNITS), "byte_new": start(2, 256, UNITS),
         "gate": start(2, UNITS, UNITS), "new": start(2, UNITS, UNITS),
         "out": start(2, UNITS, count), "bias": np.zeros(count, np.float32)}
    model = LanguageModel(languages, w)
    if count < 2:  # nothing to tell apart
        return model
    groups = [np.flatnonzero(answers == place) for place in range(count)]
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = np.array([draw.choice(groups[place]) for place in draw.integers(count, size=batch)])
        rate = 0.02 * (1 - step / (steps + 1))
        for name, slope in _gradient(w, windows[chosen], answers[chosen]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.01 * (slope ** 2 - square[name])
            w[name] -= (rate * (mean[name] / (1 - 0.9 ** step))
                        / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def chances(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """For each text, the chance of each language: the mean over all its bytes."""
    w, sums = model.weights, np.zeros((len(texts), len(model.languages)))
    sizes = np.array([len(text) for text in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]) + MARGIN
    joined = np.frombuffer(b"".join([bytes(MARGIN), *texts, bytes(BLOCK + MARGIN)]), np.uint8)
    blocks = -(-sizes // BLOCK)
    owners = np.repeat(np.arange(len(texts)), blocks)
    first = (np.arange(len(owners)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
    window = np.arange(-MARGIN, BLOCK + MARGIN)[:, None]
    for begin in range(0, len(owners), BLOCKS):
        owner = owners[begin:begin + BLOCKS]
        places = first[begin:begin + BLOCKS] + window
        within = (places >= 0) & (places < sizes[owner])
        read = np.where(within, joined[np.minimum(places + starts[owner], len(joined) - 1)], 0)
        said = np.empty((len(window), len(model.languages), len(owner)), np.float32)
        state = np.zeros((len(owner), UNITS), np.float32)
        for at in range(len(window)):
            state = _step(w, 0, state, read[at])[0]
            np.matmul(w["out"][0].T, state.T, out=said[at])
        state[:] = 0
        found = np.zeros((len(model.languages), len(owner)), np.float32)
        for at in range(len(window) - 1, MARGIN - 1, -1):
            state = _step(w, 1, state, read[at])[0]
            if at < MARGIN + BLOCK:
                chance = said[at] + w["out"][1].T @ state.T + w["bias"][:, None]
                np.exp(chance - chance.max(axis=0), out=chance)
                chance *= within[at] / chance.sum(axis=0)
                found += chance
        np.add.at(sums, owner, found.T)
    return sums / np.maximum(sizes, 1)[:, None]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = 2000, sample: int = 40_000) -> LanguageModel:
    """Fit to documents with a language: at most ``per_language`` of each, drawn by a hash of their
    key, and ``sample`` in all, so that the draw fits in one task. Of each, ``WINDOWS`` windows
    from all over the text are read; texts without letters are left out."""
    size = F.octet_length("text")
    windows = [F.substring("text", F.pmod(F.xxhash64("key", F.lit(i)), F.greatest(
        size - WINDOW, F.lit(0)) + 1).cast("int") + 1, F.lit(WINDOW)) for i in range(WINDOWS)]
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "windows"))
    # About twice as many documents as wanted are compared, however many there are. The counts are
    # broadcast, or all documents of a language would go to one task; the sample bounds their number.
    counts = docs.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count() \
        .orderBy(F.desc("count"), "lang").limit(sample)
    drawn = F.col("order") / 2.0 ** 64 + 0.5 <= 2 * per_language / F.col("count")
    rows = docs.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()) \
        .select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).cast("binary")
                .alias("text")) \
        .select("lang", F.xxhash64("key").alias("order"), F.array(*windows).alias("windows")) \
        .join(F.broadcast(counts), "lang").where(drawn) \
        .withColumn("place", place).where(F.col("place") <= per_language) \
        .orderBy("place", "lang").limit(sample).select("lang", "windows")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn = pd.concat([pd.DataFrame(columns=["lang", "windows"]), *batches])
        languages = sorted(set(drawn["lang"]))
        answers = np.repeat(np.searchsorted(languages, list(drawn["lang"])), WINDOWS)
        read = b"".join(bytes(window).ljust(WINDOW, b"\0")
                        for found in drawn["windows"] for window in found)
        model = fit(np.frombuffer(read, np.uint8).reshape(-1, WINDOW), answers, languages)
        file = io.BytesIO()
        np.savez(file, **model.weights)
        yield pd.DataFrame({"languages": [languages], "weights": [file.getvalue()]})

    # The sample is one partition, and the network is trained where it lies.
    found = rows.mapInPandas(fitted, "languages array<string>, weights binary").first()
    return LanguageModel(found.languages, dict(np.load(io.BytesIO(found.weights)))) if found \
        else LanguageModel([], {})


def predicted(text: str | Column, model: LanguageModel) -> Column:
    """STRUCT of the most likely ``lang`` of a text and its ``score``, from 0 to 1. A null text, or
    one without letters, has language ``UNDETERMINED`` and score 0, as has every text if the
    model knows no language."""
    @F.pandas_udf("lang string, score double")
    def guessed(texts: pd.Series) -> pd.DataFrame:
        found = chances(list(texts), model)
        best = found.argmax(axis=1)
        return pd.DataFrame({"lang": np.array(model.languages, object)[best],
                             "score": found[np.arange(len(best)), best].clip(0, 1).round(6)})

    text = F.col(text) if isinstance(text, str) else text
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(readable, guessed(F.when(readable, text).otherwise("").cast("binary"))) \
        .otherwise(nothing)
