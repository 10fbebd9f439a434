"""Quality classifier: an ordinal regression on graded ratings of texts.

A text's score is the sum of the weights of its features, which are hashed: its words, their
stems, and bands of how repetitive, shouted or cluttered it is. Ordered thresholds cut the line
of scores into grades, so the same weights give the chance of every grade or better.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
TOKEN = re.compile(r"\w+|[^\w\s]")
STEM = 5
REMEMBERED = 200_000


def features(text: str | None) -> set[str]:
    """Features of a text, each once; a null text has those of an empty one."""
    text = text or ""
    tokens = TOKEN.findall(text)
    distinct = set(tokens)
    words = {t.lower() for t in distinct}
    count = max(1, len(tokens))
    letters = max(1, len(text))
    marks = sum(map(text.count, "!|%#*&$~^"))
    upper = sum(1 for t in distinct if len(t) > 1 and t.isupper())
    return words | {f"{w[:STEM]}*" for w in words if len(w) > STEM} | {
        f"distinct {min(6, 10 * len(distinct) // count)} {min(4, count.bit_length() // 2)}",
        f"marks {min(5, 50 * marks // letters)}",
        f"upper {5 * upper // max(1, len(distinct))}"}


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


def _rises(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class GradeModel:
    """Weights of the hashed features that count, and the thresholds between grades 0, 1, ..."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chance of grade 1 or better, of 2 or better, and so on."""
        return _rises(np.asarray(scores)[:, None] - np.array(self.thresholds)[None, :])


def fit_grades(buckets: list[np.ndarray], grades: np.ndarray, levels: int, kept: int = 1024,
               steps: int = 400) -> GradeModel:
    """Fit the regression to rated texts, given as the buckets of their features.

    The ``kept`` features whose texts' mean grade differs most from the overall mean, for the
    number of those texts, get a weight. Without ratings, or with one grade only, every text
    gets the best grade.
    """
    if len(set(grades.tolist())) < 2:
        return GradeModel({}, (-5.0,) * (levels - 1))
    seen, off, average = np.zeros(BUCKETS), np.zeros(BUCKETS), grades.mean()
    for found, given in zip(buckets, grades, strict=True):  # no text has a bucket twice
        seen[found] += 1
        off[found] += given - average
    strength = np.abs(off) / (np.sqrt(np.maximum(seen, 1)) * grades.std())
    strength[seen < 3] = 0
    chosen = np.argsort(-strength, kind="stable")[:kept]
    chosen = chosen[strength[chosen] > 3]
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(buckets), len(chosen)), np.float32)
    for row, found in zip(x, buckets, strict=True):
        places = column[found]
        row[places[places >= 0]] = 1

    # Thresholds at the observed shares of the grades, then gradient steps scaled by each
    # parameter's own history (Adam), with a small pull of the weights to zero.
    below = np.clip([(grades <= k).mean() for k in range(levels - 1)], 1e-4, 1 - 1e-4)
    values = np.concatenate([np.zeros(len(chosen)), np.log(below / (1 - below))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, cuts = values[:len(chosen)], values[len(chosen):]
        bounds = np.concatenate([[-np.inf], cuts, [np.inf]])
        scores = (x @ weights.astype(np.float32)).astype(np.float64)
        upper, lower = _rises(bounds[grades + 1] - scores), _rises(bounds[grades] - scores)
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.zeros(levels + 1)
        np.add.at(slope, grades + 1, upper * (1 - upper) / chance)
        np.add.at(slope, grades, -lower * (1 - lower) / chance)
        pull = x.T @ (1 - upper - lower).astype(np.float32)
        gradient = np.concatenate([pull / len(x) + 1e-4 * weights,
                                   -slope[1:-1] / len(x)])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values = values - 0.05 * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        values[len(chosen):] = np.maximum.accumulate(
            values[len(chosen):] + np.arange(levels - 1) * 1e-3)
    return GradeModel(dict(zip(chosen.tolist(), values[:len(chosen)].tolist(), strict=True)),
                      tuple(values[len(chosen):].tolist()))


def train(docs: DataFrame, ratings: DataFrame, levels: int, sample: int = 10_000,
          text: str = "text", key: str = "doc_id") -> GradeModel:
    """Fit to at most ``sample`` rated rows of ``docs``, drawn by a hash of their key.

    ``ratings`` has ``key`` and ``grade`` (0 to ``levels`` - 1); rows without either are left
    out. The bound keeps the draw small enough for the driver; scoring covers every row.
    """
    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(sorted({bucket(f) for f in features(t)}), np.int32)
                          for t in texts], dtype=object)

    drawn = ratings.select(key, "grade").dropna().orderBy(F.xxhash64(key), key).limit(sample)
    rated = docs.select(key, text).join(F.broadcast(drawn), key) \
        .select(F.col(key), "grade", hashed(F.col(text)).alias("buckets")).toPandas() \
        .sort_values(key)
    return fit_grades(list(rated["buckets"]), rated["grade"].to_numpy(np.int64), levels)


def grade(text: str | Column, model: GradeModel) -> Column:
    """STRUCT of ``expected`` grade and ``tail``, the chance of the best grade."""
    known: dict[str, float] = {}

    @F.pandas_udf("expected double, tail double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        scores = []
        for value in texts:
            score = 0.0
            for feature in features(value):
                weight = known.get(feature)
                if weight is None:
                    weight = model.weights.get(bucket(feature), 0.0)
                    if len(known) < REMEMBERED:
                        known[feature] = weight
                score += weight
            scores.append(score)
        tails = model.tails(np.array(scores, dtype=float))
        return pd.DataFrame({"expected": tails.sum(axis=1), "tail": tails[:, -1]})

    return graded(text)
