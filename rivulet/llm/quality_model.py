"""Grade documents with an ordinal regression on hashed text.

Ratings are grades 0, 1, 2, ... A cumulative-link (proportional odds) model shares one
weight for each hashed text feature among all grades and parts them by ordered thresholds:
P(grade > j) = sigmoid(score - threshold j). It gives the expected grade and the
probability of each tail, by which documents are selected.

Features are present or absent: words, their first four letters, their last two characters,
and coarse shares of capitals and of distinct words. The model is fitted on a seeded sample
of at most ``SAMPLE`` rated documents and is ``2 ** BITS`` numbers large at any input size.

Null text has no features and is scored by the thresholds alone. Ratings without a
document or grade are left out; with no ratings, every document gets the middle of the scale.
Repeated rows get equal grades. Columns of the input pass through unchanged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 8000
BITS = 20
STEPS = 120
RATE = 0.1
MIN_DOCUMENTS = 10
PENALTY = 8.0  # of squared weights, against the likelihood of the whole sample
MAX_CACHED = 400_000
PART = 1 << 18


def features(text: str | None) -> set[str]:
    """The features of one text, each tagged by its kind in the first character."""
    terms = (text or "").split()
    if not terms:
        return set()
    distinct = set(terms)
    capitals = sum(map(str.isupper, distinct))
    lower = {t.lower() for t in distinct}
    return {"w" + t for t in lower} | {"p" + t[:4] for t in lower} | {"s" + t[-2:] for t in lower} | {
        f"u{10 * capitals // len(distinct)}", f"d{10 * len(distinct) // len(terms)}"}


def _index(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) & ((1 << BITS) - 1)


class _Weights(dict):
    """Weight of each feature by name, looked up by hash when first met."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, feature: str) -> float:
        if len(self) >= MAX_CACHED:
            self.clear()
        self[feature] = found = float(self.weights[_index(feature)])
        return found


def _hashed(texts: pd.Series) -> pd.Series:
    return pd.Series([np.fromiter({_index(f) for f in features(t)}, np.int32).tobytes() for t in texts], dtype=object)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(hashed: list[np.ndarray], grades: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ``top`` ordered thresholds, by full-batch gradient steps (Adam)."""
    sizes = np.array([len(h) for h in hashed])
    flat = np.concatenate([*hashed, np.zeros(0, np.int32)])
    common = np.bincount(flat, minlength=1 << BITS) >= MIN_DOCUMENTS
    used, kept = np.flatnonzero(common), common[flat]
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[kept]
    columns = (np.cumsum(common) - 1).astype(np.int32)[flat[kept]]
    n, weights = len(grades), np.zeros(len(used))
    parts = [slice(at, at + PART) for at in range(0, len(rows), PART)]

    def summed(to: np.ndarray, values: np.ndarray, by: np.ndarray, size: int) -> np.ndarray:
        """Sum of ``values[by]`` for each of ``to``; in parts, as whole copies would fill the memory."""
        return sum((np.bincount(to[p], values[by[p]], size) for p in parts), np.zeros(size))

    # Thresholds are a first one and positive gaps, so they stay in order.
    values = np.concatenate([weights, [-1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, gaps = values[: len(used)], np.exp(values[len(used) + 1:])
        thresholds = values[len(used)] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = summed(rows, weights, columns, n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above = 1 - _sigmoid(edges[grades] - score)        # P(grade >= own)
        beyond = 1 - _sigmoid(edges[grades + 1] - score)   # P(grade > own)
        # Slopes of the log likelihood by the lower and the upper threshold.
        chance = np.maximum(above - beyond, 1e-9)
        lower, upper = above * (1 - above) / chance, beyond * (1 - beyond) / chance
        by_score = (lower - upper) / n
        by_threshold = (np.bincount(grades, upper, top + 1)[:top] - np.bincount(grades, lower, top + 1)[1:]) / n
        tails = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate([summed(columns, by_score, rows, len(used)) - PENALTY / n * weights,
                                [tails[0]], tails[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + RATE * (1 - step / (STEPS + 1)) * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    full = np.zeros(1 << BITS, np.float32)
    full[used] = values[: len(used)]
    return full, values[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(values[len(used) + 1:]))])


def fit_on(docs: DataFrame, ratings: DataFrame, top: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Fit on a sample of ``ratings`` (doc_id, grade from 0 to ``top``) and their documents."""
    valid = ratings.where(F.col("doc_id").isNotNull() & F.col("grade").between(0, top))
    chosen = valid.select("doc_id", "grade").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "grade").limit(SAMPLE)
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", F.pandas_udf(_hashed, "binary")("text").alias("h"))
    rows = sorted((r.grade, bytes(r.h)) for r in rated.limit(2 * SAMPLE).collect())
    if not rows:
        return np.zeros(1 << BITS, np.float32), np.linspace(-1, 1, top) if top > 1 else np.zeros(1)
    return fit([np.frombuffer(h, np.int32) for _, h in rows], np.array([g for g, _ in rows]), top)


def grader(weights: np.ndarray, thresholds: np.ndarray) -> Column:
    """Column of P(grade > j) for each threshold j, from the column ``text``."""

    @F.pandas_udf("array<double>")
    def tails(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _Weights(weights)
        for batch in texts:
            scores = np.array([sum(map(known.__getitem__, features(t))) for t in batch], float)
            yield pd.Series(list(_sigmoid(scores[:, None] - thresholds[None, :])), dtype=object)

    return tails("text")


def graded(docs: DataFrame, ratings: DataFrame, top: int = 2, least: float = 0.6) -> DataFrame:
    """``docs`` with ``_tails``, ``_grade`` (expected) and ``_selected`` (P(top grade) >= ``least``)."""
    weights, thresholds = fit_on(docs, ratings, top)
    return (docs.withColumn("_tails", grader(weights, thresholds))
            .withColumn("_grade", F.aggregate("_tails", F.lit(0.0), lambda a, x: a + x))
            .withColumn("_selected", F.get("_tails", F.lit(top - 1)) >= least))


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from labels (doc_id, quality, toxic): 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
