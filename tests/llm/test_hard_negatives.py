"""Hard negatives against a comparison of all vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def expected(rows, anchors):
    known = {}
    for vec_id, label, vector, _ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            known[vec_id] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for a in sorted(anchors & set(known)):
        def score(i):
            return sum(x * y for x, y in zip(known[a][1], known[i][1]))

        order = sorted(set(known) - {a}, key=lambda i: (-score(i), i))
        for p in [i for i in order if known[i][0] == known[a][0]][:5]:
            good = [n for n in order if known[n][0] != known[a][0] and 30 * score(p) <= 100 * score(n) <= 90 * score(p)]
            out += [(a, p, r, n, score(p), score(n)) for r, n in enumerate(good[:10], 1)]
    return sorted(out)


def found(spark, rows, anchors):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(map(tuple, H.hard_negatives(vectors, F.col("vec_id").isin(*anchors)).collect()))


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK", 9)  # several blocks
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.1) for _ in range(20)] for _ in range(6)]
    rows = []
    for i in range(700):
        centre = rng.choice(centres)
        vector = [float(np.float32(x + rng.gauss(0, 0.05))) for x in centre]
        rows.append((i, centres.index(centre) if rng.random() < 0.8 else rng.randrange(6), vector, "x"))
    rows += [(1000 + i, i % 3, rows[5][2], "same vector") for i in range(150)]
    rows += [(2000, None, rows[0][2], ""), (2001, 1, None, ""), (None, 1, rows[0][2], ""), (2002, 1, [math.nan, *rows[0][2][1:]], ""),
             (2003, 1, [None, *rows[0][2][1:]], ""), (2004, 1, [math.inf], ""), (2005, 1, [], ""), (2006, 2, rows[8][2][:7], ""), (2007, 2, [0.0] * 20, "")]
    anchors = {*range(0, 700, 25), 1000, 1001, 2000, 2002, 2005, 2006, 2007}
    assert found(spark, rows + rows[:30], anchors) == expected(rows, anchors)


def test_no_anchors_and_no_vectors(spark):
    assert found(spark, [(1, 1, [0.5, 0.5], ""), (2, 1, [0.5, 0.4], "")], {9}) == []
    assert found(spark, [(1, 1, [0.5, 0.5], ""), (2, 2, [0.5, 0.4], "")], {1}) == []
    assert found(spark, [], {1}) == []


def test_intervals_hold_every_score():
    rng = np.random.default_rng(5)
    for size in (1, 3, 64, 100):
        vectors = np.floor(rng.normal(size=(60, size)) * rng.choice([1, 40, 9000], (60, 1)))
        anchors = H.Anchors(np.arange(60), np.zeros(60), vectors)
        low, high = anchors.intervals(slice(0, 60), *H.coded(vectors, H.rotation(size)))
        scores = vectors @ vectors.T
        assert (low <= scores).all() and (scores <= high).all()
        if size == 64:
            assert np.median((high - low) / 2 / np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)) < 0.7
