"""Hard negatives against the scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import hard_negatives as hard


def by_hand(rows, positives=5, negatives=5, least=80, most=100):
    """``rows`` holds ids, labels, vectors and whether they are anchors."""
    whole = [(i, label, [math.floor(256 * x) for x in v], anchor) for i, label, v, anchor in rows]
    out = []
    for a, label, v, anchor in whole:
        if not anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w, _ in whole if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -least * p <= -100 * s[0] <= -most * p][:negatives]
            out += [(a, i, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return sorted(out)


def test_equals_all_pairs(spark):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.3) for _ in range(16)] for _ in range(4)]
    rows = [(i, rng.randrange(4), [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], i % 9 == 0) for i in range(400)]
    rows += [(1000 + i, i % 3, rows[0][2], i < 2) for i in range(150)]  # ties
    rows += [(5000, 77, rows[1][2], True), (5001, 78, [0.0] * 16, True), (5002, 78, [1.0], False), (-3, 1, [-0.5] * 16, True)]
    odd = [(6000, None, [1.0] * 16, True), (6001, 1, None, True), (6002, 1, [None] * 16, True), (None, 1, [1.0] * 16, True),
           (6003, 2, [float("inf")] * 16, False), rows[0], rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, goals boolean")
    got = sorted(map(tuple, hard.hard_negatives(df, F.col("goals")).collect()))
    assert got == by_hand(rows)
    got = sorted(map(tuple, hard.hard_negatives(df, F.col("goals"), positives=2, negatives=9, least=33, most=97).collect()))
    assert got == by_hand(rows, 2, 9, 33, 97)


def test_packed_scores_are_exact():
    rng = np.random.default_rng(5)
    for most in (5, 1 << 10, hard.BOUND):
        rows, anchors = (rng.integers(-most, most + 1, (n, 64)) for n in (70, 9))
        packed = hard.Packed(rows, anchors)
        for anchor in anchors:
            assert (packed.scores(anchor) == rows @ anchor).all()


def test_an_empty_table_gives_an_empty_result(spark):
    df = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard.hard_negatives(df, F.lit(True)).count() == 0
