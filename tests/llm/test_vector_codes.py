"""Vector codes against plain Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import vector_codes as codes


def by_hand(rows, scale, parts, entries, rounds):
    """Codes, errors and codebooks, one comparison at a time."""
    rows = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]
    apart = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))

    def nearest(x, book):
        return min(range(len(book)), key=lambda k: (apart(x, book[k]), k))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in rows:
                groups.setdefault(nearest(cut(v, p), book), []).append(cut(v, p))
            for k, members in groups.items():
                book[k] = [sum(c) // len(members) for c in zip(*members)]
    out = {}
    for i, v in rows:
        code = [nearest(cut(v, p), books[p]) for p in range(parts)]
        out[i] = code, sum(apart(cut(v, p), books[p][k]) for p, k in enumerate(code))
    return out, books


def test_equals_plain_integers(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(120)]
    rows += [(200 + i, rows[5][1]) for i in range(60)]
    rows += [(300, [1e9] + [0.0] * 7), (301, [-3.3] * 8)]
    odd = [(400, None), (401, [1.0, None] * 4), (402, [float("nan")] * 8), (403, [float("inf")] * 8)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, code string")
    for scale in (16, 1 << 20):
        rows[-2] = (300, [(1 << 27) / scale] + [0.0] * 7)  # what lies beyond counts as this
        got, books = codes.vector_codes(df, scale=scale, parts=4, entries=5, rounds=3)
        want, want_books = by_hand(rows, scale, 4, 5, 3)
        assert {r.row.vec_id: (r.code, r.error) for r in got.collect()} == want
        assert books.tolist() == want_books


def test_inner_products_are_exact_where_floats_are_not():
    rng = np.random.default_rng(1)
    x, y = (rng.integers(-codes.BOUND, codes.BOUND + 1, (30, 8)) for _ in range(2))
    assert (codes.inner_products(x, y) == x @ y.T).all()
    assert len(codes.limbs(x, 25)) == 2


def test_few_rows_ragged_vectors_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (1, [1.0]), (None, [0.5]), (2, [])],
                               "vec_id long, embedding array<double>")
    got, books = codes.vector_codes(df, scale=2, parts=2, entries=16, rounds=2)
    assert got.count() == 4 and got.agg(F.sum("error")).first()[0] == 0
    assert books.shape == (2, 4, 2)
    got, _ = codes.vector_codes(df.where("vec_id > 5"))
    assert got.count() == 0


def test_job_sums_errors_by_label(spark, scratch):
    rows = [(i, [math.sin(i * k) for k in range(1, 17)], None if i % 4 == 0 else i % 3) for i in range(90)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{scratch}/embeddings.parquet")
    got = codes.embedding_codes(spark, scratch).collect()
    labels = {i: label for i, _, label in rows}
    assert sorted(r.vec_id for r in got) == list(range(90))
    for r in got:
        assert r.label_error == sum(s.error for s in got if labels[s.vec_id] == labels[r.vec_id])
        assert len(r.code) == 16 and len(r.codebooks_sha256) == 64
