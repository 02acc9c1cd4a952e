"""The similarity join against all pairs of small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplake.llm import jaccard_join
from tests.llm.test_near_duplicates import by_hand, varied


@pytest.mark.parametrize("size, threshold", [(4, 0.85), (2, 0.7)])
def test_equals_all_pairs(spark, size, threshold):
    rng = random.Random(17)
    rows = varied(rng, 350)
    base = [f"w{rng.randrange(900)}" for _ in range(90)]
    for i in range(150):
        text = list(base)
        for _ in range(rng.randrange(5)):
            text[rng.randrange(90)] = f"v{i}"
        rows.append((2 * 10**6 - i, " ".join(text)))
    rows += [(3, None), (4, ""), (5, " \n"), (None, "x y z"), (None, "x y z"), (6, "X y  z"), (7, "x y z"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int")
    got = jaccard_join.similar_documents(docs, size=size, threshold=threshold).collect()
    assert len(got) == len(rows)
    assert {r.id: r.component for r in got if r.id is not None} == by_hand(rows, size, round(100 * threshold))
    assert all(r.component is None for r in got if r.id is None)


def test_similar_sets_share_members_of_their_prefixes():
    rng = np.random.default_rng(4)
    for _ in range(500):
        one = np.unique(rng.integers(0, 400, rng.integers(1, 90))).astype("uint64")
        other = np.unique(np.where(rng.random(len(one)) < 0.1, rng.integers(0, 400, len(one)), one)).astype("uint64")
        if 100 * len(np.intersect1d(one, other)) >= 80 * len(np.union1d(one, other)):
            both, bounds = np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)])
            for members in (both, jaccard_join.ordered(both, bounds)):
                for further in (0, 10):
                    first, ends = jaccard_join.prefixes(members, bounds, 80, further)
                    least = min(len(one), len(other)) // further + 1 if further else 1
                    assert len(np.intersect1d(first[:ends[1]], first[ends[1]:])) >= least


def test_an_empty_table_gives_an_empty_result(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
