"""Near duplicates against all pairs of small rows."""

from __future__ import annotations

import random
import re

import numpy as np

from shoplake.llm import near_duplicates as near


def word_sets(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def by_hand(rows, size, percent=80):
    """Components from the comparison of every pair."""
    parent = {i: i for i, _ in rows if i is not None}

    def find(x):
        return x if parent[x] == x else find(parent[x])

    sets = [(i, word_sets(t, size)) for i, t in rows if i is not None]
    for k, (a, x) in enumerate(sets):
        for b, y in sets[:k]:
            if x and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: find(i) for i in parent}


def varied(rng, count):
    """Documents around the threshold: families whose members differ in ever more words."""
    rows, word = [], lambda: rng.choice(["the", "of", "a", f"w{rng.randrange(300)}"])
    while len(rows) < count:
        base = [word() for _ in range(rng.choice([1, 2, 5, 30, 120]))]
        for _ in range(rng.choice([1, 1, 2, 9, 25])):
            text = [word() if rng.random() < 0.04 else w for w in base]
            rows.append((rng.randrange(10**6), " ".join(text)))
            base = text if rng.random() < 0.3 else base
    return rows


def test_equals_all_pairs(spark):
    rows = varied(random.Random(11), 400)
    rows += [(3, None), (4, ""), (5, " \n"), (None, "x y z"), (None, "x y z"), (6, "X y  z"), (7, "x y z"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int")
    got = near.near_duplicates(docs, size=2).collect()
    want = by_hand(rows, 2)
    assert len(got) == len(rows)
    assert {r.id: r.component for r in got if r.id is not None} == want
    assert all(r.component is None for r in got if r.id is None)
    kept = near.keep_one(docs, size=2).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted({c for c in want.values()})


def test_one_large_group_of_near_copies(spark):
    """Copies that differ in ever more words: many pairs lie just below the threshold."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(2000)}" for _ in range(80)]
    rows = []
    for i in range(700):
        text = list(base)
        for _ in range(rng.randrange(14)):
            text[rng.randrange(80)] = f"v{rng.randrange(10**6)}"
        rows.append((i * 7 % 700, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = by_hand(rows, 2)
    assert len(set(want.values())) > 1
    assert {r.id: r.component for r in near.near_duplicates(docs, size=2).collect()} == want


def test_estimates_are_corrected_for_chance():
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(200):
        a, b = (rng.integers(0, 1 << 63, 3000, dtype="uint64") * np.uint64(2) for _ in range(2))
        b[:2000] = a[:2000]
        regs = near.registers(np.concatenate([a, b]), np.array([0, 3000, 6000]))
        estimates.append(near.estimate(regs[:1], regs[1:], np.array([3000]), np.array([3000]))[0])
    assert abs(np.mean(estimates) - 0.5) < 0.02


def test_an_empty_table_gives_an_empty_result(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
