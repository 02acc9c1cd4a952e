"""Contained test items against the comparison of every document with every item."""

from __future__ import annotations

import random
import re

import pytest

from shoplake.llm import decontamination


def shingle_set(text, size=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("block", [60, 1_000_000])
def test_equals_every_comparison(spark, block):
    rng = random.Random(9)
    word = lambda: rng.choice(["the", "of", "Über", f"w{rng.randrange(400)}"])
    items = [(i, " ".join(word() for _ in range(rng.choice([2, 5, 9, 40, 70])))) for i in range(30)]
    items += [(30, None), (31, ""), (32, items[0][1]), items[3], (None, items[4][1])]
    docs = []
    for i in range(150):
        text = [word() for _ in range(rng.choice([3, 60, 2000]))]
        for _, passage in rng.sample(items, 2):
            at = rng.randrange(len(text))
            # Made-up leaks: an item with some words changed.
            text[at:at] = [word() if rng.random() < rng.choice([0, 0.03]) else w for w in (passage or "").split()]
        docs.append((i, rng.choice([" ", ", "]).join(text).upper() if i % 7 == 0 else " ".join(text)))
    docs += [(200, None), (201, ""), (202, items[0][1]), docs[0], (None, items[9][1])]
    got = decontamination.contained_items(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"), block_hashes=block).collect()
    want = []
    for d, text in docs:
        own = shingle_set(text)
        for i, passage in items:
            item = shingle_set(passage)
            if item and 10 * len(own & item) >= 8 * len(item):
                want.append((d, i, len(own & item)))
    assert len(want) > 100
    assert sorted(((r.doc_id, r.item_id, r.shared) for r in got), key=repr) == sorted(want, key=repr)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b c d e f")], "doc_id long, item_id long, text string")
    for docs, items in ((none, some), (some, none), (none, none)):
        assert decontamination.contained_items(docs, items).count() == 0
    assert decontamination.without_items(some, none).count() == 1
    assert decontamination.without_items(some, some).count() == 0
