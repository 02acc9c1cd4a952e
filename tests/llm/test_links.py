"""Links within groups against the links of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import links
from shoplake.llm.components import connected_components


@pytest.mark.parametrize("block", [2000, 7])
def test_groups_are_searched_in_full(spark, monkeypatch, block):
    """Chains whose smallest id links with few, in groups of one block and of many."""
    monkeypatch.setattr(links, "BLOCK", block)
    texts = []
    for chain in range(3):
        words = [f"c{chain}w{k}" for k in range(40)]
        texts += [" ".join(words[k:k + 12]) for k in range(0, 28)]
    order = random.Random(1).sample(range(len(texts)), len(texts))
    texts = spark.createDataFrame([(i, texts[k]) for i, k in enumerate(order)], "id long, text string")
    members = texts.select("id", F.lit(1).alias("key"), F.lit(0).alias("hub"), F.lit(84).alias("size"))
    none = spark.createDataFrame([], "id long, component long")
    everything = lambda *_: lambda one, others: np.ones(len(others), bool)
    found = links.within_groups(members, ["key"], none, [texts], links.by_text(1, 0.8, everything))
    got = connected_components(found).collect()
    least = [min(i for i, k in enumerate(order) if k // 28 == chain) for chain in range(3)]
    assert {r.id: r.component for r in got} == {i: least[k // 28] for i, k in enumerate(order) if i not in least}


def test_shared_members():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 50, rng.integers(0, 30))).astype("uint64") for _ in range(40)]
    counted = links.Sets(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for one in range(40):
        others = rng.permutation(40)[:25]
        assert counted.shared(one, others).tolist() == [len(np.intersect1d(sets[one], sets[k])) for k in others]
