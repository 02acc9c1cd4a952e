"""Connected components against union-find."""

from __future__ import annotations

import random

from shoplake.llm.components import connected_components, large_star, small_star


def test_equals_union_find(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(2000 + i, 2999) for i in range(200)] + [(5, 5), (None, 7)]
    links += links[:20]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        return x if parent[x] == x else find(parent[x])

    for a, b in links:
        if a is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    want = {x: find(x) for x in parent if find(x) != x}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want)
    assert {r.id: r.component for r in got} == want


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_are_not_broadcast(spark, scratch):
    """However small their files are, as these say little about the links' size in memory."""
    spark.createDataFrame([(2, 1), (3, 2)], "id long, component long").write.parquet(scratch)
    links = spark.read.parquet(scratch)
    for joined in (large_star(links), small_star(links), links.join(connected_components(links.toDF("a", "b")), "id")):
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
