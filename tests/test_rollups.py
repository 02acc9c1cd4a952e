"""Roll-ups of stored day sketches against exact counts, and copies of tables against their source."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.plans import interchange, sketches


def hits(scale, *columns):
    """The wanted columns of each hit with a real date, after its day."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "all_sessions_raw.parquet")
    for row in pq.read_table(path, columns=["date", *columns]).to_pylist():
        date = row.pop("date")
        if date and len(date) == 8 and date.isascii() and date.isdigit():
            try:
                yield dt.datetime.strptime(date, "%Y%m%d").date(), *row.values()
            except ValueError:
                pass


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_skus_by_week_stay_within_the_bound(spark, scale):
    weeks = defaultdict(Counter)
    for day, kind, sku in hits(scale, "type", "productSKU"):
        if kind == "PAGE" and sku is not None:
            weeks[day - dt.timedelta(day.weekday())][sku] += 1
    got = {r.week: r for r in sketches.top_skus_by_week(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()}
    assert got.keys() == weeks.keys()
    for week, exact in weeks.items():
        top, n = {e.value: e["count"] for e in got[week].top}, exact.total()
        assert got[week].hits == n and len(top) == len(got[week].top) <= 10
        assert [e["count"] for e in got[week].top] == sorted(top.values(), reverse=True)
        assert all(abs(c - exact[sku]) <= 0.01 * n for sku, c in top.items())
        tenth = sorted(exact.values(), reverse=True)[9] if len(exact) > 9 else 0
        assert {sku for sku, c in exact.items() if c > tenth + 0.02 * n} <= top.keys()
        assert len(top) == 10 or all(c <= 0.01 * n for sku, c in exact.items() if sku not in top)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_visitors_stay_within_the_bound(spark, scale):
    days = defaultdict(set)
    for day, visitor in hits(scale, "fullVisitorId"):
        days[day].add(visitor)
    rows = sketches.active_visitors_rolling(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()
    first, last = min(days), max(days)
    assert sorted(r.day for r in rows) == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for r in rows:
        for n in (1, 7, 28):
            exact = len(set().union(*(days.get(r.day - dt.timedelta(i), ()) for i in range(n))) - {None})
            assert abs(r[f"visitors_{n}d"] - exact) <= max(2, 0.04 * exact), (r, exact)


def test_days_without_hits_count_nobody(spark):
    days = spark.createDataFrame([(dt.date(2023, 1, 1), "a"), (dt.date(2023, 1, 1), "b"), (dt.date(2023, 1, 10), "a")],
                                 "day date, visitor string").groupBy("day").agg(F.hll_sketch_agg("visitor").alias("sketch"))
    got = {r.day.day: tuple(r)[1:] for r in sketches.build_rolling_visitors(days).collect()}
    assert got == {1: (2, 2, 2), **{d: (0, 2, 2) for d in range(2, 8)}, 8: (0, 0, 2), 9: (0, 0, 2), 10: (1, 1, 2)}


def test_unequal_parts_pair_each_row_once(spark):
    schema = "day string, a string, b int"
    source = spark.createDataFrame([("1", "x", 1), ("1", "x", 1), ("1", None, 2), ("2", "y", None), (None, "z", 3)], schema)
    copy = spark.createDataFrame([("1", "x", 1), ("1", None, 2), ("2", "y", None), ("2", "y", None), ("3", "new", 0)], schema)

    def found(one, other):
        return {tuple(r) for r in interchange.unequal_parts(one, other, "day").collect()}

    assert found(source, copy) == {("1", 3, 2, 1, 0), ("2", 1, 2, 0, 1), ("3", 0, 1, 0, 1), (None, 1, 0, 1, 0)}
    assert found(copy, source) == {(d, c, s, x, m) for d, s, c, m, x in found(source, copy)}
    assert found(source, source.orderBy("b")) == set()
