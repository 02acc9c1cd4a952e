"""Column functions against plain-Python statements of the same rules, on
random batches of inputs (each batch is one Spark query)."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.functions.ecommerce import category_leaf
from shoplake.functions.geo import st_distance, st_geogpoint

SETTINGS = settings(max_examples=4, deadline=None)
MANY = settings(max_examples=6, deadline=None)
path_text = st.text(alphabet=st.sampled_from(list("ab /\t é")), max_size=12)


def python_leaf(value):
    if value is None:
        return None
    parts = [p for p in value.split("/") if not p.isspace() and p != ""]
    return parts[-1] if parts else value


@SETTINGS
@given(st.lists(st.one_of(st.none(), path_text), min_size=1, max_size=200))
def test_category_leaf_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    assert [r[0] for r in df.select(category_leaf("x")).collect()] == [python_leaf(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90)),
                min_size=1, max_size=40))
def test_distance_is_symmetric_and_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    p, q = st_geogpoint("a", "b"), st_geogpoint("c", "d")
    rows = df.select(st_distance(p, q).alias("pq"), st_distance(q, p).alias("qp")).collect()
    for (lon1, lat1, lon2, lat2), r in zip(pairs, rows):
        h = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
             + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
        want = 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))
        assert math.isclose(r["pq"], want, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r["pq"], r["qp"], rel_tol=1e-9, abs_tol=1e-6)
