"""Column functions on small rows built here, including known answers for
small literal inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.arrays import array_concat, array_length, array_to_string, make_struct
from shoplake.functions.dates import day_start_text, generate_array, generate_date_array, parse_yyyymmdd, partition_date
from shoplake.functions.ecommerce import (
    category_leaf,
    classify_hit_type,
    decode_action_type,
    error_guard,
    is_page_hit,
    unique_session_id,
    utc_iso_text,
)
from shoplake.functions.geo import st_boundary, st_distance, st_geogpoint, st_makeline, wkt_linestring


def one(spark, col, schema="x string", rows=None):
    rows = rows if rows is not None else [(None,)]
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_category_leaf(spark):
    rows = [("Home/Apparel/Men/",), ("A/ B /",), ("(not set)",), ("set",), ("",), ("/ /",), (None,)]
    got = one(spark, category_leaf(F.col("x")), rows=rows)
    assert got == ["Men", " B ", "(not set)", "set", "", "/ /", None]


def test_decode_action_type(spark):
    assert one(spark, decode_action_type(F.col("x")), rows=[("6",), ("0",)]) == ["Completed purchase", "Unknown"]
    assert one(spark, decode_action_type(F.col("x"), on_unknown="null"), rows=[("9",), (None,)]) == [None, None]
    for bad in ["9", None]:
        with pytest.raises(Exception, match="unknown eCommerceAction_type"):
            one(spark, decode_action_type(F.col("x")), rows=[(bad,)])


def test_unique_session_id(spark):
    df = spark.createDataFrame([("007", 42), ("007", None), (None, 1)], "v string, n bigint")
    assert [r[0] for r in df.select(unique_session_id("v", "n")).collect()] == ["007-42", None, None]


def test_page_filter_is_exact(spark):
    df = spark.createDataFrame([("PAGE",), ("page",), (None,), ("PAGE ",)], "x string")
    assert [r[0] for r in df.where(is_page_hit(F.col("x"))).collect()] == ["PAGE"]


def test_error_guard_message(spark):
    # Three literal rows; 'baz' is outside the accepted set.
    df = spark.createDataFrame([("foo",), ("bar",), ("baz",)], "x string")
    guarded = F.when(F.col("x").isin("foo", "bar"), F.upper("x")).otherwise(error_guard("Found unexpected value: ", F.col("x")))
    with pytest.raises(Exception, match="Found unexpected value: baz"):
        df.select(guarded).collect()
    with pytest.raises(Exception, match="Found unexpected value: WEIRD"):
        one(spark, classify_hit_type(F.col("x")), rows=[("WEIRD",)])
    assert one(spark, classify_hit_type(F.col("x")), rows=[("APPVIEW",), (None,)]) == ["app view", "missing"]


def test_struct_and_arrays_goldens(spark):
    df = spark.createDataFrame([(1, 2, 3), (4, 5, 6)], "a int, b int, c int")
    arr = df.agg(F.collect_list(make_struct(F.col("a"), F.col("b"), F.col("c"))).alias("s")).first()["s"]
    assert sorted(tuple(r) for r in arr) == [(1, 2, 3), (4, 5, 6)]
    assert arr[0].asDict().keys() == {"_field_1", "_field_2", "_field_3"}
    got = one(spark, array_concat(F.array(F.lit(1), F.lit(2)), F.array(F.lit(3), F.lit(4)), F.array(F.lit(5), F.lit(6))))
    assert got == [[1, 2, 3, 4, 5, 6]]
    rows = [(["coffee", None, "milk"],), (["cake", "pie"],)]
    df = spark.createDataFrame(rows, "x array<string>")
    out = df.select(array_to_string("x", ", ", "NULL").alias("t"), array_length("x").alias("n")).orderBy(F.desc("n"))
    assert [tuple(r) for r in out.collect()] == [("coffee, NULL, milk", 3), ("cake, pie", 2)]


def test_generate_arrays_goldens(spark):
    assert one(spark, generate_array(F.lit(10), F.lit(0), F.lit(-3))) == [[10, 7, 4, 1]]
    assert one(spark, generate_array(F.lit(0), F.lit(3), F.lit(-1))) == [[]]
    assert one(spark, generate_array(F.lit(1), F.lit(3))) == [[1, 2, 3]]
    days = one(spark, generate_date_array(F.to_date(F.lit("2016-10-05")), F.to_date(F.lit("2016-10-08"))))
    assert days == [[dt.date(2016, 10, 5), dt.date(2016, 10, 6), dt.date(2016, 10, 7), dt.date(2016, 10, 8)]]
    assert one(spark, generate_date_array(F.to_date(F.lit("2016-10-08")), F.to_date(F.lit("2016-10-05")))) == [[]]


def test_partition_date(spark):
    d = parse_yyyymmdd(F.col("x"))
    df = spark.createDataFrame([("20240301",), ("20230301",), ("20230230",), ("2023-03-01",)], "x string")
    got = df.select(partition_date(d, 1).alias("p"), day_start_text(F.date_sub(d, 1)).alias("s")).collect()
    assert [tuple(r) for r in got] == [("20240229", "2024-02-29 00:00:00"), ("20230228", "2023-02-28 00:00:00"),
                                       (None, None), (None, None)]


def test_geography(spark):
    mumbai, pune = st_geogpoint(F.lit(72.877426), F.lit(19.076090)), st_geogpoint(F.lit(73.856255), F.lit(18.516726))
    gujarat, bhopal = st_geogpoint(F.lit(72.136230), F.lit(22.309425)), st_geogpoint(F.lit(77.412613), F.lit(23.259933))
    swapped = st_distance(st_geogpoint(F.lit(19.076090), F.lit(72.877426)), st_geogpoint(F.lit(18.516726), F.lit(73.856255)))
    row = spark.range(1).select(
        st_distance(mumbai, pune).alias("mp"), st_distance(gujarat, mumbai).alias("gm"),
        st_distance(gujarat, bhopal).alias("gb"), st_distance(pune, bhopal).alias("pb"),
        st_distance(mumbai, mumbai).alias("zero"), swapped.alias("sw"),
        st_distance(mumbai, F.lit(None).cast("struct<lon:double,lat:double>")).alias("null")).first()
    assert round(row["mp"], 2) == 120353.73 and round(row["gm"], 2) == 367701.95
    assert round(row["gb"], 2) == 551116.53 and round(row["pb"], 2) == 643860.12
    assert round(row["sw"], 2) == 110286.29 and row["zero"] == 0.0 and row["null"] is None
    line = spark.range(1).select(st_makeline(mumbai, pune).alias("l")).select(
        st_boundary("l").alias("b"), wkt_linestring("l").alias("w"),
        st_boundary(st_makeline(mumbai, mumbai)).alias("closed")).first()
    assert len(line["b"]) == 2 and line["closed"] == []
    assert line["w"] == "LINESTRING(72.877426 19.07609, 73.856255 18.516726)"
    with pytest.raises(Exception, match="latitude out of range"):
        spark.range(1).select(st_geogpoint(F.lit(1.0), F.lit(91.0))).collect()


def test_utc_iso_text(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 5, 10, 0, 0, 250000),)], "t timestamp")
    assert df.select(utc_iso_text("t")).first()[0] == "2023-01-05T10:00:00.250000Z"
