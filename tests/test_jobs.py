"""Job behaviour that reference SQL cannot state: writes, reruns, failures,
round trips and JSON edge cases, on rows built here or the test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplake.plans import catalogue, incremental, interchange, sessions
from shoplake.schemas import PRODUCTS, SESSIONS, conform
from shoplake.session import new_run_dir, read_table, unique_table_name
from shoplake.sources.avro import AVRO_FORMAT
from shoplake.sources.catalog import create_day_table, drop_day, overwrite_day, table_create
from tests.compare import multiset


def test_avro_round_trip_and_double_load(spark, sf001):
    products = read_table(spark, sf001, "products")
    folder = new_run_dir(spark, "t_avro")
    back = interchange.export_table(products, "products", folder)
    assert back.count() == products.count()
    schema_json = spark.read.format(AVRO_FORMAT).load(folder).schema
    assert schema_json.simpleString().startswith("struct<SKU:string,name:string,orderedQuantiy:int")
    target, location = unique_table_name("t_products"), new_run_dir(spark, "t_products")
    interchange.load_table(spark, folder, "products", target, location)
    loaded = interchange.load_table(spark, folder, "products", target, location)
    assert loaded.count() == products.count()
    assert [f.dataType.simpleString() for f in loaded.schema.fields][2:] == ["bigint"] * 3 + ["double"] * 2
    files = [n for n in os.listdir(folder) if n.endswith(".avro")]
    assert files and all(".deflate." in n or n.endswith(".avro") for n in files)


def test_avro_schema_record():
    import json

    rec = json.loads(SESSIONS.avro_json())
    assert rec["name"] == "session" and rec["namespace"] == "all_sessions_raw.avro"
    assert len(rec["fields"]) == 33 and rec["fields"][0]["type"] == ["string", "null"]
    assert json.loads(PRODUCTS.avro_json())["fields"][2]["type"] == ["int", "null"]


def test_conform_rules(spark):
    df = spark.createDataFrame([("s", 1, "x", 5)], "sku string, STOCKLEVEL bigint, extra string, orderedquantiy bigint")
    out = conform(df, "products")
    assert out.columns == PRODUCTS.names() and out.first()["stockLevel"] == 1 and out.first()["name"] is None
    too_big = spark.createDataFrame([("s", 2**40)], "SKU string, stockLevel bigint")
    with pytest.raises(Exception, match="does not fit stockLevel"):
        conform(too_big, "products", form="file").collect()
    with pytest.raises(KeyError, match="no declared schema"):
        conform(df, "nope")


def test_session_facts_refuses_existing_table(spark, sf0001):
    name = unique_table_name("t_facts")
    sessions.session_facts(spark, sf0001, table=name)
    with pytest.raises(Exception):
        table_create(spark.range(1), name)


def test_export_fails_on_unknown_action(spark, sf0001):
    hits = read_table(spark, sf0001, "all_sessions_raw").limit(5).withColumn("eCommerceAction_type", F.lit("9"))
    hits = hits.withColumn("type", F.lit("PAGE"))
    with pytest.raises(Exception, match="unknown eCommerceAction_type"):
        interchange.export_table(sessions.build_clean_page_hits(hits), "all_sessions_raw", new_run_dir(spark, "t_bad"))


def test_products_as_array_sorted(spark):
    df = spark.createDataFrame([("b", None, 1, 0.5), ("a", "x", None, None), ("a", None, 2, 0.1)],
                               "SKU string, name string, stockLevel bigint, sentimentScore double")
    row = catalogue.build_products_as_array(df).first()
    assert [tuple(r) for r in row["catalogue"]] == [("a", None, 2, 0.1), ("a", "x", None, None), ("b", None, 1, 0.5)]
    assert row["product_count"] == 3


# ------------------------------------------------------------ daily loads


def _hits_for(spark, sf0001):
    return read_table(spark, sf0001, "all_sessions_raw")


def test_day_load_rerun_and_gates(spark, sf0001):
    hits = _hits_for(spark, sf0001)
    location = new_run_dir(spark, "t_day_load")
    cfg = incremental.sessions_day_config(spark, hits, location, job="t_load")
    day = incremental.latest_day(hits)
    run_date = (dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(days=1)).strftime("%Y%m%d")
    first = incremental.incremental_load(spark, cfg, run_date)
    mart = cfg.tables["sessions_mart"]
    rows_once = multiset(spark.table(mart).collect())
    incremental.incremental_load(spark, cfg, run_date)
    assert multiset(spark.table(mart).collect()) == rows_once
    assert len(rows_once) == hits.where(F.col("date") == day).count() and first["day"] == day
    # A day without upstream rows fails the gate and leaves the mart alone.
    with pytest.raises(incremental.LoadGateError):
        incremental.incremental_load(spark, cfg, "19990102")
    assert multiset(spark.table(mart).collect()) == rows_once
    audit = spark.read.parquet(f"{location}/audit")
    assert audit.where("status = 'FAILED' AND step = 'input_readiness'").count() == 1
    assert audit.where("step = 'load_end' AND status = 'SUCCESS'").count() == 2
    assert {r["load_id"] for r in audit.collect()} == {
        f"t_load_{run_date[:4]}-{run_date[4:6]}-{run_date[6:]}", "t_load_1999-01-02"}
    assert audit.where("row_count IS NULL").count() == 0
    removed = audit.where("step = 'partition_remove'").orderBy("recorded_at").collect()
    assert [r["row_count"] for r in removed] == [0, len(rows_once)]
    for step in ("stage:stg_sessions", "final_load"):
        assert {r["row_count"] for r in audit.where(F.col("step") == step).collect()} == {len(rows_once)}


@pytest.mark.parametrize("part, step", [("staging", "stage:stg_sessions"), ("final", "final_load")])
def test_a_failing_step_is_recorded_by_its_name(spark, sf0001, part, step):
    hits = _hits_for(spark, sf0001)
    location = new_run_dir(spark, "t_day_fails")
    cfg = incremental.sessions_day_config(spark, hits, location, job="t_fails")
    broken = incremental.sql_step("SELECT no_such_column")
    setattr(cfg, part, [("stg_sessions", broken)] if part == "staging" else broken)
    run_date = (dt.datetime.strptime(incremental.latest_day(hits), "%Y%m%d") + dt.timedelta(days=1)).strftime("%Y%m%d")
    with pytest.raises(Exception, match="no_such_column"):
        incremental.incremental_load(spark, cfg, run_date)
    failed = spark.read.parquet(f"{location}/audit").where("status = 'FAILED' and step <> 'load_end'").collect()
    assert [(r["step"], r["row_count"]) for r in failed] == [(step, 0)] and "no_such_column" in failed[0]["message"]


def test_day_load_empty_staging_clears_the_day(spark, sf0001):
    hits = _hits_for(spark, sf0001)
    location = new_run_dir(spark, "t_day_empty")
    cfg = incremental.sessions_day_config(spark, hits, location, job="t_empty")
    day = incremental.latest_day(hits)
    run_date = (dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(days=1)).strftime("%Y%m%d")
    incremental.incremental_load(spark, cfg, run_date)
    # The upstream still has the day, but staging now selects nothing.
    cfg.staging = [("stg_sessions", lambda *_: hits.where("1 = 0"))]
    with pytest.raises(incremental.LoadGateError):
        incremental.incremental_load(spark, cfg, run_date)
    assert spark.table(cfg.tables["sessions_mart"]).where(F.col("day") == day).count() == 0
    # Readers of the files see none of the day's rows either.
    files = spark.read.schema(hits.schema).option("recursiveFileLookup", "true").parquet(f"{location}/sessions_mart")
    assert files.count() == 0


def test_day_table_with_a_schema_name(spark, scratch):
    create_day_table(spark, "default.days_of_schema", "n bigint", scratch)
    assert overwrite_day(spark, spark.range(3).toDF("n"), "default.days_of_schema", "20240101") == 3
    assert drop_day(spark, "default.days_of_schema", "20240101") == 3
    assert drop_day(spark, "default.days_of_schema", "20240101") == 0


def test_readiness_reports_then_fails(spark, sf0001):
    with pytest.raises(incremental.LoadGateError):
        incremental.day_input_readiness(spark, sf0001, day="19990101")
    ok = incremental.day_input_readiness(spark, sf0001, day="19990101", expected=0).collect()
    assert sorted((r["table_name"], r["row_count"], r["ready"]) for r in ok) == [
        ("all_sessions_raw", 0, False), ("rev_transactions", 0, False)]


def test_backfill_twice_equals_once(spark, sf0001):
    name = unique_table_name("t_backfill")
    first = multiset(sessions_backfill(spark, sf0001, name).collect())
    second = multiset(sessions_backfill(spark, sf0001, name).collect())
    assert first == second and len(first) == read_table(spark, sf0001, "all_sessions_raw").count()


def sessions_backfill(spark, folder, name):
    return incremental.sessions_backfill_by_day(spark, folder, table=name)


def test_backfill_keeps_absent_days(spark):
    # Made-up hits on two days, then a rerun holding only the second day.
    from shoplake.schemas import SESSION_RAW_SCHEMA

    def hits(rows):
        base = spark.createDataFrame(rows, "fullVisitorId string, date string")
        return conform(base, "all_sessions_raw").select(*SESSION_RAW_SCHEMA.names)

    name, location = unique_table_name("t_days"), new_run_dir(spark, "t_days")
    incremental.backfill_by_day(spark, hits([("a", "20230101"), ("b", "20230102")]), name, location)
    incremental.backfill_by_day(spark, hits([("c", "20230102")]), name, location)
    got = sorted((r["fullVisitorId"], r["day"]) for r in spark.table(name).collect())
    assert got == [("a", "20230101"), ("c", "20230102")]


# ------------------------------------------------------------------- JSON


def _compact(v):
    import json

    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _scalar_text(v):
    import json

    if v is None or isinstance(v, (dict, list)):
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _python_participants(text):
    """The seven arrays of one race document, computed with Python's json."""
    import json

    try:
        doc = json.loads(text)
    except ValueError:
        return (None,) * 7
    people = doc.get("participants") if isinstance(doc, dict) else None
    if not isinstance(people, list):
        return (None,) * 7
    names = [_scalar_text(p.get("name")) if isinstance(p, dict) else None for p in people]
    splits = [_compact(p["splits"]) if isinstance(p, dict) and "splits" in p else None for p in people]
    flat = [_compact(x) for p in people if isinstance(p, dict) and isinstance(p.get("splits"), list)
            for x in p["splits"]]
    return ([_compact(p) for p in people], names, names, splits, splits, flat, flat)


def test_sketch_interchange_round_trip(spark, sf001):
    from shoplake.plans import sketches
    from tests.compare import duck

    rows = sketches.sketch_bytes_interchange(spark, sf001).collect()
    _, exact = duck(sf001, "SELECT country, count(DISTINCT fullVisitorId), count(DISTINCT date) FROM all_sessions_raw "
                           "GROUP BY country")
    exact = {c: (n, d) for c, n, d in exact}
    assert {r["country"] for r in rows} == set(exact)
    for r in rows:
        n, days = exact[r["country"]]
        assert r["visitors_from_exchange"] == r["visitors_direct"]
        assert abs(r["visitors_from_exchange"] - n) <= max(2, 0.04 * n) and r["sketches"] == days


def test_city_hub_routes_agree_with_distances(spark, sf001):
    from shoplake.plans import geography

    routes = {r["city_id"]: r for r in geography.city_hub_routes(spark, sf001).collect()}
    dist = {r["city_id"]: r for r in geography.city_distance_to_hub(spark, sf001).collect()}
    points = {r["city_id"]: r for r in read_table(spark, sf001, "city_points").collect()}
    assert routes.keys() == dist.keys() and routes
    for cid, r in routes.items():
        p, hub = points[cid], points[r["hub_city_id"]]
        assert r["hub_city_id"] == dist[cid]["hub_city_id"] and r["metres"] == dist[cid]["metres"]
        assert [tuple(x) for x in r["line"]] == [(p["lon"], p["lat"]), (hub["lon"], hub["lat"])]
        closed = (p["lon"], p["lat"]) == (hub["lon"], hub["lat"])
        assert r["boundary"] == ([] if closed else r["line"])
        coords = r["line_wkt"][len("LINESTRING("):-1].split(", ")
        assert [tuple(float(v) for v in c.split(" ")) for c in coords] == [tuple(x) for x in r["line"]]


def test_staged_mart_matches_direct_aggregation(spark, sf0001):
    from tests.compare import duck

    got = {r["channelGrouping"]: r for r in incremental.staged_mart_transforms(spark, sf0001).collect()}
    day = next(iter(got.values()))["day"]
    _, want = duck(sf0001, f"""
        WITH s AS (SELECT channelGrouping, count(*) AS hits, count(DISTINCT (fullVisitorId, visitId)) AS sessions
                   FROM all_sessions_raw WHERE date = '{day}' GROUP BY 1),
             t AS (SELECT channelGrouping, count(DISTINCT hits_transaction_transactionId) AS transactions,
                          sum(hits_product_productRevenue) AS revenue
                   FROM (SELECT DISTINCT * FROM rev_transactions WHERE date = '{day}') GROUP BY 1)
        SELECT coalesce(s.channelGrouping, t.channelGrouping), coalesce(s.hits, 0), coalesce(s.sessions, 0),
               coalesce(t.transactions, 0), coalesce(t.revenue, 0)
        FROM s FULL JOIN t ON s.channelGrouping IS NOT DISTINCT FROM t.channelGrouping""")
    assert {c: (r["hits"], r["sessions"], r["transactions"], r["revenue"]) for c, r in got.items()} == {
        c: (h, s, t, int(v)) for c, h, s, t, v in want}


def test_load_with_no_staging_steps(spark, sf0001):
    hits = _hits_for(spark, sf0001)
    view = unique_table_name("t_hits")
    hits.createOrReplaceTempView(view)
    suffix = unique_table_name("n")
    cfg = incremental.LoadConfig(
        job="t_direct", upstream={"hits": hits}, staging=[],
        final=incremental.sql_step(f"SELECT fullVisitorId FROM {view} WHERE date = :day"),
        mart="m", schemas={"m": "fullVisitorId string"}, location=new_run_dir(spark, "t_direct"),
        tables={"m": f"t_direct_{suffix}"})
    day = incremental.latest_day(hits)
    run_date = (dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(days=1)).strftime("%Y%m%d")
    assert incremental.incremental_load(spark, cfg, run_date)["status"] == "SUCCESS"
    assert spark.table(cfg.tables["m"]).count() == hits.where(F.col("date") == day).count()
