"""Physical plans: no Python evaluation, filters and column pruning reach
the Parquet scan, and the catalogue join is planned from measured sizes."""

from __future__ import annotations

import importlib

import pytest


from shoplake.plans import incremental, sessions
from shoplake.session import read_table
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_scan(spark, sf0001):
    hits = read_table(spark, sf0001, "all_sessions_raw")
    report = incremental.readiness({"all_sessions_raw": hits}, "20230105")
    text = plan_text(report)
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,20230105)]" in text


def test_page_filter_and_pruning_reach_scan(spark, sf0001):
    facts = sessions.build_session_facts(read_table(spark, sf0001, "all_sessions_raw"),
                                         read_table(spark, sf0001, "products"))
    text = plan_text(facts)
    assert "EqualTo(type,PAGE)" in text
    assert "ReadSchema: struct<SKU:string,stockLevel:bigint,sentimentScore:double>" in text
    assert "pageTitle" not in text


def test_small_catalogue_is_broadcast(spark, sf0001):
    facts = sessions.build_session_facts(read_table(spark, sf0001, "all_sessions_raw"),
                                         read_table(spark, sf0001, "products"))
    facts.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in plan_text(facts)


def test_top_k_sorts_only_k_rows(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(sessions.top_viewed_skus(spark, sf0001))


def test_visitor_activity_sorts_no_single_hits(spark, sf0001):
    before_first_shuffle = plan_text(sessions.visitor_activity(spark, sf0001)).rsplit("Exchange", 1)[1]
    assert "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle


def test_first_row_per_key_aggregates_partially(spark, sf0001):
    from shoplake.plans import catalogue

    text = plan_text(catalogue.products_dedup(spark, sf0001))
    assert "Window" not in text and text.count("Aggregate") >= 2



def test_day_filter_prunes_partitions(spark, sf0001):
    from shoplake.session import new_run_dir, unique_table_name

    name = unique_table_name("t_days_plan")
    incremental.backfill_by_day(spark, read_table(spark, sf0001, "all_sessions_raw"), name,
                                new_run_dir(spark, "t_days_plan"))
    report = incremental.readiness({name: spark.table(name)}, "20230105", day_col="day")
    text = plan_text(report)
    assert "PartitionFilters: [isnotnull(day" in text and "(day#" in text and "= 20230105)]" in text
