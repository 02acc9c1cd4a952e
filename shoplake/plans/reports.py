"""Saved SQL reports that build on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import new_run_dir, table_path, tune_session, unique_table_name
from shoplake.sources.catalog import table_overwrite

SHOP_REPORTS = [
    ("page_hits", "SELECT * FROM all_sessions_raw WHERE type = 'PAGE'"),
    ("actions", "SELECT * FROM (VALUES ('2', 'viewed'), ('6', 'bought')) AS a(code, action)"),
    ("sku_actions", "SELECT DISTINCT action, productSKU FROM page_hits JOIN actions ON code = eCommerceAction_type"),
    ("unlisted", "SELECT action, productSKU FROM sku_actions LEFT JOIN products ON productSKU = SKU WHERE SKU IS NULL"),
]


def run_reports(spark: SparkSession, reports: list[tuple[str, str]], tables: dict[str, str], prefix: str,
                location: str) -> DataFrame:
    """Run ``reports`` (names and queries) in order and save each one's rows as table ``<prefix>_<name>``.

    A query sees the Parquet ``tables`` (names and paths) and the saved rows of all earlier reports under their names.
    These names live in a session of their own, so the caller's views stay as they are.  An error ends the run; later
    reports keep the rows of the last run.
    """
    session = tune_session(spark.newSession())
    for name, path in tables.items():
        session.read.parquet(path).createOrReplaceTempView(name)
    done = []
    for position, (name, query) in enumerate(reports, 1):
        saved = table_overwrite(session.sql(query), f"{prefix}_{name}", f"{location}/{name}")
        saved.createOrReplaceTempView(name)
        done.append((position, name, saved.columns, saved.count()))
    return spark.createDataFrame(done, "position int, report string, column_names array<string>, row_count bigint")


def saved_sql_reports(spark: SparkSession, tables_dir: str, reports: list[tuple[str, str]] | None = None,
                      prefix: str | None = None, location: str | None = None) -> DataFrame:
    """The shop's reports over hits and products: what each one returned and how many rows it saved."""
    tables = {name: table_path(tables_dir, name) for name in ("all_sessions_raw", "products")}
    return run_reports(spark, SHOP_REPORTS if reports is None else reports, tables, prefix or unique_table_name("report"),
                       location or new_run_dir(spark, "saved_sql_reports"))
