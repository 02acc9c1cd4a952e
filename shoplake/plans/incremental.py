"""Gated, repeatable daily loads into day-partitioned marts.

One load day ``D`` (``yyyyMMdd``) is processed as: check that the upstream
tables hold rows for ``D``; clear partition ``D`` of the mart (and of any
further configured tables); run the staging steps in order, each writing
its own day partition; check the staged rows; run the final step into the
mart; record an audit row per step, also when a step fails.  Every write replaces exactly partition ``D``
with a static partition spec, so a rerun of the same day leaves no
duplicates and a rerun that produces nothing leaves the day empty.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions.dates import day_start_text, parse_yyyymmdd, partition_date
from shoplake.schemas import SESSION_RAW_SCHEMA
from shoplake.session import new_run_dir, read_table, unique_table_name
from shoplake.sources.catalog import check_day, create_day_table, drop_day, overwrite_day, overwrite_present_days

AUDIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])


class LoadGateError(RuntimeError):
    """Raised when a readiness check finds too few ready tables."""


def load_day(run_date: str, delay_days: int = 1) -> str:
    """``run_date`` (``yyyyMMdd``) minus ``delay_days``, as ``yyyyMMdd``."""
    return (datetime.strptime(check_day(run_date), "%Y%m%d").date() - timedelta(days=delay_days)).strftime("%Y%m%d")


def build_day_partition_labels(hits: DataFrame, delay_days: int = 1) -> DataFrame:
    """For every parseable date of the hits taken as a run date: the load
    day's partition text and its ``yyyy-MM-dd 00:00:00`` start."""
    runs = hits.select(F.col("date").alias("run_date")).distinct()
    parsed = runs.select("run_date", parse_yyyymmdd("run_date").alias("_d")).where(F.col("_d").isNotNull())
    return parsed.select(
        "run_date",
        partition_date(F.col("_d"), delay_days).alias("partition"),
        day_start_text(F.date_sub(F.col("_d"), delay_days)).alias("day_start"))


def day_partition_label(spark: SparkSession, tables_dir: str, delay_days: int = 1) -> DataFrame:
    return build_day_partition_labels(read_table(spark, tables_dir, "all_sessions_raw"), delay_days)


# ------------------------------------------------------------- readiness


def readiness(tables: dict[str, DataFrame], day: str, day_col: str = "date") -> DataFrame:
    """``(table_name, day, row_count, ready)`` for each table.

    Each count filters on the day column with a literal, which reaches the
    Parquet scan as a pushed filter (and prunes partitions of partitioned
    tables).  A table without rows for the day still reports 0.
    """
    parts = []
    for name, df in tables.items():
        parts.append(df.where(F.col(day_col) == F.lit(check_day(day))).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.lit(day).alias("day"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("ready", F.col("row_count") > 0)


def check_ready(report: DataFrame, expected: int) -> list:
    """Collect a readiness report (one small row per table) and raise when
    fewer than ``expected`` tables are ready."""
    rows = report.collect()
    ready = sum(1 for r in rows if r["ready"])
    if ready < expected:
        raise LoadGateError(f"only {ready} of {expected} expected tables are ready for the day")
    return rows


def latest_common_day(tables: dict[str, DataFrame], day_col: str = "date") -> str:
    """The latest ``yyyyMMdd`` day for which every table has rows."""
    common = None
    for df in tables.values():
        days = df.select(F.col(day_col).alias("d")).where(parse_yyyymmdd("d").isNotNull()).distinct()
        common = days if common is None else common.join(days, "d", "left_semi")
    row = common.agg(F.max("d").alias("d")).first()
    if row is None or row["d"] is None:
        raise LoadGateError("the tables share no day")
    return row["d"]


def day_input_readiness(spark: SparkSession, tables_dir: str, day: str | None = None, expected: int = 2) -> DataFrame:
    """Rows per upstream table for one load day, and whether each is ready.

    The report is stored first; the job then fails if fewer than
    ``expected`` tables are ready.  Without ``day`` the latest day that all
    upstream tables hold is checked.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in ("all_sessions_raw", "rev_transactions")}
    day = day or latest_common_day(tables)
    location = new_run_dir(spark, "day_input_readiness")
    readiness(tables, day).write.parquet(location)
    report = spark.read.parquet(location)
    check_ready(report, expected)
    return report


# -------------------------------------------------------------- the load


@dataclass
class LoadConfig:
    """One daily load: where its tables live and which steps it runs.

    ``upstream`` maps table names to DataFrames checked before any write.
    ``staging`` is an ordered list of ``(table, step)``; a step takes
    ``(spark, load_id, day, run_id)`` and returns the day's rows for its
    table (a DataFrame function or a parameterised SQL text via
    :func:`sql_step`).  ``final`` is the last step, loading ``mart``.
    ``schemas`` gives each table's data columns as DDL.  ``upstream_sql``
    and ``staged_sql``, when given, replace the per-table counts of the two
    readiness checks with the caller's query (named parameter ``:day``,
    columns ``table_name`` and ``row_count``).  ``clear`` names further
    tables whose day partition is removed together with the mart's.
    """

    job: str
    upstream: dict
    staging: list
    final: Callable
    mart: str
    schemas: dict
    location: str
    expected_upstream: int | None = None
    expected_staged: int | None = None
    tables: dict = field(default_factory=dict)
    upstream_sql: str | None = None
    staged_sql: str | None = None
    clear: list = field(default_factory=list)


def sql_readiness(spark: SparkSession, sql: str, day: str) -> DataFrame:
    """A readiness report from the caller's query over ``:day``."""
    counts = spark.sql(sql, args={"day": check_day(day)})
    return counts.select(F.col("table_name").cast("string"), F.lit(day).alias("day"),
                         F.col("row_count").cast("bigint"), (F.col("row_count") > 0).alias("ready"))


def sql_step(text: str) -> Callable:
    """A step from SQL text with named parameters ``:load_id``, ``:day``, ``:run_id``."""
    def run(spark, load_id, day, run_id):
        return spark.sql(text, args={"load_id": load_id, "day": day, "run_id": run_id})
    return run


def _audit(spark: SparkSession, location: str, rows: list) -> None:
    spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(location)


def incremental_load(spark: SparkSession, cfg: LoadConfig, run_date: str, delay_days: int = 1,
                     run_id: str | None = None) -> dict:
    """Run one day's gated load and return ``{day, load_id, run_id, status, tables}``.

    ``tables`` maps logical table names to the catalog tables used.  An audit
    row per step goes to ``<location>/audit`` in a ``finally`` block, with the rows
    that the step checked, removed or wrote; a failed step is recorded under its own
    name and counts none.
    """
    day = load_day(run_date, delay_days)
    load_id = f"{cfg.job}_{datetime.strptime(run_date, '%Y%m%d').date()}"
    run_id = run_id or str(uuid.uuid4())
    audit_rows = []
    loaded = 0

    def record(step, status, count=0, message=None):
        audit_rows.append((load_id, run_id, step, status, count, message, datetime.now(timezone.utc)))

    names = cfg.tables or {t: f"{cfg.job}_{t}" for t in [s[0] for s in cfg.staging] + [cfg.mart]}
    cfg.tables = names
    status, step = "FAILED", "create_tables"
    try:
        for logical, catalog_name in names.items():
            create_day_table(spark, catalog_name, cfg.schemas[logical], f"{cfg.location}/{logical}")
        step = "input_readiness"
        expected = cfg.expected_upstream if cfg.expected_upstream is not None else len(cfg.upstream)
        report = sql_readiness(spark, cfg.upstream_sql, day) if cfg.upstream_sql else readiness(cfg.upstream, day)
        record(step, "SUCCESS", sum(r["row_count"] for r in check_ready(report, expected)))
        step = "partition_remove"
        removed = sum(drop_day(spark, names.get(table, table), day) for table in [cfg.mart, *cfg.clear])
        record(step, "SUCCESS", removed)
        for logical, stage in cfg.staging:
            step = f"stage:{logical}"
            record(step, "SUCCESS", overwrite_day(spark, stage(spark, load_id, day, run_id), names[logical], day))
        step = "mart_readiness"
        staged = {logical: spark.table(names[logical]) for logical, _ in cfg.staging}
        expected = cfg.expected_staged if cfg.expected_staged is not None else len(staged)
        if staged or cfg.staged_sql:
            report = (sql_readiness(spark, cfg.staged_sql, day) if cfg.staged_sql
                      else readiness(staged, day, day_col="day"))
            record(step, "SUCCESS", sum(r["row_count"] for r in check_ready(report, expected)))
        else:
            record(step, "SKIPPED", 0, "no staging steps")
        step = "final_load"
        loaded = overwrite_day(spark, cfg.final(spark, load_id, day, run_id), names[cfg.mart], day)
        record(step, "SUCCESS", loaded)
        status = "SUCCESS"
    except Exception as exc:
        record(step, "FAILED", message=str(exc))
        raise
    finally:
        record("load_end", status, loaded)
        _audit(spark, f"{cfg.location}/audit", audit_rows)
    return {"day": day, "load_id": load_id, "run_id": run_id, "status": status, "tables": names}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def sessions_day_config(spark: SparkSession, hits: DataFrame, location: str,
                        job: str = "day_load_sessions") -> LoadConfig:
    """Config of the one-day sessions load: hits of the day are staged
    unchanged, then loaded into the day-partitioned sessions mart."""
    view = unique_table_name("_hits")
    hits.createOrReplaceTempView(view)
    ddl = _ddl(SESSION_RAW_SCHEMA)
    cols = ", ".join(f"`{c}`" for c in SESSION_RAW_SCHEMA.names)
    suffix = uuid.uuid4().hex[:8]
    tables = {"stg_sessions": f"{job}_stg_{suffix}", "sessions_mart": f"{job}_mart_{suffix}"}
    return LoadConfig(
        job=job,
        upstream={"all_sessions_raw": hits},
        staging=[("stg_sessions", sql_step(f"SELECT {cols} FROM {view} WHERE date = :day"))],
        final=sql_step(f"SELECT {cols} FROM {tables['stg_sessions']} WHERE day = :day"),
        mart="sessions_mart",
        schemas={"stg_sessions": ddl, "sessions_mart": ddl},
        location=location,
        tables=tables,
    )


def latest_day(df: DataFrame, day_col: str = "date") -> str:
    """The latest ``yyyyMMdd`` day in ``day_col`` (one aggregated value)."""
    row = df.where(parse_yyyymmdd(day_col).isNotNull()).agg(F.max(day_col).alias("d")).first()
    return row["d"]


def day_load_sessions(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                      delay_days: int = 1) -> DataFrame:
    """Load one day of hits into a day-partitioned mart and return that day.

    Without ``run_date`` the run loads the latest day of the hits (run date
    = that day plus the delay).
    """
    hits = read_table(spark, tables_dir, "all_sessions_raw")
    if run_date is None:
        last = datetime.strptime(latest_day(hits), "%Y%m%d").date()
        run_date = (last + timedelta(days=delay_days)).strftime("%Y%m%d")
    cfg = sessions_day_config(spark, hits, new_run_dir(spark, "day_load_sessions"))
    result = incremental_load(spark, cfg, run_date, delay_days)
    return spark.table(result["tables"]["sessions_mart"]).where(F.col("day") == result["day"])


def staged_mart_transforms(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                           delay_days: int = 1) -> DataFrame:
    """Run the staged channel-revenue mart load for one day and return the
    mart's day partition.

    Staging, in order: the day's hits per (channel, session); the day's
    transaction lines, each delivered row once.  Final: per channel with hits
    or transactions, hits, sessions, transactions and product revenue.  Without ``run_date`` the
    latest day both upstream tables hold is loaded.
    """
    hits = read_table(spark, tables_dir, "all_sessions_raw")
    tx = read_table(spark, tables_dir, "rev_transactions")
    upstream = {"all_sessions_raw": hits, "rev_transactions": tx}
    if run_date is None:
        last = datetime.strptime(latest_common_day(upstream), "%Y%m%d").date()
        run_date = (last + timedelta(days=delay_days)).strftime("%Y%m%d")
    hv, tv = unique_table_name("_hits"), unique_table_name("_tx")
    hits.createOrReplaceTempView(hv)
    tx.createOrReplaceTempView(tv)
    suffix = uuid.uuid4().hex[:8]
    tables = {"stg_channel_sessions": f"mart_stg_sessions_{suffix}",
              "stg_transactions": f"mart_stg_tx_{suffix}",
              "channel_revenue": f"mart_channel_revenue_{suffix}"}
    cfg = LoadConfig(
        job="staged_mart_transforms",
        upstream=upstream,
        staging=[
            ("stg_channel_sessions", sql_step(
                f"SELECT channelGrouping, fullVisitorId, visitId, count(*) AS hits, :load_id AS load_id, "
                f":run_id AS run_id FROM {hv} WHERE date = :day GROUP BY channelGrouping, fullVisitorId, visitId")),
            ("stg_transactions", sql_step(
                f"SELECT channelGrouping, hits_transaction_transactionId AS transactionId, "
                f"hits_product_productSKU AS productSKU, hits_product_productRevenue AS productRevenue, "
                f":load_id AS load_id, :run_id AS run_id FROM (SELECT DISTINCT * FROM {tv} WHERE date = :day)")),
        ],
        final=sql_step(
            f"SELECT coalesce(s.channelGrouping, t.channelGrouping) AS channelGrouping, coalesce(s.hits, 0) AS hits, "
            f"coalesce(s.sessions, 0) AS sessions, coalesce(t.transactions, 0) AS transactions, "
            f"coalesce(t.revenue, 0) AS revenue, :load_id AS load_id, :run_id AS run_id FROM "
            f"(SELECT channelGrouping, sum(hits) AS hits, count(*) AS sessions FROM {tables['stg_channel_sessions']} "
            f"WHERE day = :day GROUP BY channelGrouping) s FULL JOIN "
            f"(SELECT channelGrouping, count(DISTINCT transactionId) AS transactions, "
            f"sum(productRevenue) AS revenue FROM {tables['stg_transactions']} WHERE day = :day "
            f"GROUP BY channelGrouping) t ON s.channelGrouping <=> t.channelGrouping"),
        mart="channel_revenue",
        schemas={
            "stg_channel_sessions": "channelGrouping string, fullVisitorId string, visitId bigint, hits bigint, "
                                    "load_id string, run_id string",
            "stg_transactions": "channelGrouping string, transactionId string, productSKU string, "
                                "productRevenue bigint, load_id string, run_id string",
            "channel_revenue": "channelGrouping string, hits bigint, sessions bigint, transactions bigint, "
                               "revenue bigint, load_id string, run_id string",
        },
        location=new_run_dir(spark, "staged_mart_transforms"),
        tables=tables,
    )
    result = incremental_load(spark, cfg, run_date, delay_days)
    return spark.table(tables["channel_revenue"]).where(F.col("day") == result["day"]).select(
        "day", "channelGrouping", "hits", "sessions", "transactions", "revenue")


# -------------------------------------------------------------- backfill


def backfill_by_day(spark: SparkSession, hits: DataFrame, name: str, location: str) -> DataFrame:
    """Write every hit into partition ``day = date`` of table ``name``,
    replacing exactly the days present in ``hits``; returns those days' rows."""
    create_day_table(spark, name, _ddl(SESSION_RAW_SCHEMA), location)
    rows = hits.select(*SESSION_RAW_SCHEMA.names, F.col("date").alias("day"))
    overwrite_present_days(rows, name)
    days = hits.select(F.col("date").alias("day")).distinct()
    return spark.table(name).join(days, "day", "left_semi")


def sessions_backfill_by_day(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Rewrite the whole hits history into a day-partitioned table."""
    hits = read_table(spark, tables_dir, "all_sessions_raw")
    name = table or unique_table_name("sessions_by_day")
    out = backfill_by_day(spark, hits, name, new_run_dir(spark, "sessions_backfill_by_day"))
    return out.select("fullVisitorId", "visitId", "date", "time", "type", "productSKU", "day")


