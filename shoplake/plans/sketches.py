"""Mergeable sketches of distinct counts and of frequent items: build, store, roll up.

A sketch per fine-grained group is stored once; coarser counts merge the
stored sketches and never reread the raw rows.  Distinct counts use Spark's HLL
sketches (``hll_sketch_agg``) at precision 15, frequent items those of
``approx_top_k_accumulate``; both are kept as columns of a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import generate_date_array, parse_yyyymmdd
from shoplake.functions.ecommerce import is_page_hit, utc_date
from shoplake.operators.aggregates import hll_estimate, hll_init, hll_merge, top_items_init, top_items_merge
from shoplake.operators.joins import unnest
from shoplake.session import new_run_dir, read_table, unique_table_name
from shoplake.sources.avro import AVRO_FORMAT
from shoplake.sources.catalog import table_create


# ------------------------------------------------------------ visitors


def build_day_country_sketches(hits: DataFrame) -> DataFrame:
    """One distinct-visitor sketch per (date, country); NULL country is a group."""
    return hits.groupBy("date", "country").agg(hll_init("fullVisitorId").alias("sketch"))


def store_daily_visitor_sketches(spark: SparkSession, tables_dir: str, location: str,
                                 table: str | None = None) -> str:
    """Build the day sketches from the hits and save them as a new Parquet
    table keyed by (date, country) whose files live at ``location``;
    returns ``location``, where later roll-ups read them."""
    sketches = build_day_country_sketches(read_table(spark, tables_dir, "all_sessions_raw"))
    table_create(sketches, table or unique_table_name("day_visitor_sketches"), location)
    return location


def daily_visitor_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one sketch per day and country, then report each stored sketch's
    estimate of distinct visitors."""
    location = store_daily_visitor_sketches(spark, tables_dir, new_run_dir(spark, "daily_visitor_sketches"))
    return spark.read.parquet(location).select(
        "date", "country", hll_estimate("sketch").alias("visitors"))


def country_visitor_rollup(spark: SparkSession, sketches_location: str) -> DataFrame:
    """Distinct visitors per country over all days, merged from stored day sketches."""
    return spark.read.parquet(sketches_location).groupBy("country").agg(
        hll_merge("sketch").alias("visitors"))


def sketch_bytes_interchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand day sketches over as binary Avro records and take them back.

    The sketches are written as ``(date, country, sketch bytes)`` Avro files,
    read back, and merged per country; each row reports the estimate from
    the exchanged bytes next to the estimate from sketches that never left
    Spark, and the number of sketches merged.
    """
    hits = read_table(spark, tables_dir, "all_sessions_raw")
    sketches = build_day_country_sketches(hits)
    folder = new_run_dir(spark, "sketch_bytes_interchange")
    sketches.write.format(AVRO_FORMAT).option("compression", "deflate").save(folder)
    returned = spark.read.format(AVRO_FORMAT).schema("date string, country string, sketch binary").load(folder)
    exchanged = returned.groupBy("country").agg(
        hll_merge("sketch").alias("visitors_from_exchange"), F.count(F.lit(1)).alias("sketches"))
    direct = sketches.groupBy("country").agg(hll_merge("sketch").alias("visitors_direct"))
    return exchanged.join(direct, exchanged["country"].eqNullSafe(direct["country"]), "full_outer").select(
        F.coalesce(exchanged["country"], direct["country"]).alias("country"),
        "sketches", "visitors_from_exchange", "visitors_direct")


def build_rolling_visitors(day_sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """``day`` and ``sketch`` to one row per calendar day with the distinct visitors of the last 1, 7 and 28 days.

    Each day's sketch is handed to every day whose longest span holds it, so hits are read once, for the day sketches,
    and a visitor who comes every day weighs no more than one who comes once.
    """
    calendar = day_sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(generate_date_array("first", "last")).alias("day"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
    handed = day_sketches.select(F.col("day").alias("from"), "sketch", ages).select(
        F.date_add("from", F.col("age")).alias("day"), "age", "sketch")
    counts = [F.coalesce(hll_merge(F.when(F.col("age") < n, F.col("sketch"))), F.lit(0).cast("bigint")).alias(f"visitors_{n}d")
              for n in spans]
    return calendar.join(handed, "day", "left").groupBy("day").agg(*counts)


def active_visitors_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors on each day and in the week and the four weeks that end with it."""
    hits = read_table(spark, tables_dir, "all_sessions_raw").withColumn("day", parse_yyyymmdd("date")).where("day is not null")
    folder = new_run_dir(spark, "active_visitors_rolling")
    table = table_create(hits.groupBy("day").agg(hll_init("fullVisitorId").alias("sketch")),
                         unique_table_name("visitor_day_sketches"), folder)
    return build_rolling_visitors(table)


# ------------------------------------------------------- frequent items


def build_day_sku_sketches(hits: DataFrame) -> DataFrame:
    """``day``, its number of ``hits`` and the ``sketch`` of the SKUs seen on its PAGE hits."""
    seen = hits.where(is_page_hit() & F.col("productSKU").isNotNull()).select(
        parse_yyyymmdd("date").alias("day"), "productSKU").where("day is not null")
    return seen.groupBy("day").agg(F.count("*").alias("hits"), top_items_init("productSKU").alias("sketch"))


def build_top_skus_by_week(day_sketches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed SKUs of every week, by its Monday, merged from the sketches of its days alone."""
    return day_sketches.groupBy(F.trunc("day", "week").alias("week")).agg(
        F.sum("hits").alias("hits"), top_items_merge("sketch", k).alias("top"))


def top_skus_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a sketch of each day's viewed products as a table, and merge these into the most viewed ones of each week."""
    days = build_day_sku_sketches(read_table(spark, tables_dir, "all_sessions_raw"))
    folder = new_run_dir(spark, "top_skus_by_week")
    return build_top_skus_by_week(table_create(days, unique_table_name("day_sku_sketches"), folder))


# ------------------------------------------------------------- blocks


def _block_ids(blocks: DataFrame) -> DataFrame:
    """One row per transaction element of each block row."""
    flat = unnest(blocks.select("block_id", "block_timestamp", "transactions"), "transactions", "tx")
    return flat.select("block_id", "block_timestamp", F.col("tx")["transaction_id"].alias("transaction_id"))


def build_block_sketches(blocks: DataFrame) -> DataFrame:
    """One sketch of non-NULL transaction ids per block id (and its UTC day).

    Copies of a block row feed the same sketch, which a distinct count does
    not notice; a block with only NULL ids gets a sketch estimating 0 and an
    empty array gives no sketch.
    """
    return _block_ids(blocks).groupBy("block_id", utc_date("block_timestamp").alias("day")).agg(
        hll_init("transaction_id").alias("sketch"))


def build_block_transaction_counts(blocks: DataFrame) -> DataFrame:
    """Distinct transaction ids per block: sketch per block, then merge per block."""
    return build_block_sketches(blocks).groupBy("block_id").agg(
        hll_merge("sketch").alias("approx_transactions"))


def block_transaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_block_transaction_counts(read_table(spark, tables_dir, "blocks"))


def build_daily_block_rollup(blocks: DataFrame) -> DataFrame:
    """Distinct transaction ids per UTC day, merged from per-block sketches."""
    return build_block_sketches(blocks).groupBy("day").agg(
        hll_merge("sketch").alias("approx_transactions"))


def daily_block_transactions_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_daily_block_rollup(read_table(spark, tables_dir, "blocks"))


def block_transactions_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction element of each block row, with its position."""
    blocks = read_table(spark, tables_dir, "blocks").select("block_id", "block_timestamp", "transactions")
    flat = unnest(blocks, "transactions", "tx", position="pos")
    return flat.select("block_id", "block_timestamp", "pos", F.col("tx")["transaction_id"].alias("transaction_id"))

