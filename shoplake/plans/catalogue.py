"""Jobs over the product catalogue and revenue transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import parse_yyyymmdd
from shoplake.operators.aggregates import first_row_by
from shoplake.operators.joins import cogroup
from shoplake.session import read_table

# Fixed order that picks "the first" of several catalogue rows of one SKU.
PRODUCT_ORDER = ["name", "orderedQuantiy", "stockLevel", "restockingLeadTime", "sentimentScore",
                 "sentimentMagnitude"]


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rev_transactions")


def deliveries(tx: DataFrame) -> DataFrame:
    """Transactions with exact duplicate rows (double deliveries) removed.

    Duplicates are whole-row equal, so every column is part of the key; the
    dedup aggregates partially per task before its shuffle.
    """
    return tx.dropDuplicates()


def build_products_dedup(products: DataFrame) -> DataFrame:
    """One catalogue row per exact SKU, the first by the fixed product order,
    with the number of rows the SKU had."""
    return first_row_by(products, ["SKU"], PRODUCT_ORDER, count_col="copies")


def products_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_products_dedup(read_table(spark, tables_dir, "products"))


def build_products_as_array(products: DataFrame) -> DataFrame:
    """The whole input as one sorted array of (SKU, name, stockLevel,
    sentimentScore) structs, and its length (``ARRAY(subquery)``).

    The result is a single value, so every row passes through one task:
    use it only on inputs of a known small size.
    """
    rows = F.struct("SKU", "name", "stockLevel", "sentimentScore")
    return products.agg(F.sort_array(F.collect_list(rows)).alias("catalogue")).select(
        "catalogue", F.array_size("catalogue").alias("product_count"))


def build_revenue_by_day_channel(tx: DataFrame) -> DataFrame:
    """Per (date, channel): distinct transactions, product revenue, refunds."""
    return deliveries(tx).groupBy("date", "channelGrouping").agg(
        F.countDistinct("hits_transaction_transactionId").alias("transactions"),
        F.coalesce(F.sum("hits_product_productRevenue"), F.lit(0).cast("bigint")).alias("revenue"),
        F.coalesce(F.sum("hits_product_productRefundAmount"), F.lit(0).cast("bigint")).alias("refunds"))


def revenue_by_day_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_revenue_by_day_channel(_tx(spark, tables_dir))


def build_refunds_by_sku(tx: DataFrame) -> DataFrame:
    """Per SKU with refunds: refunded lines and amount, revenue, refund ratio."""
    refund = F.col("hits_product_productRefundAmount")
    per_sku = (deliveries(tx).where(F.col("hits_product_productSKU").isNotNull())
               .groupBy(F.col("hits_product_productSKU").alias("SKU")).agg(
                   F.count(refund).alias("refund_lines"),
                   F.sum(refund).alias("refunded"),
                   F.coalesce(F.sum("hits_product_productRevenue"), F.lit(0).cast("bigint")).alias("revenue")))
    return per_sku.where(F.col("refund_lines") > 0).select(
        "SKU", "refund_lines", "refunded", "revenue",
        F.when(F.col("revenue") != 0, F.col("refunded").cast("double") / F.col("revenue")).alias("refund_ratio"))


def refunds_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_refunds_by_sku(_tx(spark, tables_dir))


def build_transaction_summary(tx: DataFrame) -> DataFrame:
    """One row per transaction id: lines, units, revenue, recorded revenue, SKUs."""
    return deliveries(tx).groupBy(F.col("hits_transaction_transactionId").alias("transactionId")).agg(
        F.min("date").alias("date"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("hits_product_productQuantity"), F.lit(0).cast("bigint")).alias("units"),
        F.coalesce(F.sum("hits_product_productRevenue"), F.lit(0).cast("bigint")).alias("product_revenue"),
        F.max("hits_transaction_transactionRevenue").alias("recorded_revenue"),
        F.countDistinct("hits_product_productSKU").alias("skus"))


def transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_transaction_summary(_tx(spark, tables_dir))


def build_purchase_rows_union(hits: DataFrame, tx: DataFrame) -> DataFrame:
    """Purchased lines from hits and from transactions in one shape."""
    from_hits = hits.where((F.col("eCommerceAction_type") == "6") & F.col("transactionId").isNotNull()).select(
        F.lit("sessions").alias("source"), "transactionId", "date", "productSKU", "productQuantity",
        "productRevenue")
    from_tx = tx.select(
        F.lit("transactions").alias("source"),
        F.col("hits_transaction_transactionId").alias("transactionId"), "date",
        F.col("hits_product_productSKU").alias("productSKU"),
        F.col("hits_product_productQuantity").alias("productQuantity"),
        F.col("hits_product_productRevenue").alias("productRevenue"))
    return from_hits.unionByName(from_tx)


def purchase_rows_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_purchase_rows_union(read_table(spark, tables_dir, "all_sessions_raw"), _tx(spark, tables_dir))


def build_sku_cogroup(products: DataFrame, tx: DataFrame) -> DataFrame:
    """Per SKU: its catalogue rows and its distinct transaction ids."""
    prod = products.select(F.col("SKU"), F.struct("name", "stockLevel", "sentimentScore").alias("row"))
    ids = tx.select(F.col("hits_product_productSKU").alias("SKU"),
                    F.col("hits_transaction_transactionId").alias("tid"))
    return cogroup(
        {"product_rows": prod, "transaction_ids": ids}, "SKU",
        {"product_rows": F.sort_array(F.collect_list("row")),
         "transaction_ids": F.sort_array(F.collect_set("tid"))})


def sku_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sku_cogroup(read_table(spark, tables_dir, "products"), _tx(spark, tables_dir))


def build_sku_pairs(tx: DataFrame) -> DataFrame:
    """Every two SKUs that share a basket: in how many, and how much more often than by chance.

    A basket's SKUs meet in a join on the transaction, whose large keys adaptive execution splits, and each task adds
    up its pairs before they are shuffled.  The result has a row for every pair, so no basket makes more than it holds.
    """
    baskets = tx.select(F.col("hits_transaction_transactionId").alias("basket"), F.col("hits_product_productSKU").alias("sku")
                        ).where("basket is not null and sku is not null").distinct()
    sizes = baskets.groupBy("sku").agg(F.count("*").alias("baskets"))
    total = baskets.agg(F.countDistinct("basket").alias("total"))
    a, b = (baskets.withColumnRenamed("sku", f"sku_{s}") for s in "ab")
    pairs = a.join(b, "basket").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("together"))
    for s in "ab":
        pairs = pairs.join(sizes.select(F.col("sku").alias(f"sku_{s}"), F.col("baskets").alias(f"baskets_{s}")), f"sku_{s}")
    lift = F.col("together").cast("double") * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.join(F.broadcast(total)).select(  # one row with one number
        "sku_a", "sku_b", "together", "baskets_a", "baskets_b", lift.alias("lift"))


def sku_pairs_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products are bought together."""
    return build_sku_pairs(_tx(spark, tables_dir))


def build_restock_plan(products: DataFrame, tx: DataFrame) -> DataFrame:
    """Per catalogue SKU, the days its stock lasts at the mean daily sales of the whole period, and whether that is less
    than it takes to restock."""
    units = deliveries(tx).where("hits_product_productSKU is not null").groupBy(
        F.col("hits_product_productSKU").alias("SKU")).agg(F.sum("hits_product_productQuantity").alias("units"))
    day = parse_yyyymmdd("date")
    period = tx.agg((F.datediff(F.max(day), F.min(day)) + 1).alias("days"))
    sold = build_products_dedup(products).join(units, "SKU", "left").join(F.broadcast(period)).select(  # one row
        "SKU", "name", "stockLevel", "restockingLeadTime", F.coalesce("units", F.lit(0).cast("bigint")).alias("units"), "days")
    rated = sold.withColumn("daily_units", F.col("units").cast("double") / F.col("days"))
    lasts = F.when(F.col("units") != 0, F.col("stockLevel") / F.col("daily_units"))
    return rated.select("SKU", "name", "stockLevel", "restockingLeadTime", "units", "daily_units",
                        lasts.alias("days_left"), (lasts < F.col("restockingLeadTime")).alias("reorder"))


def restock_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products to reorder now."""
    return build_restock_plan(read_table(spark, tables_dir, "products"), _tx(spark, tables_dir))
