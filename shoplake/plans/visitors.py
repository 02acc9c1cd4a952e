"""Jobs over what visitors do across their hits and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.dates import parse_yyyymmdd
from shoplake.session import read_table

SESSION = ["fullVisitorId", "visitId"]
DAY_SECONDS = 86_400


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "all_sessions_raw")


# ------------------------------------------------------------- attribution


def session_channels(hits: DataFrame) -> DataFrame:
    """One row per session: its ``channel`` (that of its earliest hit, ties by text), whether it is a ``purchase``, and
    its greatest ``revenue``.

    The first level groups by channel too, so that it works on plain numbers and combines in every task.
    """
    bought = (F.col("eCommerceAction_type") == "6") & F.col("transactionId").isNotNull()
    per_channel = hits.where("visitId is not null").groupBy(*SESSION, "channelGrouping").agg(
        F.min("time").alias("time"), F.max(F.coalesce(bought, F.lit(False))).alias("purchase"),
        F.max("totalTransactionRevenue").alias("revenue"))
    return per_channel.groupBy(*SESSION).agg(
        F.min(F.struct("time", "channelGrouping")).alias("first"), F.max("purchase").alias("purchase"),
        F.max("revenue").alias("revenue")).select(*SESSION, F.col("first.channelGrouping").alias("channel"), "purchase", "revenue")


def build_purchase_attribution(hits: DataFrame, unattributed: str = "Direct") -> DataFrame:
    """Each purchase with the visitor's latest session, up to the purchase, whose channel isn't ``unattributed``.

    Sessions are looked back through day by day: within a visitor's day, and over the last fitting session of each earlier
    day.  So a visitor with a large share of all sessions never comes to one sort with all of them.
    """
    source = F.when(F.col("channel") != unattributed, F.struct("visitId", "channel"))
    sessions = session_channels(hits).withColumn("day", F.floor(F.col("visitId") / DAY_SECONDS)).withColumn("source", source)
    same_day = Window.partitionBy("fullVisitorId", "day").orderBy("visitId").rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy("fullVisitorId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = sessions.groupBy("fullVisitorId", "day").agg(F.max("source").alias("source")).select(
        "fullVisitorId", "day", F.last("source", ignorenulls=True).over(days_before).alias("earlier"))
    purchases = sessions.withColumn("today", F.last("source", ignorenulls=True).over(same_day)).where("purchase")
    credited = F.coalesce("today", "earlier", F.struct("visitId", "channel"))
    return purchases.join(earlier, ["fullVisitorId", "day"]).select(
        *SESSION, "channel", credited["visitId"].alias("credited_visitId"), credited["channel"].alias("credited_channel"),
        "revenue")


def purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases credited to the marketing channel that last brought the visitor in, looking past direct visits."""
    return build_purchase_attribution(_hits(spark, tables_dir))


# ------------------------------------------------------------------- carts


def build_abandoned_carts(hits: DataFrame) -> DataFrame:
    """What is left in the carts of sessions without a purchase.

    Taking a SKU out empties the cart of it, so only additions after the last removal count: additions are summed by
    their time, removals reduced to the latest, and the two compared.  No list of a session's events is built.
    """
    hits = hits.where("visitId is not null")
    cart = [*SESSION, "productSKU"]
    added = hits.where("eCommerceAction_type = '3' and productSKU is not null").dropDuplicates().groupBy(*cart, "time").agg(
        F.sum("productQuantity").alias("quantity"), F.sum(F.col("productQuantity") * F.col("productPrice")).alias("amount"))
    removed = hits.where("eCommerceAction_type = '4' and productSKU is not null").groupBy(*cart).agg(
        F.max("time").alias("removed"))
    bought = hits.where("eCommerceAction_type = '6'").select(*SESSION).distinct()
    total = lambda column: F.coalesce(F.sum(column), F.lit(0).cast("bigint")).alias(column)
    return (added.join(removed, cart, "left").where("removed is null or time > removed").join(bought, SESSION, "left_anti")
            .groupBy(*cart).agg(F.max("time").alias("last_added"), total("quantity"), total("amount")))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products that sessions without a purchase left in their carts, with quantity and value."""
    return build_abandoned_carts(_hits(spark, tables_dir))


# --------------------------------------------------------------- retention


def build_weekly_retention(hits: DataFrame) -> DataFrame:
    """Per week of first visits and later week, how many of its visitors came back.

    A visitor becomes one short list of weeks; nothing is counted distinct over raw hits.
    """
    weeks = hits.select("fullVisitorId", F.trunc(parse_yyyymmdd("date"), "week").alias("week")).where("week is not null")
    visitors = weeks.groupBy("fullVisitorId").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    grid = visitors.select("cohort_week", F.explode("weeks").alias("week")).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count("*").alias("visitors"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_week"))
    return grid.withColumn("cohort_size", size).withColumn("retention", F.col("visitors") / F.col("cohort_size"))


def weekly_visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the visitors first seen in a week come back in each later week."""
    return build_weekly_retention(_hits(spark, tables_dir))
