"""Jobs over clickstream hits (``all_sessions_raw``) and the product catalogue.

Each public job takes ``(spark, tables_dir)`` — a session and a folder of
Parquet tables — and returns a DataFrame.  The ``build_*`` functions hold
the DataFrame logic and take DataFrames, so they run unchanged on tables,
views or test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.dates import generate_date_array, parse_yyyymmdd
from shoplake.functions.ecommerce import (
    category_leaf,
    classify_hit_type,
    decode_action_type,
    is_page_hit,
    unique_session_id,
)
from shoplake.operators.aggregates import approx_distinct, top_k
from shoplake.operators.joins import lookup_join
from shoplake.operators.windows import with_position
from shoplake.plans.catalogue import PRODUCT_ORDER
from shoplake.schemas import SESSION_RAW_SCHEMA, conform
from shoplake.session import new_run_dir, read_table, table_path, unique_table_name
from shoplake.sources.avro import avro_read, avro_write
from shoplake.sources.catalog import table_create
from shoplake.sources.tables import external_name, external_table

SESSIONS = "all_sessions_raw"
PRODUCTS = "products"

# Columns of the session fact table, from the hit and then the product.
FACT_HIT_COLUMNS = ["fullVisitorId", "country", "city", "date", "visitId", "productQuantity",
                    "productSKU", "v2ProductName", "v2ProductCategory"]
FACT_PRODUCT_COLUMNS = ["stockLevel", "sentimentScore"]



def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SESSIONS)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCTS)


def with_session_id(hits: DataFrame, name: str = "unique_session_id") -> DataFrame:
    return hits.withColumn(name, unique_session_id())


# ---------------------------------------------------------------- cleaning


def build_clean_page_hits(hits: DataFrame) -> DataFrame:
    """PAGE hits with the three clean-ups, held to the 33-field session record.

    Category becomes its leaf segment, action codes become labels (an
    unknown code fails the job) and ``unique_session_id`` is added.  Map-only.
    """
    cleaned = (hits.where(is_page_hit())
               .withColumn("v2ProductCategory", category_leaf())
               .withColumn("eCommerceAction_type", decode_action_type())
               .withColumn("unique_session_id", unique_session_id()))
    return conform(cleaned, SESSIONS)


def export_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export cleaned PAGE hits to deflate Avro files; return the rows read back."""
    folder = new_run_dir(spark, "export_sessions")
    avro_write(build_clean_page_hits(_hits(spark, tables_dir)), folder, SESSIONS)
    return avro_read(spark, folder, SESSIONS)


def conform_sessions_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hits held to the declared 33-field session schema by name."""
    return conform(_hits(spark, tables_dir), SESSIONS)


# ------------------------------------------------------- external tables


def sessions_external(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hits as an external table over their files, schema declared."""
    path = table_path(tables_dir, SESSIONS)
    return external_table(spark, external_name("sessions_external", path), path, SESSION_RAW_SCHEMA)


def external_sessions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full scan of the external sessions table."""
    return sessions_external(spark, tables_dir).select(*SESSION_RAW_SCHEMA.names)


# ------------------------------------------------------------ fact table


def build_session_facts(hits: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned PAGE hits left-joined to every catalogue row of their SKU.

    Exact SKU match; NULL never matches; k matching rows give k fact rows.
    The catalogue side is small and is broadcast when adaptive execution
    measures it under the broadcast threshold; otherwise a sort-merge join
    with skew splitting runs.
    """
    page = hits.where(is_page_hit()).select(
        *[category_leaf().alias(c) if c == "v2ProductCategory" else F.col(c) for c in FACT_HIT_COLUMNS])
    prod = products.select(F.col("SKU").alias("_sku"), *FACT_PRODUCT_COLUMNS)
    joined = page.join(prod, page["productSKU"] == prod["_sku"], "left")
    return joined.select(*FACT_HIT_COLUMNS, *FACT_PRODUCT_COLUMNS)


def session_facts(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Build the session fact table and save it as a new table (fails if it exists)."""
    name = table or unique_table_name("session_facts")
    facts = build_session_facts(_hits(spark, tables_dir), _products(spark, tables_dir))
    return table_create(facts, name, new_run_dir(spark, "session_facts"))


def build_category_sentiment(hits: DataFrame, products: DataFrame) -> DataFrame:
    """Per category leaf of the fact rows: rows, matched rows, mean sentiment
    and least stock level.

    Computed without materialising the fact join: hits are counted per
    (category, SKU) and the catalogue is summarised per SKU first, so the
    join sees one row per pair instead of one per hit; a SKU's k catalogue
    rows weigh its hit count k times, exactly as the fact rows would.
    """
    page = hits.where(is_page_hit()).select(category_leaf().alias("v2ProductCategory"), "productSKU")
    per_pair = page.groupBy("v2ProductCategory", "productSKU").agg(F.count(F.lit(1)).alias("hits"))
    per_sku = products.groupBy(F.col("SKU").alias("_sku")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sentimentScore").alias("s_sum"),
        F.count("sentimentScore").alias("s_cnt"),
        F.min("stockLevel").alias("min_stock"))
    joined = per_pair.join(per_sku, per_pair["productSKU"] == per_sku["_sku"], "left")
    num = F.sum(F.col("hits") * F.col("s_sum"))
    den = F.sum(F.col("hits") * F.col("s_cnt"))
    return joined.groupBy("v2ProductCategory").agg(
        F.sum(F.col("hits") * F.coalesce(F.col("n"), F.lit(1))).alias("fact_rows"),
        F.sum(F.col("hits") * F.coalesce(F.col("n"), F.lit(0))).alias("matched_rows"),
        F.when(den > 0, num / den).alias("mean_sentiment"),
        F.min("min_stock").alias("min_stock"))


def category_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_category_sentiment(_hits(spark, tables_dir), _products(spark, tables_dir))


def build_unmatched_skus(hits: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs of PAGE hits with no exact catalogue row, their hit counts, and
    whether a catalogue SKU matches once white space is trimmed from both."""
    def trim_ws(c):
        return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")

    counts = (hits.where(is_page_hit() & F.col("productSKU").isNotNull())
              .groupBy("productSKU").agg(F.count(F.lit(1)).alias("hits")))
    skus = products.select(F.col("SKU").alias("_sku")).distinct()
    unmatched = counts.join(skus, counts["productSKU"] == skus["_sku"], "left_anti")
    trimmed = products.select(trim_ws(F.col("SKU")).alias("_trimmed")).distinct().withColumn("_hit", F.lit(True))
    out = unmatched.join(trimmed, trim_ws(unmatched["productSKU"]) == trimmed["_trimmed"], "left")
    return out.select("productSKU", "hits", F.coalesce(F.col("_hit"), F.lit(False)).alias("trimmed_match"))


def unmatched_session_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_unmatched_skus(_hits(spark, tables_dir), _products(spark, tables_dir))


def build_hit_product_lookup(hits: DataFrame, products: DataFrame) -> DataFrame:
    """Every hit once, enriched with the first catalogue row of its SKU."""
    left = hits.select("fullVisitorId", "visitId", "time", "type", "productSKU")
    right = products.select("SKU", *PRODUCT_ORDER)
    joined = lookup_join(left, right, "productSKU", "SKU", PRODUCT_ORDER)
    return joined.select("fullVisitorId", "visitId", "time", "type", "productSKU", "matched",
                         "name", "stockLevel", "sentimentScore")


def hit_product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_hit_product_lookup(_hits(spark, tables_dir), _products(spark, tables_dir))


# ------------------------------------------------- distinct counts, top-k


def build_sku_reach(hits: DataFrame) -> DataFrame:
    """Approximate distinct SKUs per (date, country, city)."""
    return hits.groupBy("date", "country", "city").agg(
        approx_distinct("productSKU").alias("count_of_products"))


def sku_reach_by_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sku_reach(_hits(spark, tables_dir))


def sku_reach_external(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same estimate over the external sessions table."""
    return build_sku_reach(sessions_external(spark, tables_dir))


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(spark, tables_dir).agg(approx_distinct("fullVisitorId").alias("visitors"))


def top_viewed_skus(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` SKUs on the most hits, exact counts."""
    return top_k(_hits(spark, tables_dir), "productSKU", k)


def top_revenue_skus(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the largest product revenue; negative revenue fails."""
    rev = F.col("productRevenue")
    guarded = F.when(rev < 0, F.raise_error(F.concat(F.lit("negative productRevenue: "), rev.cast("string")))) \
        .otherwise(rev)
    return top_k(_hits(spark, tables_dir), "productSKU", k, weight=guarded, weight_name="sum")


def approx_top_skus(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent SKUs of PAGE hits.

    Counts per SKU are as few as the catalogue's entries, so exact ones cost no
    more than a sketch, and stay right when no SKU stands out.
    """
    return top_k(_hits(spark, tables_dir).where(is_page_hit()), "productSKU", k)


# ------------------------------------------------- per day, visitor, session


def build_exact_visitors_by_day(hits: DataFrame) -> DataFrame:
    """Exact distinct visitors and sessions and hits per (date, country).

    Three aggregation levels, each shrinking the data before its shuffle:
    per session, per visitor, per day and country.  A visitor with a large
    share of all hits is spread over its sessions in the first level.
    """
    keys = ["date", "country"]
    per_session = hits.groupBy(*keys, "fullVisitorId", "visitId").agg(F.count(F.lit(1)).alias("hits"))
    per_visitor = per_session.groupBy(*keys, "fullVisitorId").agg(
        F.sum("hits").alias("hits"), F.count("visitId").alias("sessions"))
    return per_visitor.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("sessions").alias("sessions"),
        F.sum("hits").alias("hits"))


def exact_visitors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_exact_visitors_by_day(_hits(spark, tables_dir))


def build_visitor_activity(hits: DataFrame) -> DataFrame:
    """Per visitor: first and last day, sessions, hits and purchases.

    Hits are first counted per session, day and purchase.  Spark hashes these
    counts, but sorts its input for the least and greatest text and for several
    distinct counts; so that takes a few rows for each session, not all hits.
    """
    purchase = F.when(F.col("eCommerceAction_type") == "6", F.col("transactionId"))
    per_session = hits.groupBy("fullVisitorId", "visitId", "date", purchase.alias("purchase")).agg(
        F.count(F.lit(1)).alias("hits"))
    return per_session.groupBy("fullVisitorId").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("visitId").alias("sessions"),
        F.sum("hits").alias("hits"),
        F.countDistinct("purchase").alias("purchases"))


def visitor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_visitor_activity(_hits(spark, tables_dir))


def build_session_summary(hits: DataFrame) -> DataFrame:
    """One row per session: hits, PAGE hits, SKUs, purchase flag, revenue, days.

    The two distinct counts are sizes of sets that are bounded per session
    whatever its number of hits (by the catalogue and by the calendar), and
    the sets are deduplicated per task before the shuffle; one aggregation
    replaces the expand-and-regroup plan of two distinct aggregates.
    """
    keyed = with_session_id(hits).where(F.col("unique_session_id").isNotNull())
    return keyed.groupBy("unique_session_id", "fullVisitorId", "visitId").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(is_page_hit()).alias("page_hits"),
        F.array_size(F.collect_set("productSKU")).cast("bigint").alias("skus"),
        F.bool_or(F.coalesce(F.col("eCommerceAction_type") == "6", F.lit(False))).alias("purchased"),
        F.max("totalTransactionRevenue").alias("revenue"),
        F.array_size(F.collect_set("date")).cast("bigint").alias("dates"))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_session_summary(_hits(spark, tables_dir))


def build_session_page_paths(hits: DataFrame) -> DataFrame:
    """Per session, page paths of its PAGE hits by time, ties by path (NULL first)."""
    keyed = with_session_id(hits.where(is_page_hit())).where(F.col("unique_session_id").isNotNull())
    ordered = F.sort_array(F.collect_list(F.struct("time", "pagePathLevel1")))
    grouped = keyed.groupBy("unique_session_id", "fullVisitorId", "visitId").agg(ordered.alias("_hits"))
    return grouped.select(
        "unique_session_id", "fullVisitorId", "visitId",
        F.transform("_hits", lambda h: h["pagePathLevel1"]).alias("paths"),
        F.array_size("_hits").alias("hit_count"))


def session_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_session_page_paths(_hits(spark, tables_dir))


def build_session_minute_grid(hits: DataFrame) -> DataFrame:
    """Per session, all minute offsets it spans and the minutes with hits.

    Minutes are collected as a set, deduplicated per task before the
    shuffle, so a long session ships at most one value per active minute.
    """
    keyed = with_session_id(hits).where(F.col("unique_session_id").isNotNull() & F.col("time").isNotNull())
    minute = F.floor(F.col("time") / F.lit(60000)).cast("bigint")
    grouped = keyed.groupBy("unique_session_id").agg(
        F.max(minute).alias("_last"), F.collect_set(minute).alias("_active"))
    slots = F.when(F.col("_last") >= 0, F.sequence(F.lit(0).cast("bigint"), F.col("_last"))) \
        .otherwise(F.array().cast("array<bigint>"))
    return grouped.select("unique_session_id", slots.alias("minute_slots"),
                          F.sort_array("_active").alias("active_minutes"))


def session_minute_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_session_minute_grid(_hits(spark, tables_dir))


def build_action_funnel(hits: DataFrame) -> DataFrame:
    """Per (date, action label): PAGE hits and distinct sessions."""
    page = hits.where(is_page_hit()).select(
        "date", decode_action_type().alias("action"), unique_session_id().alias("sid"))
    return page.groupBy("date", "action").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("sid").alias("sessions"))


def action_funnel_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_action_funnel(_hits(spark, tables_dir))


def hit_type_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per type class; an unknown type fails with its value named."""
    return _hits(spark, tables_dir).groupBy(classify_hit_type().alias("hit_class")).agg(
        F.count(F.lit(1)).alias("hits"))


def build_country_ranking(hits: DataFrame) -> DataFrame:
    """Countries by PAGE hits, most first, with a gap-free position.

    The position window runs over one row per country, after aggregation.
    """
    counts = (hits.where(is_page_hit() & F.col("country").isNotNull())
              .groupBy("country").agg(F.count(F.lit(1)).alias("hits")))
    ranked = with_position(counts, [F.col("hits").desc(), F.col("country").asc()])
    return ranked.select("position", "country", "hits")


def country_hit_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_country_ranking(_hits(spark, tables_dir))


def build_daily_hit_calendar(hits: DataFrame) -> DataFrame:
    """Every day from the first to the last parsed hit date, with hit counts.

    Hits are counted per date text first; the calendar is generated from
    the two bounds and joined to the counts.
    """
    per_day = (hits.groupBy("date").agg(F.count(F.lit(1)).alias("hits"))
               .select(parse_yyyymmdd("date").alias("day"), "hits")
               .where(F.col("day").isNotNull())
               .groupBy("day").agg(F.sum("hits").alias("hits")))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(generate_date_array(F.col("lo"), F.col("hi"))).alias("day"))
    return calendar.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("hits"), F.lit(0).cast("bigint")).alias("hits"))


def daily_hit_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_daily_hit_calendar(_hits(spark, tables_dir))


# Funnel steps by action code: product detail view, add to cart, check out,
# completed purchase.
FUNNEL_STEPS = [("detail", "2"), ("cart", "3"), ("checkout", "5"), ("purchase", "6")]


def build_funnel_conversion(hits: DataFrame) -> DataFrame:
    """Per day: sessions with hits that day, sessions reaching each funnel
    step that day, and step-to-step conversion rates: the share of a step's
    sessions that also reached the next.

    Hits are first reduced to one row per (day, session) with a flag per
    step, so the per-day aggregation sees sessions, not hits.
    """
    keyed = with_session_id(hits).where(F.col("unique_session_id").isNotNull())
    action = F.col("eCommerceAction_type")
    per_session = keyed.groupBy("date", "unique_session_id").agg(
        *[F.bool_or(F.coalesce(action == code, F.lit(False))).alias(step) for step, code in FUNNEL_STEPS])
    per_day = per_session.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(F.col(step)).alias(f"{step}_sessions") for step, _ in FUNNEL_STEPS],
        *[F.count_if(F.col(a) & F.col(b)).alias(f"{a}_and_{b}")
          for (a, _), (b, _) in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:])])

    def rate(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    return per_day.select(
        "date", "sessions", *[f"{step}_sessions" for step, _ in FUNNEL_STEPS],
        rate("detail_and_cart", "detail_sessions").alias("detail_to_cart"),
        rate("cart_and_checkout", "cart_sessions").alias("cart_to_checkout"),
        rate("checkout_and_purchase", "checkout_sessions").alias("checkout_to_purchase"),
        rate("purchase_sessions", "sessions").alias("session_conversion"))


def funnel_conversion_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_funnel_conversion(_hits(spark, tables_dir))


def build_category_revenue(hits: DataFrame) -> DataFrame:
    """Per (date, category leaf) of completed-purchase hits: product revenue,
    units and distinct purchasing sessions.

    Hits are reduced per (date, category, session) before the per-day
    aggregation, so a busy category ships one row per session.
    """
    purchases = with_session_id(hits.where(F.col("eCommerceAction_type") == "6")).select(
        "date", category_leaf().alias("v2ProductCategory"), "unique_session_id", "productRevenue", "productQuantity")
    per_session = purchases.groupBy("date", "v2ProductCategory", "unique_session_id").agg(
        F.sum("productRevenue").alias("revenue"), F.sum("productQuantity").alias("units"))
    return per_session.groupBy("date", "v2ProductCategory").agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("bigint")).alias("revenue"),
        F.coalesce(F.sum("units"), F.lit(0).cast("bigint")).alias("units"),
        F.count("unique_session_id").alias("sessions"))


def category_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_category_revenue(_hits(spark, tables_dir))


def build_landing_pages(hits: DataFrame) -> DataFrame:
    """Per day and landing page: sessions that started there and how many bounced.

    A session's landing page is the path of its first PAGE hit by time (ties
    by path, NULL first), and its day that hit's date; a session bounces
    when it has exactly one PAGE hit.  The first hit is the minimum of a
    struct, aggregated partially, so a long session never sorts its hits.
    """
    page = with_session_id(hits.where(is_page_hit())).where(F.col("unique_session_id").isNotNull())
    per_session = page.groupBy("unique_session_id").agg(
        F.min(F.struct("time", "pagePathLevel1", "date")).alias("first"),
        F.count(F.lit(1)).alias("page_hits"))
    landed = per_session.select(
        F.col("first")["date"].alias("date"), F.col("first")["pagePathLevel1"].alias("landing_page"), "page_hits")
    return landed.groupBy("date", "landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("page_hits") == 1).alias("bounces")).withColumn(
        "bounce_rate", F.col("bounces") / F.col("sessions"))


def session_landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_landing_pages(_hits(spark, tables_dir))


def build_sku_view_to_purchase(hits: DataFrame) -> DataFrame:
    """Per SKU: sessions with a product detail view of it, sessions that
    bought it, and the share of viewing sessions that bought it.

    Hits are first reduced to one row per (SKU, session) with two flags, so
    a popular SKU's hits are combined per task before the shuffle.
    """
    keyed = with_session_id(hits).where(F.col("unique_session_id").isNotNull() & F.col("productSKU").isNotNull())
    action = F.col("eCommerceAction_type")
    per_session = keyed.groupBy("productSKU", "unique_session_id").agg(
        F.bool_or(action == "2").alias("viewed"), F.bool_or(action == "6").alias("bought"))
    per_sku = per_session.groupBy("productSKU").agg(
        F.count_if("viewed").alias("view_sessions"),
        F.count_if("bought").alias("purchase_sessions"),
        F.count_if(F.col("viewed") & F.col("bought")).alias("viewed_and_bought"))
    return per_sku.withColumn("view_to_purchase", F.when(
        F.col("view_sessions") > 0, F.col("viewed_and_bought") / F.col("view_sessions")))


def sku_view_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_sku_view_to_purchase(_hits(spark, tables_dir))


def build_channel_engagement(hits: DataFrame) -> DataFrame:
    """Per (date, channel): sessions, mean session pageviews and time on
    site, and sessions with a completed purchase.

    Session totals repeat on every hit, so each session contributes its
    greatest value once; hits are reduced per (date, channel, session)
    before the per-day aggregation.
    """
    keyed = with_session_id(hits).where(F.col("unique_session_id").isNotNull())
    per_session = keyed.groupBy("date", "channelGrouping", "unique_session_id").agg(
        F.max("pageviews").alias("pageviews"),
        F.max("timeOnSite").alias("timeOnSite"),
        F.bool_or(F.col("eCommerceAction_type") == "6").alias("purchased"))
    return per_session.groupBy("date", "channelGrouping").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("pageviews").alias("mean_pageviews"),
        F.avg("timeOnSite").alias("mean_time_on_site"),
        F.count_if("purchased").alias("purchasing_sessions"))


def channel_engagement_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_channel_engagement(_hits(spark, tables_dir))


def build_catalogue_by_category(products: DataFrame, clean_hits: DataFrame) -> DataFrame:
    """One record per shop category with the catalogue rows of all SKUs that hits name under it.

    SKUs that no hit gives a category belong to the null category.
    """
    named = clean_hits.select(F.col("productSKU").alias("SKU"), F.col("v2ProductCategory").alias("category")).where(
        "SKU is not null and category is not null").distinct()
    row = F.struct("SKU", "name", "stockLevel", "sentimentScore")
    return products.join(named, "SKU", "left").groupBy("category").agg(F.sort_array(F.collect_list(row)).alias(
        "catalogue")).withColumn("product_count", F.array_size("catalogue"))


def catalogue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalogue nested by shop category."""
    return build_catalogue_by_category(_products(spark, tables_dir), build_clean_page_hits(_hits(spark, tables_dir)))
