"""URL filters: fixed rules by host and path, and rules mined from labelled pages.

A URL's tokens are its host's labels and domains, the parts of its path and the
names of its query's parameters.  FP-growth finds the combinations of tokens that
often come with a bad label; those with enough pages, support, confidence and lift become
block rules.  Rules are matched by an inverted index from their rarest token: a URL
meets a rule when it meets all of the rule's tokens.  Fixed rules come first, and
of these the longest that fits.

Edge cases: a URL that is null or has no ``://`` has an empty host and path, no
tokens and so no rule; URLs are read whole, however long; repeated rows are judged alike; without labelled pages
there are no mined rules; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.stored import stored
from shoplake.session import read_table

SUPPORT = 0.001    # share of the labelled pages that a combination must cover
LEAST_PAGES = 3    # bad pages that a combination must cover, however few are labelled
CONFIDENCE = 0.6   # share of a combination's pages that must be bad
LIFT = 1.5         # times as many bad pages as among all labelled ones
BAD = "label=bad"


class HostRule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    HostRule("com", "/", "allow"),
    HostRule("example.com", "/en/", "block"),
    HostRule("www.example.com", "/en/", "allow"),
    HostRule("net", "/es/", "block"),
    HostRule("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL, marked by the part they come from."""
    labels = F.split(host_of(url), r"\.")
    domains = F.transform(labels, lambda _, i: F.concat(
        F.lit("host="), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))
    parts = F.transform(F.split(path_of(url), "/"), lambda p: F.concat(F.lit("path="), p))
    names = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1)),
                        lambda p: F.concat(F.lit("query="), p))
    tokens = F.filter(F.concat(domains, parts, names), lambda t: ~t.endswith("="))
    return F.coalesce(F.array_distinct(tokens), F.array().cast("array<string>"))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE,
               lift: float = LIFT, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``url`` and ``bad`` to ``rule`` (its number), ``tokens`` (rarest first) and ``confidence``; no rule contains another.

    A token that is a rule by itself is in no longer one, and a token with too few bad pages is in none, so neither
    reaches FP-growth.  Of tokens that stand on exactly the same pages one is enough.  So a long path that many
    pages share makes one item, not all combinations of its parts.
    """
    pages = stored(labelled.select(F.monotonically_increasing_id().alias("page"), "bad", url_tokens(F.col("url")).alias("tokens")),
                   "url_tokens")
    n_pages, n_bad = pages.agg(F.count("*"), F.count_if("bad")).first()
    least = max(math.ceil(support * n_pages), least_pages)
    sure = max(confidence, lift * n_bad / max(n_pages, 1))
    places = pages.select("page", "bad", F.explode("tokens").alias("token"))
    tokens = stored(places.groupBy("token").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("n_bad"),
        *(F.bit_xor(F.xxhash64("page", F.lit(i))).alias(f"pages_{i}") for i in (0, 1))).where(F.col("n_bad") >= least)
        .withColumn("confidence", F.col("n_bad") / F.col("n")), "frequent_tokens")
    single = tokens.where(F.col("confidence") >= sure).select(F.array("token").alias("tokens"), "confidence")
    items = tokens.where(F.col("confidence") < sure).groupBy("pages_0", "pages_1").agg(
        F.min("token").alias("token"), F.first("n").alias("n"))
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    baskets = stored(places.join(items, "token").groupBy("page", "bad").agg(F.collect_list("token").alias("items"))
                     .select(F.concat("items", label).alias("items")), "url_baskets")
    # Half a page less, so that rounding never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / max(baskets.count(), 1), 1.0),
                     minConfidence=min(sure, 1.0)).fit(baskets)
    found = stored(model.associationRules.where((F.col("consequent") == F.array(F.lit(BAD))) & (F.col("confidence") >= sure))
                   .select(F.xxhash64(F.sort_array("antecedent")).alias("rule"), "antecedent", "confidence"), "url_rules")
    ordered = (found.select("rule", "confidence", F.explode("antecedent").alias("token")).join(items, "token")
               .groupBy("rule", "confidence").agg(F.sort_array(F.collect_list(F.struct("n", "token")))["token"].alias("tokens")))
    ordered = stored(ordered, "ordered_rules")
    shorter = ordered.select(F.col("rule").alias("other"), F.col("tokens").alias("fewer"), F.get("tokens", F.lit(0)).alias("token"))
    wider = (ordered.select("rule", "tokens", F.explode("tokens").alias("token")).join(shorter, "token")
             .where((F.col("rule") != F.col("other")) & (F.size(F.array_except("fewer", "tokens")) == 0)))
    return single.select(F.xxhash64("tokens").alias("rule"), "tokens", "confidence").unionByName(
        ordered.join(wider.select("rule"), "rule", "left_anti"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` and its ``confidence`` for every distinct URL that meets all tokens of a rule.

    The index lists a rule under its rarest token, so common ones like ``host=com`` bring no candidates.
    """
    index = rules.select("tokens", "confidence", F.get("tokens", F.lit(0)).alias("token"))
    tokens = urls.select("url").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    met = (F.size("tokens") == 1) | (F.size(F.array_except("tokens", url_tokens(F.col("url")))) == 0)
    return tokens.join(index, "token").where(met).groupBy("url").agg(F.max("confidence").alias("confidence"))


def fitting_rule(host: Column, path: Column, rules: tuple[HostRule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        here = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        fits = F.when(here, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fits)
    return fits


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[HostRule, ...] = RULES, **mining) -> DataFrame:
    """Every row of ``pages`` in the struct ``row``, with ``host``, ``path``, ``rule``, ``verdict`` and
    ``confidence`` (that of the strongest mined rule it meets)."""
    mined = match_rules(pages, mine_rules(labelled, **mining)).withColumnRenamed("url", "met")
    rows = pages.select(F.struct("*").alias("row"), F.col("url").alias("url"))
    rows = rows.join(mined, F.col("url") == F.col("met"), "left").select(
        "row", "confidence", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fixed = fitting_rule(F.col("host"), F.col("path"), rules)
    return rows.withColumn("fixed", fixed).select(
        "row", "host", "path", "fixed.rule", F.coalesce("fixed.verdict", F.when(
            F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"), "confidence")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The URL filter's verdict on every page; pages of toxic or poor documents teach it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels")
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", F.coalesce(bad, F.lit(False)).alias("bad"))
    return judge_urls(pages, labelled).select("row.page_id", "host", "path", "rule", "verdict", "confidence")
