"""Connected components of links between ids, by large and small stars.

Each round rewires the links of every id to the smallest id next to it, until
every component is a star around its smallest id.  The links stay distributed,
and their number never grows.  They are merged, not broadcast: Spark would judge
by their files, which are over ten times smaller than the links in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``a`` and ``b`` (linked ids) to ``id`` and ``component``, its smallest reachable id.

    Holds every id that is not the smallest of its component; links with a null and links of an
    id with itself count for nothing.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
    stars = stored(stars.distinct(), "links")
    state = None
    while True:
        state, before = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first(), state
        if state == before:
            return stars.hint("merge")
        stars = stored(small_star(large_star(stars)), "links")


def large_star(stars: DataFrame) -> DataFrame:
    """Link the larger neighbours of every id to its smallest one."""
    both = stars.unionByName(stars.select(F.col("component").alias("id"), F.col("id").alias("component")))
    least = both.groupBy("id").agg(F.min("component").alias("least"))
    return (both.where("component > id").join(least.hint("merge"), "id")
            .select(F.col("component").alias("id"), F.least("id", "least").alias("component")).distinct())


def small_star(stars: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("id").agg(F.min("component").alias("least"))
    others = stars.join(least.hint("merge"), "id").where("component <> least").select(
        F.col("component").alias("id"), F.col("least").alias("component"))
    return others.unionByName(least.select("id", F.col("least").alias("component"))).distinct()
