"""Distances between shop cities.

City points are a reference table; hits are aggregated per (country, city)
before they meet it, so the join sees one row per city, never one per hit.
Every output row relates a city to one partner (its country's hub), so the
work is linear in the number of cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.geo import is_usable_point, st_boundary, st_distance, st_makeline, wkt_linestring
from shoplake.session import new_run_dir, read_table


def split_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable points with a ``pt`` struct, left-out rows).

    Usable: both coordinates present, latitude within [-90, 90] and longitude
    within [-180, 180]; longitude comes first.
    """
    ok = is_usable_point("lon", "lat")
    usable = points.where(ok).withColumn("pt", F.struct(F.col("lon").cast("double").alias("lon"),
                                                        F.col("lat").cast("double").alias("lat")))
    return usable, points.where(~ok)


def build_country_hubs(hits: DataFrame, usable: DataFrame) -> DataFrame:
    """Per country, the usable point with the most hits (ties: smaller city_id).

    A country whose usable points have no hits has no hub.
    """
    per_city = hits.groupBy("country", "city").agg(F.count(F.lit(1)).alias("hits"))
    scored = usable.join(per_city, ["country", "city"], "inner")
    best = scored.groupBy("country").agg(
        F.max(F.struct(F.col("hits"), (-F.col("city_id")).alias("neg_id"), F.col("city_id"), F.col("pt")))
        .alias("hub"))
    return best.select("country", F.col("hub")["city_id"].alias("hub_city_id"), F.col("hub")["pt"].alias("hub_pt"))


def build_city_distance_to_hub(hits: DataFrame, points: DataFrame) -> DataFrame:
    """Each usable city's great-circle distance to its country's hub."""
    usable, _ = split_points(points)
    hubs = build_country_hubs(hits, usable)
    joined = usable.join(hubs, "country", "inner")
    return joined.select("city_id", "country", "city", "hub_city_id",
                         st_distance(F.col("pt"), F.col("hub_pt")).alias("metres"))


def city_distance_to_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each city to its country's busiest city; left-out points
    are written to a quarantine table."""
    points = read_table(spark, tables_dir, "city_points")
    _, left_out = split_points(points)
    left_out.write.parquet(new_run_dir(spark, "city_points_quarantine"))
    return build_city_distance_to_hub(read_table(spark, tables_dir, "all_sessions_raw"), points)


def build_city_hub_routes(hits: DataFrame, points: DataFrame) -> DataFrame:
    """Each usable city's route line to its country's hub, the line's
    boundary (empty for the hub itself, a closed line) and its WKT text."""
    usable, _ = split_points(points)
    hubs = build_country_hubs(hits, usable)
    joined = usable.join(hubs, "country", "inner").withColumn("line", st_makeline(F.col("pt"), F.col("hub_pt")))
    return joined.select("city_id", "hub_city_id", "line", st_boundary("line").alias("boundary"),
                         wkt_linestring("line").alias("line_wkt"),
                         st_distance(F.col("pt"), F.col("hub_pt")).alias("metres"))


def city_hub_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_city_hub_routes(read_table(spark, tables_dir, "all_sessions_raw"),
                                 read_table(spark, tables_dir, "city_points"))
