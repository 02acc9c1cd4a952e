"""Geography on plain structs.

A point is ``struct<lon:double, lat:double>``, longitude first; a line is an
array of points.  Distances use the haversine formula on a sphere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import double_text

# Mean Earth radius in metres used for all distances.
EARTH_RADIUS_M = 6_371_008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable_point(lon, lat) -> Column:
    """Both coordinates present, latitude in [-90, 90], longitude in [-180, 180]."""
    lon, lat = _col(lon), _col(lat)
    return F.coalesce(lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0), F.lit(False))


def st_geogpoint(lon, lat) -> Column:
    """A point from longitude and latitude; latitude outside [-90, 90]
    fails the query, a NULL coordinate gives NULL."""
    lon, lat = _col(lon), _col(lat)
    point = F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))
    return (
        F.when(lon.isNull() | lat.isNull(), F.lit(None))
        .when(~lat.between(-90.0, 90.0),
              F.raise_error(F.concat(F.lit("latitude out of range: "), lat.cast("string"))))
        .otherwise(point)
    )


def st_makeline(a, b) -> Column:
    """A line from two points."""
    return F.array(_col(a), _col(b))


def st_boundary(line) -> Column:
    """End points of a line; empty when the line is closed."""
    line = _col(line)
    first, last = F.element_at(line, 1), F.element_at(line, -1)
    closed = (first["lon"] == last["lon"]) & (first["lat"] == last["lat"])
    return F.when(closed, F.array().cast("array<struct<lon:double,lat:double>>")).otherwise(F.array(first, last))


def st_distance(a, b) -> Column:
    """Great-circle distance in metres between two points."""
    a, b = _col(a), _col(b)
    lat1, lat2 = F.radians(a["lat"]), F.radians(b["lat"])
    dlat = lat2 - lat1
    dlon = F.radians(b["lon"]) - F.radians(a["lon"])
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    dist = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    # least(1, NULL) is 1, so NULL points are handled before clamping.
    return F.when(h.isNotNull(), dist)


def wkt_linestring(line) -> Column:
    """A line as ``LINESTRING(lon lat, lon lat, ...)`` text."""
    pts = F.transform(_col(line), lambda p: F.concat(
        double_text(p["lon"], 0), F.lit(" "), double_text(p["lat"], 0)))
    return F.concat(F.lit("LINESTRING("), F.array_join(pts, ", "), F.lit(")"))
