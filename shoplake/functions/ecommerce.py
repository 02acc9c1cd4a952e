"""Clean-up expressions for clickstream hits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-commerce action codes of a hit and their labels, code "0" to "8".
ACTION_LABELS = {
    "0": "Unknown",
    "1": "Click through of product lists",
    "2": "Product detail views",
    "3": "Add product(s) to cart",
    "4": "Remove product(s) from cart",
    "5": "Check out",
    "6": "Completed purchase",
    "7": "Refund of purchase",
    "8": "Checkout options",
}

# Hit types and their class names; any other non-null type is an error.
HIT_CLASSES = {
    "PAGE": "page view",
    "EVENT": "event",
    "TRANSACTION": "transaction",
    "ITEM": "item",
    "SOCIAL": "social",
    "EXCEPTION": "exception",
    "APPVIEW": "app view",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_page_hit(type_col="type") -> Column:
    """Hits whose type is exactly ``PAGE``.

    A plain comparison, so that as a filter it reaches the Parquet scan; a
    NULL type gives NULL, which a filter drops and ``count_if`` skips.
    """
    return _col(type_col) == F.lit("PAGE")


def category_leaf(c="v2ProductCategory") -> Column:
    """Last ``/``-separated segment that holds a non-white-space character.

    The segment is not trimmed.  A value with no such segment, and NULL, stay
    as they are: ``Home/Apparel/Men/`` gives ``Men``, ``A/ B /`` gives ``" B "``.
    """
    c = _col(c)
    segments = F.filter(F.split(c, "/", -1), lambda s: s.rlike(r"(?U)\S"))
    return F.coalesce(F.try_element_at(segments, F.lit(-1)), c)


def decode_action_type(c="eCommerceAction_type", on_unknown: str = "raise") -> Column:
    """Replace action codes ``"0"``..``"8"`` by their labels.

    Any other code, NULL included, fails the query (``on_unknown="raise"``) or
    becomes NULL (``on_unknown="null"``).
    """
    c = _col(c)
    out = None
    for code, label in ACTION_LABELS.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    if on_unknown == "null":
        return out
    return out.otherwise(F.raise_error(F.concat(
        F.lit("unknown eCommerceAction_type: "), F.coalesce(c, F.lit("NULL")))))


def unique_session_id(visitor="fullVisitorId", visit="visitId") -> Column:
    """``fullVisitorId-visitId``; NULL when either part is NULL."""
    return F.concat(_col(visitor), F.lit("-"), _col(visit).cast("string"))


def classify_hit_type(c="type") -> Column:
    """Map a hit type to its class; NULL is ``missing``, and any other value
    fails the query with ``Found unexpected value: <value>``."""
    c = _col(c)
    out = F.when(c.isNull(), F.lit("missing"))
    for value, label in HIT_CLASSES.items():
        out = out.when(c == value, F.lit(label))
    return out.otherwise(error_guard("Found unexpected value: ", c))


def error_guard(message: str, value: Column) -> Column:
    """``ERROR(message || value)``: fails the query when evaluated.

    Spark prunes unused columns, so a guard must sit inside a value the query
    actually uses (a grouping key, an aggregate input or an output column).
    """
    return F.raise_error(F.concat(F.lit(message), value.cast("string")))


def utc_iso_text(ts) -> Column:
    """A timestamp as ISO-8601 UTC text with six fraction digits and ``Z``."""
    wall = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))
