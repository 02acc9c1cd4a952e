"""Aggregations: exact, approximate and sketch based.

All of them aggregate partially on the map side before the shuffle, so a
hot key costs one partial row per task, not its whole group in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch precision for stored, mergeable sketches: 2^15 registers.
DEFAULT_LG_CONFIG_K = 15
# Sketch precision for one-off distinct estimates: 2^14 registers, a
# relative standard error of about 0.8%, so estimates stay within
# max(2, 4% of the exact count).  The sketch stores exact hash lists while a
# group is small, so many small groups cost little memory.
ESTIMATE_LG_CONFIG_K = 14


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_sum(df: DataFrame, keys: list, x, alias: str = "total") -> DataFrame:
    """``SUM(x) GROUP BY keys``; NULL when every x of a group is NULL."""
    return df.groupBy(*keys).agg(F.sum(_col(x)).alias(alias))


def count_if(pred: Column) -> Column:
    """``COUNTIF``: the number of rows where ``pred`` is true."""
    return F.count_if(pred)


def approx_distinct(x, lg_config_k: int = ESTIMATE_LG_CONFIG_K, rsd: float | None = None) -> Column:
    """``APPROX_COUNT_DISTINCT`` of non-NULL values.

    An HLL sketch per group, merged across tasks and read once; values are
    compared as text.  ``rsd``, when given, picks the smallest precision
    whose relative standard error (about 1.04 / sqrt(2^k)) is at most ``rsd``.
    """
    if rsd is not None:
        lg_config_k = max(4, math.ceil(math.log2((1.04 / rsd) ** 2)))
        if lg_config_k > 21:
            raise ValueError(f"no sketch reaches a relative standard deviation of {rsd}; the least is 0.00072")
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(_col(x)), lg_config_k))


def sketch_input(x: Column) -> Column:
    """Value to feed a distinct-count sketch, as text.

    Spark's HLL sketch skips the empty string, so it is replaced by a
    one-character text (U+0000) that no identifier uses.
    """
    text = x.cast("string")
    return F.when(text == F.lit(""), F.lit("\u0000")).otherwise(text)


def hll_init(x, lg_config_k: int = DEFAULT_LG_CONFIG_K) -> Column:
    """``HLL_COUNT.INIT``: a mergeable distinct-count sketch per group."""
    return F.hll_sketch_agg(sketch_input(_col(x)), lg_config_k)


def hll_merge(sketch) -> Column:
    """``HLL_COUNT.MERGE``: union a group's sketches and estimate."""
    return F.hll_sketch_estimate(F.hll_union_agg(_col(sketch)))


def hll_merge_partial(sketch) -> Column:
    """Union a group's sketches into one sketch, for further roll-ups."""
    return F.hll_union_agg(_col(sketch))


def hll_estimate(sketch) -> Column:
    """The distinct-count estimate of one stored sketch."""
    return F.hll_sketch_estimate(_col(sketch))


def top_k(df: DataFrame, value: str, k: int, weight: Column | None = None, weight_name: str = "count",
          out: str = "top") -> DataFrame:
    """The ``k`` values with the largest total weight, exactly.

    Without ``weight`` each row weighs 1 (a frequency count).  NULL values
    and NULL weights are ignored.  Returns one row holding ``out``, an array
    of ``struct<value, weight_name>`` sorted by weight descending, ties by
    value ascending; fewer distinct values give a shorter array.

    Totals are aggregated partially per task, then only the best ``k`` of
    each task reach the final sort (``TakeOrderedAndProject``).
    """
    w = F.lit(1).cast("bigint") if weight is None else weight
    rows = df.where(F.col(value).isNotNull()).select(F.col(value).alias("value"), w.alias("_w"))
    rows = rows.where(F.col("_w").isNotNull())
    totals = rows.groupBy("value").agg(F.sum("_w").alias("_total"))
    best = totals.orderBy(F.col("_total").desc(), F.col("value").asc()).limit(k)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("_total")).alias("_neg"), F.col("value"))))
    return best.agg(
        F.transform(ordered, lambda e: F.struct(e["value"].alias("value"), (-e["_neg"]).alias(weight_name)))
        .alias(out))


def approx_top_count(df: DataFrame, value: str, k: int, max_items_tracked: int = 10_000,
                     out: str = "top") -> DataFrame:
    """``APPROX_TOP_COUNT`` with a mergeable frequent-items sketch.

    Memory per task is bounded by ``max_items_tracked``; counts are
    estimates whose error shrinks as ``max_items_tracked`` grows.  NULL is not
    counted.  One row holding ``out``, ``array<struct<value, count>>`` by
    count descending.

    When no value stands out from the tracked candidates the sketch can
    return fewer than ``k`` values; ``top_k`` always finds them all.
    """
    rows = df.where(F.col(value).isNotNull())
    sketch = F.expr(f"approx_top_k(`{value}`, {int(k)}, {int(max_items_tracked)})")
    return rows.agg(sketch.alias("_top")).select(
        F.transform("_top", lambda e: F.struct(e["item"].alias("value"), e["count"].cast("bigint").alias("count")))
        .alias(out))


def top_items_init(value: str, max_items_tracked: int = 10_000) -> Column:
    """A mergeable sketch of a group's most frequent non-NULL values; counts are off by at most
    3.5 / ``max_items_tracked`` of the group's rows."""
    return F.expr(f"approx_top_k_accumulate(`{value}`, {int(max_items_tracked)})")


def top_items_merge(sketch: str, k: int, max_items_tracked: int = 10_000) -> Column:
    """Merge a group's sketches into its ``k`` most frequent values: ``array<struct<value, count>>`` by count descending."""
    top = F.expr(f"approx_top_k_estimate(approx_top_k_combine(`{sketch}`, {int(max_items_tracked)}), {int(k)})")
    return F.transform(top, lambda e: F.struct(e["item"].alias("value"), e["count"].alias("count")))


def array_agg(x, order_by: list) -> Column:
    """``ARRAY_AGG(x ORDER BY ...)`` that keeps NULL values of ``x``.

    ``collect_list`` drops NULLs, so each value rides in a struct with its
    sort keys; ``sort_array`` orders ascending with NULLs first.
    """
    keyed = F.struct(*[_col(o).alias(f"_k{i}") for i, o in enumerate(order_by)], _col(x).alias("_v"))
    return F.transform(F.sort_array(F.collect_list(keyed)), lambda e: e["_v"])


def array_concat_agg(arr, order_by: list) -> Column:
    """``ARRAY_CONCAT_AGG``: concatenate the arrays of a group in order,
    skipping NULL arrays."""
    keyed = F.struct(*[_col(o).alias(f"_k{i}") for i, o in enumerate(order_by)], _col(arr).alias("_v"))
    parts = F.filter(F.transform(F.sort_array(F.collect_list(keyed)), lambda e: e["_v"]), lambda a: a.isNotNull())
    return F.flatten(parts)


def first_row_by(df: DataFrame, keys: list[str], order_by: list[str], count_col: str | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` ascending, NULLs first.

    The minimum of a struct that leads with the order columns and carries
    the rest of the row; it aggregates partially, so a key with many rows
    never sorts its whole group in one task.  Rows equal in every order
    column are told apart by the remaining columns, so the choice is fixed.
    ``count_col`` adds the number of rows of the key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    carried = order_by + rest
    packed = F.struct(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(carried)])
    aggs = [F.min(packed).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    grouped = df.groupBy(*keys).agg(*aggs)
    fields = {c: F.col("_first")[f"_{i}"].alias(c) for i, c in enumerate(carried)}
    cols = [F.col(f"`{c}`") if c in keys else fields[c] for c in df.columns]
    if count_col:
        cols.append(F.col(count_col))
    return grouped.select(cols)
