"""Joins and unnesting.

Join strategy is left to Catalyst and adaptive execution: a side that is
small at run time is broadcast (its size is measured, not assumed), a large
one is sort-merge joined, and skewed join keys are split by AQE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.aggregates import first_row_by


def left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """SQL left equi-join: duplicate right keys multiply left rows,
    NULL keys never match, unmatched left rows get NULL right columns."""
    return left.join(right, left[left_key] == right[right_key], "left")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    order_by: list[str],
    matched_col: str = "matched",
) -> DataFrame:
    """Exactly one row per left row, merged with the first right match.

    The right side is first reduced to one row per key, the first by
    ``order_by`` (ascending, NULLs first), with a partial aggregation, so a
    key with many right rows never reaches one task whole.  Keys match
    NULL-safely.  Right columns overwrite same-named left ones when a match
    exists, even with NULL; unmatched rows get NULL right columns and
    ``matched_col`` tells the two apart.
    """
    firsts = first_row_by(right, [right_key], order_by).withColumn(matched_col, F.lit(True))
    right_cols = [c for c in firsts.columns if c != right_key]
    r = firsts.alias("_r")
    l = left.alias("_l")
    joined = l.join(r, F.col(f"_l.`{left_key}`").eqNullSafe(F.col(f"_r.`{right_key}`")), "left")
    shared = set(left.columns) & set(right_cols)
    cols = [F.col(f"_l.`{c}`") for c in left.columns if c not in shared]
    cols += [
        F.when(F.col(f"_r.`{matched_col}`"), F.col(f"_r.`{c}`")).otherwise(F.col(f"_l.`{c}`")).alias(c)
        if c in shared else F.col(f"_r.`{c}`")
        for c in right_cols if c != matched_col
    ]
    cols.append(F.coalesce(F.col(f"_r.`{matched_col}`"), F.lit(False)).alias(matched_col))
    return joined.select(cols)


def cogroup(inputs: dict[str, DataFrame], key: str, values: dict[str, Column]) -> DataFrame:
    """Per key, one array from each input; an input without the key
    gives an empty array, never NULL.

    ``values[name]`` is the array aggregate for input ``name`` (for example
    ``F.collect_list(F.struct(...))``).  Each input is aggregated on its own,
    with map-side partial aggregation, and the per-key results are full
    outer joined; both sides arrive hash-partitioned on the key, so the join
    adds no shuffle.
    """
    result = None
    for name, df in inputs.items():
        agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(values[name].alias(name))
        result = agg if result is None else result.join(agg, key, "full_outer")
    out = [F.col(key)]
    for name in inputs:
        dtype = result.schema[name].dataType.simpleString()
        out.append(F.coalesce(F.col(name), F.array().cast(dtype)).alias(name))
    return result.select(out)


def unnest(df: DataFrame, array_col: str, alias: str, position: str | None = None,
           keep: list[str] | None = None) -> DataFrame:
    """One row per array element, parent columns repeated.

    NULL and empty arrays give no row.  With ``position`` the element's
    1-based position is added.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != array_col]
    if position is None:
        return df.select(*keep, F.explode(array_col).alias(alias))
    return df.select(*keep, F.posexplode(array_col).alias(position, alias)).withColumn(
        position, F.col(position) + 1)


def unnest_nested(df: DataFrame, outer: str, inner_field: str, outer_alias: str, inner_alias: str,
                  outer_pos: str | None = None, inner_pos: str | None = None) -> DataFrame:
    """Two chained unnests: the outer array, then an array field of each
    outer element."""
    first = unnest(df, outer, outer_alias, outer_pos)
    first = first.withColumn("_inner", F.col(outer_alias)[inner_field])
    second = unnest(first, "_inner", inner_alias, inner_pos)
    return second
