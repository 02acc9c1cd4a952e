"""Window operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_array_agg(x, order_by: Column, partition_by: list) -> Column:
    """``ARRAY_AGG(x) OVER (PARTITION BY p ORDER BY o)``.

    The default RANGE frame runs from the partition start to the current
    row and its peers, so equal sort keys see each other.  Output is
    quadratic in partition size, so partition by a bounded group.
    """
    x = F.col(x) if isinstance(x, str) else x
    w = Window.partitionBy(*partition_by).orderBy(order_by)
    return F.collect_list(x).over(w)


def with_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based gap-free position by ``order_by``.

    A single window over the whole input: use it on aggregated rows (one
    per group), never on raw rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
