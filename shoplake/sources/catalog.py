"""Catalog tables: replace, create, and day partitions.

Tables are Parquet tables with explicit locations, so the same code runs
against shared storage on a cluster and a local folder in tests.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import unique_table_name

_DAY = re.compile(r"^[0-9]{8}$")


def table_overwrite(df: DataFrame, name: str, location: str) -> DataFrame:
    """Create ``name`` if needed and replace all of its rows."""
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)


def table_create(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Save ``df`` as a new table; fail if the table already exists."""
    writer = df.write.mode("errorifexists").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def check_day(day: str) -> str:
    """Validate ``yyyyMMdd`` partition text before it enters SQL."""
    if not isinstance(day, str) or not _DAY.match(day):
        raise ValueError(f"day partition must be yyyyMMdd text, got {day!r}")
    return day


def create_day_table(spark: SparkSession, name: str, schema_ddl: str, location: str,
                     partition_col: str = "day") -> None:
    """Create a Parquet table partitioned by a ``yyyyMMdd`` text column."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}, {partition_col} STRING) "
        f"USING parquet PARTITIONED BY ({partition_col}) LOCATION '{location}'"
    )


def day_rows(spark: SparkSession, name: str, day: str, partition_col: str = "day") -> int:
    """How many rows one day's partition holds, by the footers of its files."""
    return spark.table(name).where(F.col(partition_col) == check_day(day)).count()


def drop_day(spark: SparkSession, name: str, day: str, partition_col: str = "day") -> int:
    """Remove one day's rows and its partition; returns how many rows there were.

    Dropping a partition of an external table leaves its files, so the partition
    is first overwritten with no rows.
    """
    removed = day_rows(spark, name, day, partition_col)
    columns = T.StructType([f for f in spark.table(name).schema if f.name != partition_col])
    overwrite_day(spark, spark.createDataFrame([], columns), name, day, partition_col)
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition_col} = '{check_day(day)}')")
    return removed


def overwrite_day(spark: SparkSession, df: DataFrame, name: str, day: str, partition_col: str = "day") -> int:
    """Replace exactly one day's partition with ``df``; returns how many rows it then holds.

    A static partition spec clears the day even when ``df`` is empty, which
    a dynamic overwrite would not.  ``df`` holds the table's data columns.
    """
    view = unique_table_name("_rows")
    df.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in df.columns if c != partition_col)
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION ({partition_col} = '{check_day(day)}') SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)
    return day_rows(spark, name, day, partition_col)


def overwrite_present_days(df: DataFrame, name: str, partition_col: str = "day") -> None:
    """Replace exactly the partitions present in ``df``; others keep their rows.

    Rows are rebalanced on the partition column first: adaptive execution
    splits a day that is much larger than the rest into several write
    tasks, and packs small days together, so files stay evenly sized.
    """
    spark = df.sparkSession
    # An insert into a catalog table takes the overwrite mode from the
    # session, not from a writer option, so it is set for this write only.
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.hint("rebalance", partition_col).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
