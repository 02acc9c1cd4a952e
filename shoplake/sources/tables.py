"""Tables read by name or path."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def external_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   fmt: str = "parquet", **options) -> DataFrame:
    """Define ``name`` as an external table over files at ``path``.

    The schema is declared, so nothing is inferred and nothing is copied
    into managed storage; dropping the table leaves the files alone.  An
    existing table of that name is reused.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    return spark.table(name)


def external_name(prefix: str, path: str) -> str:
    """A stable table name for an external table over ``path``."""
    return f"{prefix}_{hashlib.sha1(path.encode()).hexdigest()[:12]}"


def sql_over_views(spark: SparkSession, sql: str, views: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Register DataFrames as temporary views and run ``sql`` over them.

    ``args`` binds named parameters (``:name``) in the query text.
    """
    for view, df in views.items():
        df.createOrReplaceTempView(view)
    return spark.sql(sql, args=args or {})


def csv_lines(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Raw text lines of delimited files, one string column ``line``.

    The header line is skipped, blank lines are dropped and a trailing
    carriage return is removed by the reader.  Fields are not split.
    """
    return (spark.read.schema("line string")
            .option("header", str(header).lower())
            .option("sep", "\u0001").option("quote", "").option("escape", "")
            .csv(path))
