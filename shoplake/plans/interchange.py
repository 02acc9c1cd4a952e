"""Moving tables to and from Avro interchange files.

An export holds rows to the table's declared record and writes deflate
Avro files into one folder; a load reads every file of a folder, holds the
rows to the declared table schema and replaces all rows of a target table.
Both are map-only: no shuffle, one file per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import conform
from shoplake.session import new_run_dir, read_table
from shoplake.sources.avro import avro_read, avro_write
from shoplake.sources.catalog import table_overwrite


def export_table(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write ``df`` under ``table``'s declared record; return the rows read back."""
    avro_write(df, folder, table)
    return avro_read(df.sparkSession, folder, table)


def export_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalogue to Avro, integers as int and scores as float; the
    rows read back keep the narrow file types."""
    folder = new_run_dir(spark, "export_products")
    avro_write(read_table(spark, tables_dir, "products"), folder, "products")
    return avro_read(spark, folder)


def export_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole transactions table to Avro; the rows read back."""
    folder = new_run_dir(spark, "export_transactions")
    return export_table(read_table(spark, tables_dir, "rev_transactions"), "rev_transactions", folder)


def load_table(spark: SparkSession, folder: str, table: str, target: str, location: str) -> DataFrame:
    """Load every Avro file of ``folder`` into ``target``, created if missing,
    replacing all earlier rows; returns the target table."""
    rows = conform(avro_read(spark, folder, table), table)
    return table_overwrite(rows, target, location)


def unequal_parts(source: DataFrame, copy: DataFrame, by: str) -> DataFrame:
    """The values of ``by`` where ``copy`` isn't a faithful copy of ``source``, in whatever order its rows are.

    Rows are equal if all columns are, null equal to null, and each pairs with at most one row of the other side.
    Equal rows are counted in every task before they are shuffled; ``missing_rows`` of the source and ``extra_rows``
    of the copy have no partner.
    """
    columns = source.columns
    n, m = "source_rows", "copy_rows"
    sides = source.withColumns({n: F.lit(1), m: F.lit(0)}).unionByName(copy.withColumns({n: F.lit(0), m: F.lit(1)}))
    rows = sides.groupBy(*columns).agg(F.sum(n).alias(n), F.sum(m).alias(m))
    zero = F.lit(0).cast("bigint")
    return rows.groupBy(by).agg(
        F.sum(n).alias(n), F.sum(m).alias(m), F.sum(F.greatest(F.col(n) - F.col(m), zero)).alias("missing_rows"),
        F.sum(F.greatest(F.col(m) - F.col(n), zero)).alias("extra_rows")).where("missing_rows + extra_rows > 0")
