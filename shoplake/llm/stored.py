"""Intermediate tables in the shared folder, and batches of long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table of the shared folder and read back.

    This computes ``df`` once for all its later uses, and a lost executor costs
    no more than the tasks it ran.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_texts(spark: SparkSession, rows: int = 500) -> None:
    """Hand whole texts to Python in batches of at most ``rows``, so that long ones fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
