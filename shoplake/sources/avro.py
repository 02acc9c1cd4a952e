"""Avro interchange files.

The built-in Avro data source is addressed by its class name, which works
whether or not the short name ``avro`` is registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import conform, record_for

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def avro_write(df: DataFrame, folder: str, table: str, compression: str = "deflate") -> None:
    """Write ``df`` as compressed Avro files into ``folder``.

    Rows are first held to the table's declared file schema, then
    written under its Avro record (name, namespace, ``[type, "null"]``
    unions).  The write is map-only: one file per task, no shuffle.
    """
    record = record_for(table)
    (conform(df, table, form="file").write.format(AVRO_FORMAT)
     .option("avroSchema", record.avro_json())
     .option("compression", compression)
     .mode("errorifexists")
     .save(folder))


def avro_read(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Read every Avro file in ``folder``.

    With ``table`` the file schema is declared (no inference pass over the
    files) and rows are widened to the table schema.
    """
    reader = spark.read.format(AVRO_FORMAT)
    if table is None:
        return reader.load(folder)
    record = record_for(table)
    df = reader.option("avroSchema", record.avro_json()).load(folder)
    return conform(df, table, form="table")
