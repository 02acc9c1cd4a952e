"""Session settings and the shared folder that jobs write into.

Jobs that write tables, Avro files or stream checkpoints place them under the
folder named by ``spark.checkpoint.dir``, which a cluster points at shared
storage.  When a session has no such setting (a bare local session), a folder
under the session's warehouse directory is used and recorded as the
checkpoint folder, so that every later job of the session agrees on it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime settings that every job relies on: adaptive execution (coalescing,
# skew-join splitting and runtime broadcast choice), and UTC for all
# timestamp-to-text conversions.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",  # JSON objects may repeat a key
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: ``spark.checkpoint.dir``.

    In local mode, falls back to ``<warehouse>/_shoplake`` and records it as the checkpoint
    folder only when the session names none.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_shoplake"
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never used folder for one run of ``job`` in the shared folder."""
    return f"{shared_dir(spark)}/shoplake/{job}/{uuid.uuid4().hex}"


def unique_table_name(job: str) -> str:
    """A catalog table name that no earlier run has used."""
    return f"{job}_{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))
