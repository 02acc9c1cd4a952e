"""Run one job from the command line and write its result as Parquet.

    python -m shoplake plans.sessions.session_facts <tables_dir> <output_dir>
    spark-submit shoplake/__main__.py plans.sessions.session_facts <tables_dir> <output_dir>

The job is named by its module path under ``shoplake`` and must take
``(spark, tables_dir)``.  The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

if __package__ in (None, ""):
    # Run as a script (as spark-submit does): make the package importable.
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from shoplake.session import tune_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, got {name!r}")
    job = getattr(importlib.import_module(f"shoplake.{module}"), function, None)
    if job is None:
        raise SystemExit(f"no job {function!r} in shoplake.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path and function, e.g. plans.sessions.session_facts")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output_dir", help="new folder for the result, written as Parquet")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    builder = SparkSession.builder.appName(f"shoplake {args.job}").config("spark.ui.enabled", "false")
    spark = tune_session(builder.getOrCreate())
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
