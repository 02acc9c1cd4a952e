"""Batch jobs.  Every job takes ``(spark, tables_dir)`` and returns a DataFrame.

``sql/<job>.sql`` holds, for jobs whose result can be stated exactly, a
DuckDB query over the same tables (registered as views under their table
names) that returns the same rows; the tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str | None:
    """The reference SQL of ``job``, or None when it has none."""
    path = resources.files(__package__).joinpath("sql", f"{job}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
