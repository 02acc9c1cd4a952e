"""Compare a Spark DataFrame with a DuckDB query as multisets of rows.

Values are normalised so the two engines' Python forms agree: structs and
rows become tuples, arrays tuples, timestamps naive UTC, binary bytes, and
doubles are compared after rounding to 9 significant digits.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["all_sessions_raw", "products", "rev_transactions", "checkout_lines", "exchange_rates", "race_results", "race_json",
          "blocks", "city_points"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return repr(v)
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def multiset(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    cols, expected = duck(folder, sql)
    assert df.columns == list(cols), f"columns differ: {df.columns} vs {cols}"
    got = multiset(df.collect())
    want = multiset(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark:  {g}\n duckdb: {w}"
