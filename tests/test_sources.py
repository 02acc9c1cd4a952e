"""Sources: raw CSV lines, SQL over views, inline rows, external tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shoplake.schemas import SESSION_RAW_SCHEMA
from shoplake.session import new_run_dir
from shoplake.sources.tables import csv_lines, external_table, sql_over_views


def test_csv_lines_skip_header_blank_and_cr(spark):
    folder = new_run_dir(spark, "t_csv")
    os.makedirs(folder)
    # A made-up checkout file: header, a CR-ended line, a blank line, a quoted comma.
    with open(os.path.join(folder, "checkout.csv"), "w", newline="") as f:
        f.write('id,name\r\n12,a\r\n\r\n13,"c,d"\r\n')
    lines = [r["line"] for r in csv_lines(spark, folder).collect()]
    assert lines == ["12,a", '13,"c,d"']


def test_sql_over_views_with_named_arguments(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "n int, s string")
    got = sql_over_views(spark, "WITH t AS (SELECT * FROM nums WHERE n >= :lo) SELECT s FROM t ORDER BY n DESC",
                         {"nums": df}, args={"lo": 2})
    assert [r[0] for r in got.collect()] == ["c", "b"]


def test_inline_rows(spark):
    # Rows from an array literal and from an array of structs.
    assert spark.range(1).select(F.explode(F.array(*[F.lit(x) for x in [0, 1, 1, 2, 3, 5]]))).count() == 6
    pairs = spark.sql("SELECT inline(array(struct('apple', 3), struct('pear', 2))) AS (x, w)")
    assert [tuple(r) for r in pairs.collect()] == [("apple", 3), ("pear", 2)]
    values = spark.sql("SELECT * FROM VALUES ('foo'), ('bar') AS t(x)")
    assert values.count() == 2


def test_external_table_answers_like_native(spark, odd):
    path = os.path.join(odd, "all_sessions_raw.parquet")
    name = "t_external_" + os.urandom(4).hex()
    ext = external_table(spark, name, path, SESSION_RAW_SCHEMA)
    native = spark.read.parquet(path)
    assert ext.schema == native.schema
    assert ext.exceptAll(native).count() == 0 and native.exceptAll(ext).count() == 0
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"


def test_command_line_runner(spark, sf0001):
    import pytest

    from shoplake.__main__ import main, resolve

    out = new_run_dir(spark, "t_cli")
    main(["plans.catalogue.products_dedup", sf0001, out])
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf0001, "products.parquet")) \
        .select("SKU").distinct().count()
    with pytest.raises(SystemExit):
        resolve("plans.catalogue.no_such_job")
