"""Line deduplication against a plain-Python version on small rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoplake.llm import line_chunks


def removed_by_hand(spark, rows):
    """Texts after removal, by walking the pairs of lines in order of id, text hash and position."""
    texts = spark.createDataFrame([(text,) for _, text in rows], "text string")
    hashes = dict(texts.select("text", F.xxhash64("text")).collect())
    docs = {(doc_id is None, doc_id or 0, hashes[text]): (doc_id, text) for doc_id, text in rows}
    seen, out = set(), {}
    for doc_id, text in (docs[key] for key in sorted(docs)):
        lines, gone = (text or "").split("\n"), set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen:
                gone |= {i, i + 1}
            seen.add(pair)
        out[(doc_id, text)] = text and "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_equals_a_walk_over_the_lines(spark):
    rng = random.Random(5)
    pool = [f"line {i}" for i in range(12)] + ["", " ", "é"]
    passage = "\n".join(f"shared {i}" for i in range(9))
    rows = [(i % 40, "\n".join(rng.choices(pool, k=rng.randrange(1, 14)))) for i in range(60)]
    rows += [(i, f"own {i}\n{passage}\nend {i}") for i in range(100, 110)]
    rows += [(7, None), (8, ""), (None, passage), (None, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, t, "clash", n) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, key string, row int")
    got = line_chunks.remove_repeated(docs).select("row.*", "removed").collect()
    want = removed_by_hand(spark, rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.text == want[rows[r.row]], r
        assert r.key == "clash"
    assert sum(r.removed for r in got) > 100


def test_short_passages_between_other_lines_go(spark):
    texts = [f"{a} one\n{a} two\nshared {n} a\nshared {n} b\n{a} three" for n in range(30) for a in (f"x{n}", f"y{n}")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: (r.row.text, r.removed) for r in line_chunks.remove_repeated(docs).collect()}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        assert got[i] == (("\n".join(lines[:2] + lines[4:]), 2) if i % 2 else (text, 0))


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_chunks.remove_repeated(docs).count() == 0


def test_whole_texts_are_shuffled_once(spark):
    texts = ["\n".join(f"line {i % 7} {n} of some length" for n in range(9)) + f"\nend {i}" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name in settings:
            spark.conf.set(name, "-1")
        edited = line_chunks.remove_repeated(docs)
        edited.collect()
        assert "ReusedExchange" in edited._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_all_steps_are_spark_operations(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "x\na\nb")], "doc_id long, text string")
    edited = line_chunks.remove_repeated(docs)
    assert {r.row.doc_id: r.row.text for r in edited.collect()} == {1: "a\nb\nc", 2: "x"}
    plan = edited._jdf.queryExecution().toString()
    assert not [node for node in ("Arrow", "Pandas", "Python") if node in plan]
