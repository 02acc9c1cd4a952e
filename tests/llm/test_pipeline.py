"""The corpus pipeline over made-up documents with one planted case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline
from shoplake.llm.stored import stored


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(4)
    common = ["the", "of", "and", "to"]
    prose = lambda n: " ".join(rng.choice(common) if rng.random() < 0.2 else f"word{rng.randrange(9000)}" for _ in range(n))
    shared = "\n".join(prose(12) for _ in range(20))
    item = prose(30)
    texts = {i: prose(90) for i in range(20)}
    texts |= {20: "too short", 21: None, 22: f"{prose(60)}\n{shared}", 23: f"{prose(60)}\n{shared}",
              24: texts[0], 25: texts[1] + " more", 26: f"{prose(50)} {item} {prose(50)}"}
    docs = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, scratch), "stage")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) - set(kept["quality rules"]) == {20, 21}
    assert kept["line dedup"][22] == texts[22]
    assert len(kept["line dedup"][23]) < len(texts[23]) - len(shared) / 2
    assert set(kept["line dedup"]) - set(kept["near duplicates"]) == {24, 25}
    assert set(kept["near duplicates"]) - set(kept["decontamination"]) == {26}
    out = {r.doc_id: r for r in corpus_pipeline.as_tokens(spark, docs, scratch).collect()}
    assert set(out) == set(kept["decontamination"])
    assert all(len(r.ids) > 50 for i, r in out.items() if i != 23)


def test_copies_of_several_lines_leave_no_fragments(spark):
    rng = random.Random(6)
    texts = ["\n".join(f"line {rng.randrange(10**9)}" for _ in range(rng.randrange(2, 15))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts * 3)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_lines(spark, docs, "").collect()}
    assert left == dict(enumerate(texts))


def test_repeated_lines_go_by_spark_operations(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", 5), (2, "x\na\nb", 5)], "doc_id long, text string, n_chars long")
    edited = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert {tuple(r) for r in edited.collect()} == {(1, "a\nb\nc", 5), (2, "x", 1)}
    plan = edited._jdf.queryExecution().toString()
    assert not [node for node in ("Arrow", "Pandas", "Python") if node in plan]
