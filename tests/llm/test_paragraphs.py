"""Repeated paragraphs against all pairs of small rows."""

from __future__ import annotations

import random

from shoplake.llm import paragraphs
from tests.llm.test_near_duplicates import by_hand, varied


def test_equals_all_pairs(spark):
    rng = random.Random(21)
    lines = [t for _, t in varied(rng, 260)] + ["", " "]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 6)))) for i in range(120)]
    docs += [(200, None), (201, ""), (None, lines[0]), docs[0]]
    got = paragraphs.repeated_paragraphs(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, id int"), least=1).collect()
    places = sorted({(i, n, t) for i, text in docs if i is not None and text for n, t in enumerate(text.split("\n"))
                     if t.strip()})
    found = by_hand([(k, t) for k, (_, _, t) in enumerate(places)], 5)
    clusters = {}
    for k, first in found.items():
        clusters.setdefault(first, []).append(k)
    want = {(*places[k][:2], *places[first][:2], k == first)
            for first, members in clusters.items() if len(members) > 1 for k in members}
    assert len(want) > 50
    have = {tuple(r) for r in got}
    assert (have - want, want - have) == (set(), set())
    assert len(got) == len(want)


def test_paragraphs_are_long_lines_and_runs_of_short_ones():
    text = "one two three four\none\ntwo\n\nthree\nfour five\nsix seven eight nine ten\n\nend"
    assert list(paragraphs.cut(text, 3)) == [
        (0, "one two three four"), (4, "three\nfour five"), (6, "six seven eight nine ten")]
    assert list(paragraphs.cut(text, 30)) == list(paragraphs.cut("", 1)) == []


def test_an_empty_table_gives_an_empty_result(spark):
    assert paragraphs.repeated_paragraphs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_that_a_join_may_need(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS doc_id", "CAST(id / 1000 AS int) AS number", "id")
    wanted = rows.where("id % 7 = 0")
    got = {r.id for r in paragraphs.may_match(rows, wanted, "doc_id", "number").collect()}
    assert got >= set(range(0, 3000, 7))
    assert len(got) < 450
    assert paragraphs.may_match(rows, wanted.where("false"), "doc_id", "number").count() == 0


def test_only_texts_that_may_repeat_are_shuffled(spark, monkeypatch):
    plans, store = {}, paragraphs.stored

    def recorded(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(paragraphs, "stored", recorded)
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in settings}
    shared = " ".join(f"w{n}" for n in range(25))
    docs = [(i, f"{shared}\n" * (i < 2) + " ".join(f"w{i}_{n}" for n in range(25))) for i in range(9)]
    try:
        for name in settings:
            spark.conf.set(name, "-1")
        found = paragraphs.repeated_paragraphs(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert {(r.doc_id, r.number, r.first_doc_id) for r in found} == {(0, 0, 0), (1, 0, 0)}
    texts = plans["paragraph_texts"]
    # The rows left by the broadcast join are the first that are dealt by key.
    assert texts.count("SortMergeJoin") == texts.count("BroadcastHashJoin") == 1


def test_finds_passages_amid_other_text(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    passages = [prose(n) for n in (49, 60, 200)]
    docs, want = [], set()
    for i in range(90):  # every third text holds no passage
        before, after = prose(rng.randrange(300)), prose(rng.randrange(300))
        words = before + (passages[i // 3 % 3] if i % 3 else []) + after
        text = "".join(w + rng.choice("    \n") for w in words)
        docs.append((i, text))
        if i % 3:
            want.add((i, i // 3 % 3, len(before), text))
    docs += [(200, None), (201, ""), (None, docs[1][1]), docs[1]]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = paragraphs.repeated_passages(table).collect()
    assert {r.doc_id for r in got} == {i for i, *_ in want}
    for i, kind, begin, text in want:
        rows, size = [r for r in got if r.doc_id == i], len(passages[kind])
        for row in rows:
            assert begin <= row.word and row.word + row.n_words <= begin + size
            assert row.number == text.split(passages[kind][row.word - begin])[0].count("\n")
            assert row.kept == (row.first_doc_id == i)
        longest = max(rows, key=lambda r: r.n_words)
        assert longest.n_words > size - 2 * paragraphs.WINDOW
        assert longest.first_doc_id == 1 + 3 * kind


def test_a_table_has_its_passages_and_paragraphs(spark, scratch):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(n))
    paragraph, passage = prose(25), prose(60)
    texts = [f"{prose(9)}\n{paragraph}", f"{paragraph}\n{prose(9)}", f"{prose(90)} {passage} {prose(90)}",
             f"{prose(120)} {passage} {prose(70)}", prose(200)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = paragraphs.document_paragraphs(spark, scratch).collect()
    assert {(r.doc_id, r.first_doc_id, r.n_words is None) for r in rows} == {
        (0, 0, True), (1, 0, True), (2, 2, False), (3, 2, False)}
