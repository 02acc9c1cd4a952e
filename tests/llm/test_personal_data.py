"""Personal data against the plain patterns; all data in the texts is made up."""

from __future__ import annotations

import random
import re

from shoplake.llm import personal_data

PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)


def by_pattern(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits[::-1]))
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and total % 10 == 0
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), order, m.end()))
    return sorted(found)


def test_finds_what_the_patterns_find():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@", ".", "-", " ", "1", "25", "255", "0012", "300", "+1", "+", "(", ")", "é", "_",
             "4111 1111 1111 1111", "4111-1111-1111-1111", "10.0.0.1", "x@y.zz", "555-0100", "٣"]
    count = 0
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 22)))
        want = by_pattern(text)
        count += len(want)
        assert personal_data.spans_of(text) == want, text
    assert count > 3000


def test_terms_that_give_an_entity_away(spark):
    rng = random.Random(2)
    filler = lambda: " ".join(rng.choice(["there", "where", "thing", "other", "again"]) for _ in range(25))
    texts = [f"{filler()} captain Zebulon writes from zeb@mail.example.com {filler()}" for _ in range(6)]
    texts += [f"{filler()} someone writes from p{i}@mail.example.com {filler()}" for i in range(60)]
    texts += [f"copied Quuxly from quux@mail.example.com today {'there ' * 30}"] * 9 + [None, "", "plain"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.row.doc_id: (r.row.text, r.spans) for r in personal_data.private_spans(docs).collect()}
    assert len(got) == len(texts)
    for i, (text, spans) in got.items():
        terms = {text[s.start:s.end] for s in spans if s.kind == "term"}
        assert terms == ({"captain", "Zebulon"} if i < 6 else set())
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert " <term> <term> writes from <email> " in clean[0]
    assert clean[75] is None and clean[76] == "" and clean[77] == "plain"


def test_rare_words_beside_a_value_that_occurs_once_or_twice_stay(spark):
    """Only the words of the address that five texts hold are marked, also in a text with a thousand addresses."""
    rng = random.Random(3)
    filler = lambda: " ".join(rng.choice(["there", "where", "thing", "other", "again"]) for _ in range(60))
    texts = [f"Zebulon{i // 2} writes from zeb{i // 2}@mail.example.com {filler()} rare{i}" for i in range(40)]
    texts += [f"{filler()} someone says and writes from home {filler()}" for _ in range(60)]
    texts += [f"Quuxly writes from quux@mail.example.com {filler()} odd{i}" for i in range(5)]
    texts += [" ".join(f"seen{i} u{i}@log.example.com" for i in range(1000)) + " quux@mail.example.com Quuxly"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: {texts[r.row.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"}
           for r in personal_data.private_spans(docs).collect()}
    assert got == {i: {"Quuxly"} if i >= 100 else set() for i in range(len(texts))}


def test_an_empty_table_gives_an_empty_result(spark):
    assert personal_data.private_spans(spark.createDataFrame([], "text string")).count() == 0
