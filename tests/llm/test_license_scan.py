"""License notices in made-up texts."""

from __future__ import annotations

import random
import re

from shoplake.llm import license_scan

BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted"


def test_finds_notices_wrapped_over_lines(spark):
    filler = "some other words of a longer line that tell nothing about it\n" * 3
    texts = {
        BSD: {"bsd"},
        f"{filler}# {BSD.replace('without ', 'without' + chr(10) + '# ')} provided that\n{filler}": {"bsd"},
        f"{filler}{BSD.replace(' ', chr(10))}\n{filler}": {"bsd"},
        f"{filler}Released under\nthe MIT\nLicense": {"mit"},
        f"{BSD[:60]}\n{filler}{BSD[60:]}": set(),
        filler: set(),
        "": set(),
    }
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    got = {r.row.text: {n.label for n in r.notices} for r in license_scan.scan(docs).collect()}
    assert got == texts | {None: set()}


def base_by_hand(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None),
            ",".join(sorted({label for _, label in places})))


def test_words_and_phrases_equal_plain_python(spark, scratch):
    rng = random.Random(4)
    pieces = ["CC", "by", "cc-by", "General", "public", "LICENSE", "all", "rights", "reserved", "É", "漢字", "x9", "licenses"]
    gaps = [" ", "\n", "-", "/", "\t", "\x7f", "_", "{", " ", ""]
    texts = [None, "", " ", "cc", "CC BY", "by cc", "all rights\nreserved" * 3, "w " * 50_000 + "cc by"]
    texts += ["".join(rng.choice(pieces) + rng.choice(gaps) for _ in range(rng.randrange(40))) for _ in range(300)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4], rows[4]], "doc_id long, text string, tokens string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = license_scan.document_licenses(spark, scratch).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        want = base_by_hand(texts[r.doc_id])
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == want, texts[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [r.row.tokens for r in license_scan.scan(docs).limit(1).collect()] == ["clash"]


def test_an_empty_table_gives_an_empty_result(spark):
    assert license_scan.scan(spark.createDataFrame([], "text string")).count() == 0
