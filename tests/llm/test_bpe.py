"""BPE encoding against the library's own encoding of whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from shoplake.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    with open(FILE, encoding="utf-8") as file:
        return bpe.load(file.read())


# Made-up texts: long runs without white space, mixed scripts, marks and special tokens.
def unsplit(rng: random.Random, size: int) -> str:
    parts = ["the", "ing", "a", "Z", "é", "é", "ß", "漢字", "'s", "'", "!!", "123", "<|endoftext|>", "😀", "́",
             "aaaa", "http://", "İ", " ", "x"]
    kind = rng.choice([parts, parts[:5], ["a"], ["ab", "ba"], ["!", "'s"], ["漢", "😀"]])
    text = ""
    while len(text) < size:
        text += rng.choice(kind)
    return text


def test_joined_halves_equal_one_encoding(tokenizer):
    rng = random.Random(3)
    for _ in range(150):
        text = unsplit(rng, rng.randrange(1, 400))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode_unsplit(tokenizer, text, leaf=rng.choice([32, 40, 70]), window=16) == want, text


def test_documents_equal_the_library(spark, tokenizer):
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n", "one", "one", "Dog's  tail\t42\r\nand more\x1c\x85 end", unsplit(rng, 5000),
             *(" ".join(unsplit(rng, rng.randrange(9)) for _ in range(40)) for _ in range(40))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.row.doc_id: r for r in bpe.encode(docs, FILE).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert list(got[i].ids) == want, text
        assert got[i].decoded == tokenizer.decode(want, skip_special_tokens=False)
        assert got[i].row.ids == "clash"


def test_an_empty_table_gives_an_empty_result(spark):
    assert bpe.encode(spark.createDataFrame([], "text string"), FILE).count() == 0


def test_both_ways_to_encode_pieces_agree(tokenizer):
    rng = random.Random(6)
    latin = bpe.LatinPieces(tokenizer)
    letters = [chr(c) for c in (*range(0x21, 0x7F), *range(0xA1, 0x100))]
    common = ["th", "e", "in", "g", "'s", "'ll", "é", "tion", "S", "9", "."]
    pieces = ["".join(rng.choices(rng.choice([letters, common]), k=rng.randrange(1, 14))) for _ in range(4000)]
    ids, sizes = latin(pieces)
    want = [tokenizer.encode(p, add_special_tokens=False).ids for p in pieces]
    assert sizes == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]
