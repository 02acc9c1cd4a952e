"""Shingle hashes against sets of words."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from shoplake.llm import shingles


@pytest.mark.parametrize("size", [1, 2, 5])
@pytest.mark.parametrize("separators,pattern", [
    (shingles.WHITE_SPACE, r"[^\x20\x09-\x0D]+"), (shingles.PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_equal_shingles_have_equal_hashes(size, separators, pattern, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK", 400)
    rng = random.Random(size)
    parts = ["a", "B", "b", "é", "É", "ab", "ba", " ", " ", " ", "\n", "\t", "!", "9", "\x1c", "漢"]
    texts = [None, "", " ", "a", "A", " a", "a b", *("".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(300))]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = []
    for text in texts:
        words = re.findall(pattern, (text or "").translate(lower))
        runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        want.append(runs or ({tuple(words)} if words else set()))
    got = {}
    for at, hashes, bounds in shingles.sets(shingles.Words(separators), pa.array(texts), size):
        for i in range(len(bounds) - 1):
            got[at + i] = hashes[bounds[i]:bounds[i + 1]]
    meaning = {}
    for i, runs in enumerate(want):
        assert len(got[i]) == len(set(got[i].tolist())) == len(runs)
        for h in got[i].tolist():
            meaning[h] = meaning.get(h, runs) & runs
    assert all(meaning.values())
    assert len(meaning) == len(set().union(*want))
