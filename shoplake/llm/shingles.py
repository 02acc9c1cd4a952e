"""Word and shingle hashes of whole texts, computed on arrays of bytes.

A word's hash is a polynomial of its bytes' random values, so all words of many
texts are hashed with a few array operations, whatever their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19  # bytes of text that are hashed together
_RANDOM = np.random.default_rng(20_240_229)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_LETTERS = _RANDOM.integers(1, 1 << 63, 256, dtype="uint64") * np.uint64(2) + np.uint64(1)

#: Bytes that part words: ASCII white space, or all ASCII but letters and digits.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """Hashes the words of texts, upper-case ASCII letters taken as lower-case."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self.letters = _LETTERS.copy()
        self.letters[0x41:0x5B] = self.letters[0x61:0x7B]
        self.letters[list(separators)] = 0
        self.grow(BLOCK)

    def grow(self, size: int) -> None:
        self.powers = np.cumprod(np.full(size, _ODD, "uint64"))
        self.inverses = np.cumprod(np.full(size, _INVERSE, "uint64"))

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of ``data`` and, for each text, the number of its first one.

        ``bounds`` holds where each text begins, and the end of the last.
        """
        if len(data) > len(self.powers):
            self.grow(len(data))
        values = self.letters[data]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[firsts] = inside[firsts]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.empty(0, "uint64"), np.zeros(len(bounds), "int64")
        # A text may end in a word and the next begin with a separator: its zeros add nothing.
        sums = np.add.reduceat(values * self.powers[:len(data)], starts)
        return mix(sums * self.inverses[starts]), np.searchsorted(starts, bounds)


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``BLOCK`` bytes: first and last row, bytes and bounds."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK, "right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, and the bounds of each text's.

    A text with fewer words has its whole sequence as one; a text without words has none.
    """
    counts = np.diff(bounds)
    wanted = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    to = np.concatenate([[0], np.cumsum(wanted)])
    first = np.repeat(bounds[:-1] - to[:-1], wanted) + np.arange(to[-1])
    lasts = np.repeat(bounds[1:], wanted)
    sums = np.zeros(to[-1], "uint64")
    padded = np.concatenate([words, np.zeros(size, "uint64")])
    for k in range(size):
        sums = sums * _ODD + np.where(first + k < lasts, padded[first + k], np.uint64(0))
    return mix(sums), to


def sets(words: Words, texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The distinct shingles of each text, in ascending order: first row, hashes and bounds of a block."""
    for at, to, data, bounds in blocks(texts.fill_null("")):
        hashes, ends = shingles(*words(data, bounds), size)
        text = np.repeat(np.arange(to - at), np.diff(ends))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield at, hashes[new], np.searchsorted(text[new], np.arange(to - at + 1))
