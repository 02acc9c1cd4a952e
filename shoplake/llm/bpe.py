"""BPE encoding and decoding of whole texts, with long unsplit text encoded as a tree.

White space always parts tokens, so a text is the concatenation of its pieces
between spaces, and frequent short pieces are encoded once per batch.  A long
piece without white space is halved down to leaves that are encoded together.
Two neighbours are then joined: a window around the join is encoded anew, and
grows until it shares a token with either side.  From that token on, both sides
agree, so the tokens of the left side, the window and the right side follow one
another exactly as in one encoding of the whole.

Edge cases: a null or empty text has no tokens and decodes to an empty one;
repeated rows are encoded alike; other columns are kept in the struct ``row``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shoplake.session import read_table

LEAF = 2048        # characters of an unsplit piece that are encoded at once
WINDOW = 64        # characters on either side of a join at first; longer than any special token
MEMO = 1_000_000     # pieces whose tokens a task remembers
ROWS = 256         # texts that are encoded together

Tokens = list[tuple[int, int, int]]  # id, start and end in the text


@lru_cache(maxsize=1)
def load(content: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def spans(tokenizer: Tokenizer, texts: list[str], offsets: list[int]) -> list[Tokens]:
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [[(i, a + at, b + at) for i, (a, b) in zip(e.ids, e.offsets)] for e, at in zip(found, offsets)]


def whole(tokens: Tokens) -> dict[tuple[int, int, int], int]:
    """Places of the tokens that share no character with a neighbour, as parts of one do."""
    return {t: i for i, t in enumerate(tokens)
            if (i == 0 or tokens[i - 1][2] <= t[1]) and (i == len(tokens) - 1 or tokens[i + 1][1] >= t[2])}


def join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, start: int, cut: int, end: int,
         window: int = WINDOW) -> Tokens:
    """Tokens of ``text[start:end]`` from those of its parts before and after ``cut``."""
    while True:
        a, b = max(start, cut - window), min(end, cut + window)
        middle, = spans(tokenizer, [text[a:b]], [a])
        places = whole(middle)
        before = whole([t for t in left[-2 * window:] if t[1] > a])
        after = whole([t for t in right[:2 * window] if t[2] < b])
        first = None if a > start else (0, 0)
        last = None if b < end else (len(middle), len(right))
        if first is None:
            shared = max(before.keys() & places.keys(), key=lambda t: t[1], default=None)
            first = shared and (places[shared], left.index(shared, max(0, len(left) - 2 * window)))
        if last is None:
            shared = min(after.keys() & places.keys(), key=lambda t: t[1], default=None)
            last = shared and (places[shared], right.index(shared))
        if first and last and first[0] <= last[0]:
            return left[:first[1]] + middle[first[0]:last[0]] + right[last[1]:]
        window *= 2


def encode_unsplit(tokenizer: Tokenizer, text: str, leaf: int = LEAF, window: int = WINDOW) -> list[int]:
    """Ids of a long text without white space, from its halves' halves upwards."""
    bounds = [*range(0, len(text), leaf), len(text)]
    parts = list(zip(bounds, bounds[1:]))
    done = spans(tokenizer, [text[a:b] for a, b in parts], bounds[:-1])
    while len(parts) > 1:
        pairs = [(parts[i], parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
        joined = [join(tokenizer, text, done[2 * i], done[2 * i + 1], a, b, d, window)
                  for i, ((a, b), (_, d)) in enumerate(pairs)]
        rest = len(parts) % 2
        parts = [(a, d) for (a, _), (_, d) in pairs] + parts[len(parts) - rest:]
        done = joined + done[len(done) - rest:]
    return [i for i, _, _ in done[0]] if done else []


class LatinPieces:
    """Encodes pieces of Latin-1 characters with the same merges in tiktoken, which is faster.

    A word's end is marked by a zero byte, which no such piece holds; merging it
    with the last byte comes before all other merges.  Such characters are their
    own composed form, and their cases pair one to one.
    """

    CHARACTERS = re.compile("[\x21-\x7e\xa1-\xff]+")

    def __init__(self, tokenizer: Tokenizer):
        settings = json.loads(tokenizer.to_str())
        model, steps = settings["model"], settings["normalizer"]["normalizers"]
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed":
            raise ValueError("the tokenizer prepares texts in another way")
        self.words = regex.compile(split["pattern"]["Regex"])
        special = [t["content"] for t in settings["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        as_byte = {c: b for b, c in bytes_as_characters().items()}
        end = model["end_of_word_suffix"]

        def as_bytes(token: str) -> bytes:
            word = token.removesuffix(end)
            return bytes(as_byte[c] for c in word) + b"\0" * (word != token)

        order = [bytes([b]) for b in range(256)] + [bytes([b, 0]) for b in range(1, 256)]
        order += [as_bytes("".join(pair)) for pair in model["merges"]]
        ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in special}
        self.id_of = np.array([ids.get(t, -1) for t in order], "int32")
        self.coder = tiktoken.Encoding("pieces", pat_str=r"[^\x00]+\x00", special_tokens={},
                                       mergeable_ranks={t: i for i, t in enumerate(order)})

    def fits(self, piece: str) -> bool:
        return bool(self.CHARACTERS.fullmatch(piece)) and not self.special.search(piece)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, list[int]]:
        """The ids of all pieces, one after the other, and how many each has."""
        found = [self.coder.encode_ordinary("\0".join([*self.words.findall(p.lower()), ""])) for p in pieces]
        return self.id_of[np.fromiter(chain.from_iterable(found), "int64")], list(map(len, found))


@lru_cache(maxsize=1)
def latin_pieces(content: str) -> LatinPieces | None:
    try:
        return LatinPieces(load(content))
    except (KeyError, TypeError, ValueError):
        return None  # another kind of tokenizer; its own library encodes all pieces


def bytes_as_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    itself where Latin-1 has one, else the next from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(0x100)
    return {b: chr(b if b in shown else next(others)) for b in range(256)}


class Encoder:
    """Encodes texts piece by piece; remembers the ids of pieces."""

    def __init__(self, tokenizer: Tokenizer, latin: LatinPieces | None = None):
        self.tokenizer = tokenizer
        self.latin = latin
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, "int32")  # of all remembered pieces, one after the other
        self.ends = np.zeros(1, "int64")

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self.number]
        plain = [p for p in new if len(p) <= LEAF and self.latin and self.latin.fits(p)]
        ids, sizes = [self.ids], []
        if plain:
            found, counts = self.latin(plain)
            ids.append(found)
            sizes.append(counts)
        others = sorted({p for p in new if len(p) <= LEAF}.difference(plain))
        short = plain + others
        for at in range(0, len(others), ROWS):
            some = others[at:at + ROWS]
            starts = np.cumsum([0] + [len(p) + 1 for p in some])
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            owner = np.searchsorted(starts, np.array([a for a, _ in found.offsets], "int64"), "right") - 1
            ids.append(np.array(found.ids, "int32"))
            sizes.append(np.bincount(owner, minlength=len(some)))
        for piece in (p for p in new if len(p) > LEAF):
            short.append(piece)
            ids.append(np.array(encode_unsplit(self.tokenizer, piece), "int32"))
            sizes.append([len(ids[-1])])
        self.number.update(zip(short, range(len(self.ends) - 1, len(self.ends) - 1 + len(short))))
        self.ids = np.concatenate(ids)
        if sizes:
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))]).astype("int64")

    def __call__(self, texts: list[str]) -> pa.ListArray:
        split = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in texts]
        pieces = set().union(*split)
        if len(self.number) + len(pieces) > MEMO:
            self.clear()
        self.learn(pieces)
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), "int64",
                              sum(map(len, split)))
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        to = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.repeat(starts - to[:-1], sizes) + np.arange(to[-1])]
        offsets = to[np.concatenate([[0], np.cumsum([len(s) for s in split])]).astype("int64")]
        return pa.ListArray.from_arrays(pa.array(offsets.astype("int32")), pa.array(flat))


def decode(tokenizer: Tokenizer, ids: pa.ListArray) -> pa.Array:
    """The texts of ``ids``; a tokenizer without a decoder puts a space between tokens."""
    if tokenizer.decoder is not None:
        return pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens_of(tokenizer).take(ids.values)), " ")


@lru_cache(maxsize=2)
def tokens_of(tokenizer: Tokenizer) -> pa.Array:
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())


def encode(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` in the struct ``row``, with ``ids`` and the text ``decoded`` from them.

    The driver reads ``tokenizer_file`` once; its content travels with the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(content.value)
        encoder = Encoder(tokenizer, latin_pieces(content.value))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = encoder([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["row"], ids, decode(tokenizer, ids)],
                                                 ["row", "ids", "decoded"])

    rows = docs.select(F.struct("*").alias("row"), docs[text_column].alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    coded = encode(docs.select("doc_id", "text"), os.path.join(folder, "word_bpe_49k.json"))
    return coded.select(
        "row.doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
