"""Exact removal of long repeated byte strings across all texts.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier:
in a document with a smaller id, or before it in its own text.

The smallest hash of the short strings inside each long one is the same wherever
the long one stands.  Neighbouring places mostly share it, so a text becomes runs
of places, each with that smallest hash and a hash of the run's bytes.  Equal runs
are repeats as a whole.  Only where runs share the smallest hash but not all bytes
are their single places compared.  So unique text is shuffled as one short row for
some 35 bytes, and no group holds more than the places of one string.

Edge cases: texts shorter than ``LENGTH`` and null ones lose nothing; rows that
share an id and a text are one document, so repeated rows are edited alike;
documents without an id come after all others; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm import shingles
from shoplake.llm.stored import batch_texts, stored
from shoplake.session import read_table

LENGTH = 100
SHORT = 33  # bytes of the strings whose smallest hash stands for a long one


class Rolling:
    """Hashes of all strings within some bytes."""

    def __init__(self, data: np.ndarray, letters: shingles.Words):
        if len(data) > len(letters.powers):
            letters.grow(len(data))
        self.inverses = letters.inverses
        self.sums = np.zeros(len(data) + 1, "uint64")
        np.cumsum(shingles._LETTERS[data] * letters.powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return shingles.mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def runs_of(data: np.ndarray, bounds: np.ndarray, letters: shingles.Words, length: int, short: int):
    """Text, first place, number of places, smallest hash and hash of the bytes of each run,
    and whether the smallest hash recurs in it, as where a text repeats itself at once."""
    places = np.maximum(np.diff(bounds) - length + 1, 0)
    if not places.sum():
        return (np.empty(0, "int64"),) * 3 + (np.empty(0, "uint64"),) * 2 + (np.empty(0, bool),)
    rolling = Rolling(data, letters)
    at = np.arange(len(data) - short + 1)
    hashes, width = rolling(at, at + short), length - short + 1
    least = least_in_windows(hashes, width)
    # A place's hash is the smallest of some window if none of its windows has a smaller one.
    padded = np.concatenate([np.zeros(width - 1, "uint64"), least, np.zeros(width - 1, "uint64")])
    chosen = np.flatnonzero(hashes == ~least_in_windows(~padded, width))
    equal = np.flatnonzero(hashes[chosen[1:]] == hashes[chosen[:-1]])
    one, next_one = chosen[equal], np.append(chosen[equal + 1], len(data) + width)
    text = np.repeat(np.arange(len(places)), places)
    starts = np.arange(len(text)) + np.repeat(bounds[:-1] - np.cumsum(places) + places, places)
    least = least[starts]
    new = np.ones(len(text), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(text)))
    begin = starts[first]
    recurs = next_one[np.searchsorted(one, begin)] < begin + count + width - 1
    content = rolling(begin, begin + count + length - 1)
    return text[first], begin - bounds[text[first]], count, least[first], content, recurs


def all_runs(texts: DataFrame, length: int, short: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = shingles.Words()
        for batch in batches:
            for at, _, data, bounds in shingles.blocks(batch["text"].fill_null("")):
                text, start, count, least, content, recurs = runs_of(data, bounds, letters, length, short)
                rows = pa.array(text + at)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["text_hash"].take(rows), pa.array(start.astype("int32")),
                     pa.array(count.astype("int32")), pa.array(least.view("int64")), pa.array(content.view("int64")),
                     pa.array(recurs)], ["id", "text_hash", "start", "count", "least", "content", "recurs"])

    return texts.mapInArrow(run, "id long, text_hash int, start int, count int, least long, content long, recurs boolean")


def single_places(texts: DataFrame, length: int) -> DataFrame:
    """``text`` and its ``runs`` to the ``hash`` of the string at each of their places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = shingles.Words()
        for batch in batches:
            for at, to, data, bounds in shingles.blocks(batch["text"]):
                rolling = Rolling(data, letters)
                some = batch["runs"].slice(at, to - at)
                text = np.repeat(np.arange(to - at), some.value_lengths().to_numpy())
                start, count = (some.flatten().field(i).to_numpy().astype("int64") for i in (0, 1))
                place = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
                text = np.repeat(text, count)
                rows = pa.array(text + at)
                begin = place + bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["text_hash"].take(rows), pa.array(place.astype("int32")),
                     pa.array(rolling(begin, begin + length).view("int64"))], ["id", "text_hash", "start", "hash"])

    return texts.mapInArrow(run, "id long, text_hash int, start int, hash long")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   keep: list[str] | None = None, length: int = LENGTH, short: int = SHORT) -> DataFrame:
    """One row for each row of ``docs``: ``row`` with the columns to keep (all, if none are named),
    ``n_bytes``, the ``removed`` runs (``start`` and ``end`` in bytes) and the bytes ``kept``."""
    batch_texts(docs.sparkSession)
    key = ["id", "text_hash"]
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(F.struct(*(docs[c] for c in (docs.columns if keep is None else keep))).alias("row"),
                       F.coalesce(docs[id_column].cast("bigint"), F.lit((1 << 63) - 1)).alias("id"),
                       F.hash(text).alias("text_hash"), text.alias("text"))
    texts = rows.select(*key, "text").where(F.octet_length("text") >= length)
    order = Window.partitionBy("least").orderBy("content", *key, "start")
    group = Window.partitionBy("least")
    before = F.lag(F.struct("content", *key, "start")).over(order)
    runs = all_runs(texts, length, short).select(
        *key, "start", "count", "content", "recurs", before.alias("before"),
        F.min("content").over(group).alias("low"), F.max("content").over(group).alias("high"))
    # A repeated row brings its document's runs again; they repeat nothing.
    again = F.col("before") == F.struct("content", *key, "start")
    whole = F.coalesce(F.col("before.content") == F.col("content"), F.lit(False))
    runs = stored(runs.where(whole | F.col("recurs") | (F.col("low") < F.col("high"))).where(~F.coalesce(again, F.lit(False)))
                  .select(*key, "start", "count", whole.alias("whole")), "runs")
    open_runs = runs.where("not whole").groupBy(*key).agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    # This join takes whole rows, as the last one does, so the texts are dealt by key once for both.
    places = single_places(rows.join(open_runs, key), length)
    order = Window.partitionBy("hash").orderBy(*key, "start")
    firsts = places.select(*key, "start", *(F.first(c).over(order).alias(f"first_{c}") for c in (*key, "start")))
    repeated = firsts.where(" or ".join(f"{c} <> first_{c}" for c in (*key, "start")))
    gone = runs.where("whole").select(*key, F.struct("start", (F.col("start") + F.col("count") + length - 1).alias("end"))
                                      .alias("run"))
    gone = gone.unionByName(repeated.select(*key, F.col("start").alias("place")), allowMissingColumns=True)
    gone = gone.groupBy(*key).agg(F.collect_list("run").alias("gone"), F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans, places in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["gone"], batch["places"]):
                data = np.frombuffer(text, "uint8")
                change = np.zeros(len(data) + 1, "int64")
                if spans.is_valid:
                    np.add.at(change, spans.values.field(0).to_numpy(), 1)
                    np.add.at(change, spans.values.field(1).to_numpy(), -1)
                    np.add.at(change, places.values.to_numpy(), 1)
                    np.add.at(change, places.values.to_numpy() + length, -1)
                inside = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(inside, prepend=False)).reshape(-1, 2).tolist()
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in edges])
                kept.append(data[~inside[:-1]].tobytes())
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(sizes, pa.int64()), spans,
                                              pa.array(kept, pa.binary())], ["row", "n_bytes", "removed", "kept"])

    marked = rows.join(gone, key, "left").select("row", "text", "gone", "places")
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(
        "n_bytes long, removed array<struct<start:bigint,end:bigint>>, kept binary")])
    return marked.mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier ones, and a digest of the rest."""
    edited = remove_repeats(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return edited.select("row.doc_id", "n_bytes", removed.alias("n_removed"),
                         F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
