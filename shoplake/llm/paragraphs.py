"""Repeated paragraphs and passages: MinHash banding, exact verification and components; winnowed runs of words.

A line of ``least`` words or more is a paragraph.  Shorter lines that follow each other
without a blank line between them are one paragraph together, if they have as many
words.  Fewer words are no paragraph: short common lines say nothing about a document.

Paragraphs with equal shingle sets are one class; the bands of a class's MinHash
values are as many as the wanted recall takes.  Classes that collide in a band are
verified by the exact Jaccard similarity of their sets, and clustered by connected
components.  The first paragraph of a cluster (smallest document id, then first in its
text) stays.

A passage may also stand amid other text, or across lines.  So the hashes of all runs of
``RUN`` words are winnowed: the least of every ``WINDOW`` neighbours is looked up in the other
documents.  Any ``RUN + WINDOW - 1`` words or more that two documents share hold such a run.

Edge cases: a null or empty text has no paragraph; texts are read whole, however long; a
document without an id is left out; rows that share an id are one document, whose
paragraphs are numbered alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm import links, shingles
from shoplake.llm.stored import batch_texts, stored
from shoplake.llm.substrings import least_in_windows
from shoplake.session import read_table

LEAST = 20     # words of a paragraph
ROWS = 5       # MinHash values in a band; two sets with 0.3 in common share one of 18 bands in 4 cases of 100
MISSED = 1e-3  # chance that a pair at the threshold shares no band
RUN = 30       # words that are looked up together to find a passage
WINDOW = 20    # neighbouring runs of which the one with the least hash is looked up
WORDS = 1 << 20  # 64-bit numbers, at most, that tell which rows a join may need


def bands_for(threshold: float, rows: int = ROWS, missed: float = MISSED) -> int:
    """The fewest bands that miss a pair at the threshold no more often than ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - threshold ** rows))


def cut(text: str, least: int) -> Iterator[tuple[int, str]]:
    """The paragraphs of ``text``, each with the number of its first line, from 0."""
    run, words = [], 0
    for number, line in enumerate([*text.split("\n"), ""]):
        count = len(line.split())
        if run and not 0 < count < least:
            if words >= least:
                yield number - len(run), "\n".join(run)
            run, words = [], 0
        if count >= least:
            yield number, line
        elif count:
            run.append(line)
            words += count


def paragraphs(texts: DataFrame, least: int) -> DataFrame:
    """``doc_id`` and ``text`` to one row for each paragraph, with its ``number``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, number, part) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                    for number, part in cut(text or "", least)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 3, (
                    pa.int64(), pa.int32(), pa.string()))], ["doc_id", "number", "text"])

    return texts.mapInArrow(run, "doc_id long, number int, text string")


def banded(paragraphs: DataFrame, size: int, n_bands: int, with_text: bool = False) -> DataFrame:
    """``doc_id``, ``number`` and ``text`` to both numbers, ``id`` (the set's digest), ``bands`` and, if wanted, ``text``."""
    factors = np.random.default_rng(3).integers(0, 1 << 63, (n_bands, ROWS), dtype="uint64") * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shingles.Words()
        for batch in batches:
            for at, hashes, bounds in shingles.sets(words, batch["text"], size):
                some = np.flatnonzero(np.diff(bounds))
                if not len(some):
                    continue
                sums = np.add.reduceat(hashes, bounds[some]).view("int64")
                keys = np.zeros((len(some), n_bands), "uint64")
                for band, row in np.ndindex(*factors.shape):
                    least = np.minimum.reduceat(hashes * factors[band, row], bounds[some])
                    keys[:, band] = shingles.mix(keys[:, band] + least)
                rows = pa.array(some + at)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.view("int64").ravel()), n_bands)
                columns = {"doc_id": batch["doc_id"].take(rows), "number": batch["number"].take(rows), "id": pa.array(sums),
                           "bands": lists.cast(pa.list_(pa.int64()))}
                yield pa.RecordBatch.from_pydict(columns | ({"text": batch["text"].take(rows)} if with_text else {}))

    return paragraphs.mapInArrow(run, "doc_id long, number int, id long, bands array<long>" + ", text string" * with_text)


def may_match(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The ``rows`` whose ``keys`` stand in ``wanted``, and few others: what a join of both needs to shuffle.

    Keys set one bit each in ``WORDS`` numbers, so what is broadcast stays small, however many rows are wanted.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(64 * WORDS))
    word, place = F.shiftright(bit, 6), bit.bitwiseAND(63).cast("int")
    bits = wanted.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.getbit("_bits", place) == 1).drop(
        "_word", "_bits")


def repeated_paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                        threshold: float = 0.8, least: int = LEAST) -> DataFrame:
    """Every paragraph of a cluster of several: ``doc_id``, ``number`` (its first line, from 0), ``first_doc_id`` and
    ``first_number`` of the cluster's first one, and whether it is ``kept``."""
    batch_texts(docs.sparkSession)
    texts = docs.where(docs[id_column].isNotNull()).select(
        docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].alias("text"))
    placed = stored(banded(paragraphs(texts, least), size, bands_for(threshold)), "paragraphs")
    # Dealt by band once, for both the groups' hubs and their members.
    bands = placed.dropDuplicates(["id"]).select("id", F.posexplode("bands").alias("band", "bits")).repartition("band", "bits")
    members = stored(links.with_hubs(bands, "band", "bits"), "paragraph_bands")

    # One place of each colliding class gives its text.
    places = (placed.join(members.select("id").distinct(), "id").groupBy("id")
              .agg(F.min(F.struct("doc_id", "number")).alias("at")).select("id", "at.*"))
    places = stored(places, "places")
    used = may_match(paragraphs(texts, least), places, "doc_id", "number")
    used = banded(used, size, 1, with_text=True).join(places, ["doc_id", "number", "id"])
    used = stored(used.dropDuplicates(["id"]).select("id", "text"), "paragraph_texts")
    found = links.linked_components(
        members, ["band", "bits"], lambda pairs: pairs, used, [], size, threshold,
        lambda *_: lambda one, others: np.ones(len(others), bool), members.sparkSession.createDataFrame([], "a long, b long"))

    clustered = placed.select("doc_id", "number", "id").distinct().join(found, "id", "left").select(
        "doc_id", "number", F.coalesce("component", "id").alias("component"))
    firsts = clustered.groupBy("component").agg(
        F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("size")).where("size > 1")
    return clustered.join(firsts, "component").select(
        "doc_id", "number", F.col("first.doc_id").alias("first_doc_id"), F.col("first.number").alias("first_number"),
        (F.col("first") == F.struct("doc_id", "number")).alias("kept"))


def winnowed(texts: DataFrame, run: int, window: int) -> DataFrame:
    """``doc_id`` and ``text`` to the ``hash``, first ``word`` and its line ``number`` (from 0) of the runs to look up."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shingles.Words()
        for batch in batches:
            for at, _, data, bounds in shingles.blocks(batch["text"].fill_null("")):
                lines = np.unique(np.concatenate([bounds, np.flatnonzero(data == ord("\n")) + 1]))
                hashes, firsts = words(data, lines)
                if len(hashes) < run + window - 1:
                    continue
                if len(hashes) > len(words.powers):
                    words.grow(len(hashes))
                sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(hashes * words.powers[:len(hashes)])])
                places = len(hashes) - run + 1
                values = shingles.mix((sums[run:] - sums[:-run]) * words.inverses[:places])
                # A run is the least of some window if none of its windows has a smaller one.
                edge = np.zeros(window - 1, "uint64")
                least = np.concatenate([edge, least_in_windows(values, window), edge])
                chosen = np.flatnonzero(values == ~least_in_windows(~least, window))
                first_lines = np.searchsorted(lines, bounds)
                ends = firsts[first_lines]
                text = np.searchsorted(ends, chosen, "right") - 1
                inside = chosen + run <= ends[text + 1]
                chosen, text = chosen[inside], text[inside]
                number = np.searchsorted(firsts, chosen, "right") - 1 - first_lines[text]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text + at)), pa.array((chosen - ends[text]).astype("int32")),
                     pa.array(number.astype("int32")), pa.array(values[chosen].view("int64"))],
                    ["doc_id", "word", "number", "hash"])

    return texts.mapInArrow(runs, "doc_id long, word int, number int, hash long")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", run: int = RUN,
                      window: int = WINDOW) -> DataFrame:
    """Every passage that documents share word for word (ASCII case aside), wherever it stands in their texts.

    ``doc_id``, ``number`` (the line it begins in, from 0), ``word`` (its first, from 0) and ``n_words``; the same of its
    first place, ``first_doc_id`` and ``first_number``; and whether it is ``kept``, as it is that place.  A passage may
    reach up to ``window`` words further on either side; what only later documents show of its ends has its own row.
    """
    batch_texts(docs.sparkSession)
    texts = docs.where(docs[id_column].isNotNull()).select(
        docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].alias("text"))
    places = winnowed(texts, run, window).repartition("hash")
    firsts = places.groupBy("hash").agg(
        F.min(F.struct("doc_id", "word", "number")).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
    shared = places.join(firsts.select("hash", "first"), "hash").select(
        "doc_id", "word", "number", "first", (F.col("first.word") - F.col("word")).alias("shift")).distinct()

    # Runs that follow or overlap each other in both texts are one passage.
    order = Window.partitionBy("doc_id", "first.doc_id", "shift").orderBy("word")
    begins = F.coalesce(F.col("word") > F.lag("word").over(order) + run, F.lit(True))
    parts = shared.withColumn("begins", begins.cast("int")).withColumn("part", F.sum("begins").over(order))
    return parts.groupBy("doc_id", F.col("first.doc_id").alias("first_doc_id"), "shift", "part").agg(
        F.min(F.struct("word", "number", "first")).alias("at"), (F.max("word") - F.min("word") + run).alias("n_words")).select(
        "doc_id", "at.number", "first_doc_id", F.col("at.first.number").alias("first_number"),
        ((F.col("doc_id") == F.col("first_doc_id")) & (F.col("shift") == 0)).alias("kept"), "at.word", "n_words")


def document_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The paragraphs that documents share, exactly or nearly, and the passages that they share amid other text.

    ``word`` and ``n_words`` tell where in the text a passage stands; they are null for whole paragraphs.
    """
    docs = read_table(spark, tables_dir, "documents")
    return repeated_paragraphs(docs).unionByName(repeated_passages(docs), allowMissingColumns=True)
