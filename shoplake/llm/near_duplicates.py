"""Near-duplicate documents by HyperMinHash.

Each of ``BUCKETS`` buckets has its own hash function, and keeps the smallest
hash of a document's shingles as its count of leading zeros and its next
``MANTISSA`` bits.  Bands of ``BAND`` compressed registers bring likely pairs
together.  The share of equal registers, corrected for those that are equal by
chance, estimates a pair's similarity; what may reach the threshold is verified
on the full shingle sets.

Documents with equal sets are one class from the start, so copies cost nothing.
Members of a band are compared with its smallest id; where a band still holds several
components after that, it is searched in full (see ``links``).  A pair at the threshold
shares no band with a chance of 3 in a million.

Edge cases: texts are read whole, however long; a document without text or words is linked with nothing; rows that
share an id are one document, and their links are joined; a row without an id is
linked with nothing and kept; repeated rows are returned as often as they occur;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import links, shingles
from shoplake.llm.stored import batch_texts, stored
from shoplake.session import read_table

BUCKETS = 96
BAND = 4         # registers of 16 bits, so that a band fills a long
MANTISSA = 10
MARGIN = 0.2     # below the threshold, about five standard errors of the estimate

_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, BUCKETS, dtype="uint64") * np.uint64(2) + np.uint64(1)


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of ``BUCKETS`` registers for each set; a set without members has zeros."""
    out = np.zeros((len(bounds) - 1, BUCKETS), "uint16")
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(hashes * factor, bounds[some]) >> np.uint64(11)
            fraction, exponent = np.frexp(least.astype("float64"))
            mantissa = np.maximum((2 * fraction - 1) * (1 << MANTISSA), 0).astype("int64")
            out[some, k] = ((53 - exponent) << MANTISSA) + mantissa
    return out


def chance_of_equal(m: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How likely registers of unrelated sets of ``m`` and ``n`` members are equal."""
    low = 0.5 ** np.arange(1, 54)[:, None]
    both = [np.exp(-low * s) - np.exp(-2 * low * s) for s in (m, n)]
    return (both[0] * both[1]).sum(0) / (1 << MANTISSA)


def estimate(a: np.ndarray, b: np.ndarray, m: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Similarity of sets of ``m`` and ``n`` members from their registers."""
    chance = chance_of_equal(m.astype("float64"), n.astype("float64"))
    return ((a == b).mean(-1) - chance) / (1 - chance)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``id`` and ``text`` to ``id``, ``n`` (set size), ``set_1`` and ``set_2`` (digests of the set) and ``bands``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shingles.Words()
        for batch in batches:
            for at, hashes, bounds in shingles.sets(words, batch["text"], size):
                bands = registers(hashes, bounds).view("int64")
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(at, len(bands)), pa.array(np.diff(bounds)), *map(pa.array, links.digests(hashes, bounds)),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), bands.shape[1]).cast(
                        pa.list_(pa.int64()))], ["id", "n", "set_1", "set_2", "bands"])

    return docs.mapInArrow(run, "id long, n long, set_1 long, set_2 long, bands array<long>")


def as_registers(bands: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(bands.flatten().to_numpy()).view("uint16").reshape(len(bands), BUCKETS)


def likely(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose estimate may reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = estimate(as_registers(batch["bands_a"]), as_registers(batch["bands_b"]),
                             batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(found >= threshold - MARGIN))

    sides = [classes.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("bands").alias(f"bands_{s}"))
             for s in "ab"]
    near = 100 * F.least("n_a", "n_b") >= round(100 * threshold) * F.greatest("n_a", "n_b")
    return pairs.join(sides[0], "a").join(sides[1], "b").where(near).mapInArrow(run, "a long, b long")


def likely_members(threshold: float):
    """The same estimate within a group, for the members' ``bands`` and ``n``."""
    def screen(group: pa.Table, *_) -> links.Linked:
        regs, n = as_registers(group["bands"].combine_chunks()), group["n"].to_numpy()
        return lambda one, others: estimate(
            regs[one], regs[others], np.full(len(others), n[one]), n[others]) >= threshold - MARGIN

    return screen


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """One row for each row of ``docs``: ``id``, ``n`` (its shingles) and ``component``, the
    smallest id that it reaches over pairs with ``threshold`` of their shingles in common."""
    batch_texts(docs.sparkSession)
    texts = docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].alias("text"))
    signed = stored(signatures(texts, size), "signatures")
    classes, copies = links.classes_of(signed, "bands")
    classes = stored(classes, "classes")
    members = stored(links.with_hubs(classes.select("id", F.posexplode("bands").alias("band", "bits")), "band", "bits"),
                     "bands")
    found = links.linked_components(members, ["band", "bits"], lambda pairs: likely(pairs, classes, threshold), texts,
                                    [classes.select("id", "n", "bands")], size, threshold, likely_members(threshold), copies)
    return links.placed_in(found, signed)


def keep_one(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller id.

    Of rows with the same id and text one stays.
    """
    found = near_duplicates(docs, id_column, text_column, **options)
    gone = found.where("component < id").select("id").distinct()
    rows = docs.select(F.struct("*").alias("row"), docs[id_column].cast("bigint").alias("id"),
                       F.xxhash64(docs[text_column]).alias("text"))
    return rows.join(gone, "id", "left_anti").dropDuplicates(["id", "text"]).select("row.*")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near duplicates, on runs of two words."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), size=2)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                        F.col("component").alias("component_id"),
                        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
