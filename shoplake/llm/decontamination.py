"""Benchmark decontamination: test items found inside documents.

A document holds an item when it has the share ``threshold`` of the item's
shingles, however long the document is.  Items are partitioned by size.  The
largest size of a partition sets how many of an item's smallest hashes make its
sketch: so many that a document without any of them can't hold enough of the
item.  Documents that meet a sketch are then compared with the whole item.

The items' hashes are sent to the tasks in blocks of at most about
``BLOCK_HASHES``, and every block is held against all documents.  No document is
shuffled, so neither copies nor long texts make a task wait for another.

Edge cases: items and documents without text hold and meet nothing; an item with
fewer words than a shingle is met only by an equal text; repeated rows are each
reported; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import shingles
from shoplake.llm.stored import batch_texts
from shoplake.session import read_table

BLOCK_HASHES = 4_000_000  # 32 MB
SIZE = 5
THRESHOLD = 0.8
FILTER_BITS = 20


class Index:
    """Sketches and whole shingle sets of a block of items."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self.sets = [np.sort(s) for s in sets]
        self.need = [int(np.ceil(round(threshold * len(s), 6))) for s in self.sets]
        sizes = np.array([len(s) for s in self.sets])
        partition = np.ceil(np.log2(sizes)).astype("int64")
        largest = {p: int(sizes[partition == p].max()) for p in np.unique(partition)}
        length = {p: n - int(np.ceil(round(threshold * n, 6))) + 1 for p, n in largest.items()}
        sketches = [s[:length[p]] for s, p in zip(self.sets, partition)]
        hashes = np.concatenate(sketches)
        items = np.repeat(np.arange(len(sketches)), list(map(len, sketches)))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]
        self.some = np.zeros(1 << FILTER_BITS, bool)
        self.some[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document, item and number of shared shingles for every item held by one of some documents."""
        likely = np.flatnonzero(self.some[hashes >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(self.hashes, hashes[likely], "left")
        count = np.searchsorted(self.hashes, hashes[likely], "right") - first
        at = np.repeat(likely, count)
        entry = np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(at))
        docs = np.searchsorted(bounds, at, "right") - 1
        for doc, item in np.unique(np.stack([docs, self.items[entry]], 1), axis=0).tolist():
            own = hashes[bounds[doc]:bounds[doc + 1]]
            shared = len(np.intersect1d(own, self.sets[item], assume_unique=True))
            if shared >= self.need[item]:
                yield doc, item, shared


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text_column: str = "text", size: int = SIZE, threshold: float = THRESHOLD,
                    block_hashes: int = BLOCK_HASHES) -> DataFrame:
    """A row for every document and item it holds: both ids, ``shared`` shingles and their ``share`` of the item's."""
    spark = docs.sparkSession
    batch_texts(spark)
    schema = f"`{doc_id}` {dict(docs.dtypes)[doc_id]}, `{item_id}` {dict(items.dtypes)[item_id]}, shared long, share double"

    def item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shingles.Words(shingles.PUNCTUATION)
        for batch in batches:
            for at, hashes, bounds in shingles.sets(words, batch["text"], size):
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view("int64")))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(sets)), sets], ["id", "hashes"])

    def held(index, ids):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = shingles.Words(shingles.PUNCTUATION)
            for batch in batches:
                for at, hashes, bounds in shingles.sets(words, batch["text"], size):
                    found = list(index.value.search(hashes, bounds))
                    doc, item, shared = np.array(found, "int64").reshape(-1, 3).T
                    share = shared / np.array([len(index.value.sets[i]) for i in item], "float64")
                    yield pa.RecordBatch.from_arrays([
                        batch["id"].take(pa.array(doc + at)), ids.value.take(pa.array(item)), pa.array(shared),
                        pa.array(share)], [doc_id, item_id, "shared", "share"])
        return run

    texts = docs.select(docs[doc_id].alias("id"), docs[text_column].alias("text"))
    sets = (items.select(items[item_id].alias("id"), items[text_column].alias("text"))
            .mapInArrow(item_sets, f"id {dict(items.dtypes)[item_id]}, hashes array<long>").where(F.size("hashes") > 0))
    total = sets.agg(F.sum(F.size("hashes"))).first()[0] or 0
    n_blocks = -(-total // block_hashes)
    out = spark.createDataFrame([], schema)
    for k in range(n_blocks):
        block = sets.where(F.pmod(F.xxhash64("hashes"), F.lit(n_blocks)) == k).toArrow()
        if block.num_rows:
            index = Index([np.array(h, "int64").view("uint64") for h in block["hashes"].to_pylist()], threshold)
            ids = spark.sparkContext.broadcast(block["id"].combine_chunks())
            out = out.unionByName(texts.mapInArrow(held(spark.sparkContext.broadcast(index), ids), schema))
    return out


def without_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without those that hold an item; a document without an id is judged with the others without one."""
    gone = contained_items(docs, items, doc_id, **options).select(F.col(doc_id).alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(gone, F.col("row")[doc_id].eqNullSafe(F.col("gone")), "left_anti").select("row.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
