"""Documents whose sets of word runs have a high Jaccard similarity, by prefixes under several orders.

Put the members of two similar sets in one order, whichever it is: the first few of one set
are found among the first few of the other.  How many these are follows from the threshold
and the set's size, and taking some more of them makes more of them common.  A pair is a
candidate only if it has such members in common under each of three orders.

The first order goes by hashes; its longer prefixes are all that is shuffled.  The second puts
shingles that few documents have first, within those prefixes, so a document that mostly has
shingles of its own is out at once, and shared passages bring no documents together.  The third
goes by other hashes, and is looked up in short prints of each document's prefix.  Full sets confirm
the links (see ``links``).  No pair at the threshold is lost.

Edge cases: texts are read whole, however long; a document without text or words is
linked with nothing; rows that share an id are one document, and their links are joined;
a row without an id is linked with nothing; repeated rows are returned as often as they
occur; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm import links, shingles
from shoplake.llm.components import connected_components
from shoplake.llm.stored import batch_texts, stored
from shoplake.session import read_table

FURTHER = 10  # one in so many members is taken beyond the shortest prefix, and one more is in common for each
SECOND = np.uint64(0x9E3779B97F4A7C15)


def ordered(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The members of each set by another order than that of the hashes themselves."""
    return hashes[np.lexsort((shingles.mix(hashes * SECOND), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))))]


def prefixes(members: np.ndarray, bounds: np.ndarray, percent: int, further: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The first of the ordered ``members`` of each set, and their bounds.

    Two sets with ``percent`` of their members in common share one of these; with ``further``, they share one more
    for every ``further`` members of the smaller set.
    """
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, sizes + percent * -sizes // 100 + 1 + (sizes // further if further else 0), 0)
    ends = np.concatenate([[0], np.cumsum(np.minimum(counts, sizes))])
    return members[np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], np.diff(ends))], ends


def signatures(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``id`` and ``text`` to ``id``, ``n`` (set size), ``set_1`` and ``set_2`` (digests of the set), ``first`` (its longer
    prefix by hashes), ``first_prints`` (16 bits of each of its members) and ``prints`` (of each member of its prefix by the
    other order)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shingles.Words()
        as_lists = lambda values, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        for batch in batches:
            for at, hashes, bounds in shingles.sets(words, batch["text"], size):
                first, ends = prefixes(hashes, bounds, percent, FURTHER)
                other, other_ends = prefixes(ordered(hashes, bounds), bounds, percent)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, len(bounds) - 1), pa.array(np.diff(bounds)),
                     *map(pa.array, links.digests(hashes, bounds)), as_lists(first.view("int64"), ends),
                     *(as_lists(shingles.mix(members).astype("uint16").view("int16"), ends)
                       for members, ends in ((first, ends), (other, other_ends)))],
                    ["id", "n", "set_1", "set_2", "first", "first_prints", "prints"])

    return texts.mapInArrow(run, "id long, n long, set_1 long, set_2 long, first array<long>, first_prints array<short>, "
                                 "prints array<short>")


def alike(n: np.ndarray, percent: int, one: int, others: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes may be similar."""
    return 100 * np.minimum(n[one], n[others]) >= percent * np.maximum(n[one], n[others])


def groups_of_likely(members: DataFrame, found: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``members`` in one ``group`` with all that they may be linked with, by the prints of their longer prefixes."""
    def start(group: pa.Table) -> links.Linked:
        lists, n = group["first_prints"].combine_chunks(), group["n"].to_numpy()
        firsts = links.Sets(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists))]))

        def may_link(one: int, others: np.ndarray) -> np.ndarray:
            near = alike(n, percent, one, others)
            near[near] = firsts.shared(one, others[near]) > np.minimum(n[one], n[others[near]]) // FURTHER
            return near

        return may_link

    likely = links.within_groups(members, ["shingle"], found, [classes.select("id", "n", "first_prints")], start)
    joined = connected_components(likely.unionByName(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    return members.select("id").distinct().join(joined, "id", "left").select(
        "id", F.coalesce("component", "id").alias("group"))


def rare_first(classes: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``shingle`` of the members that similar documents share when rare shingles come first.

    A shingle of one document alone comes before all others, and needs no row.
    """
    smallest = -F.floor(-percent * F.col("n") / 100)  # of the sets that may be similar
    places = classes.select("id", (F.floor(smallest / FURTHER) + 1).cast("int").alias("common"),
                            F.explode("first").alias("shingle"))
    shared = places.join(places.groupBy("shingle").agg(F.count("*").alias("owners")).where("owners > 1"), "shingle")
    own = Window.partitionBy("id")
    rank = F.row_number().over(own.orderBy("owners", "shingle"))
    return shared.select("id", "shingle", rank.alias("rank"), (F.count("*").over(own) - F.min("common").over(own)).alias(
        "last")).where("rank <= last + 1").select("id", "shingle")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 4,
                      threshold: float = 0.85) -> DataFrame:
    """One row for each row of ``docs``: ``id``, ``n`` (its shingles) and ``component``, the smallest id that it reaches
    over pairs with ``threshold`` of their shingles in common."""
    batch_texts(docs.sparkSession)
    percent = round(100 * threshold)
    texts = docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].alias("text"))
    signed = stored(signatures(texts, size, percent), "signatures")
    classes, copies = links.classes_of(signed, "first", "first_prints", "prints")
    classes = stored(classes, "classes")
    members = stored(links.with_hubs(stored(rare_first(classes, percent), "prefixes"), "shingle"), "members")

    def likely(pairs: DataFrame) -> DataFrame:
        """Pairs of like size that share a member of their prefixes by the other order."""
        a, b = (classes.select(F.col("id").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("n", "prints"))) for s in "ab")
        near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
        return pairs.join(a, "a").join(b, "b").where(near & F.arrays_overlap("prints_a", "prints_b")).select("a", "b").distinct()

    def screen(group: pa.Table, hashes: np.ndarray, bounds: np.ndarray) -> links.Linked:
        """The same within a group, where prefixes by both orders are at hand."""
        n = np.diff(bounds)
        firsts = [links.Sets(*prefixes(members, bounds, percent)) for members in (hashes, ordered(hashes, bounds))]

        def may_link(one: int, others: np.ndarray) -> np.ndarray:
            near = alike(n, percent, one, others)
            for sets in firsts:
                near[near] = sets.shared(one, others[near]) > 0
            return near

        return may_link

    found = links.linked_components(members, ["shingle"], likely, texts, [], size, threshold, screen, copies,
                                    lambda open_groups, found: groups_of_likely(open_groups, found, classes, percent))
    return links.placed_in(found, signed)


def alike_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of documents that share most of their runs of four words."""
    found = similar_documents(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
