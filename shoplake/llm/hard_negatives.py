"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors become integers and their scores with an anchor are exact inner products.
The components of a batch of rows are biased to be positive and laid side by side,
each in a field of its own, in one wide integer per component.  One multiplication
of such an integer by an anchor's component multiplies it with all rows at once; the
sum over the components holds every row's score in its field.

Anchors are dealt into blocks and all rows into shards.  A task holds one block and
reads one shard as a stream, so its memory grows with neither table.  A task returns no
more than the wanted partners of each of its anchors.

Edge cases: rows without id, label or vector, or with a null or non-finite component, take
no part; shorter vectors end in zeros; integers beyond 2**24 count as 2**24; rows that share
an id count once, as the one with the smallest label and vector; equal scores come by id; an
anchor without positives or without fitting negatives has no row; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.stored import stored
from shoplake.llm.vectors import finite, integers, longest

BOUND = 1 << 24
ANCHORS = 16384  # anchors in a block, the bound on what a task holds
SHARDS = 12      # parts of all rows that each block of anchors is compared with


class Packed:
    """Rows of integers, packed so that one product per component scores them all."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        self.low, self.anchor_low = int(rows.min(initial=0)), int(anchors.min(initial=0))
        most = rows.shape[1] * (int(rows.max(initial=0)) - self.low) * (int(anchors.max(initial=0)) - self.anchor_low)
        self.field = np.dtype("<u4" if most < 1 << 32 else "<u8")
        fields = (rows - self.low).astype(self.field)
        self.wide = [int.from_bytes(fields[:, k].tobytes(), "little") for k in range(rows.shape[1])]
        self.sums = rows.sum(1)

    def scores(self, anchor: np.ndarray) -> np.ndarray:
        """The inner product of every packed row with ``anchor``."""
        total = sum(map(mul, self.wide, (anchor - self.anchor_low).tolist()))
        fields = np.frombuffer(total.to_bytes(len(self.sums) * self.field.itemsize, "little"), self.field)
        bias = self.low * int(anchor.sum()) - len(anchor) * self.low * self.anchor_low
        return fields.astype("int64") + self.anchor_low * self.sums + bias


def first(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores and their ids, equal ones by id."""
    if len(scores) > count:
        some = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
        scores, ids = scores[some], ids[some]
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def partners(anchors: DataFrame, rows: DataFrame, width: int, scale: int, count: int, same_label: bool) -> DataFrame:
    """The ``count`` best partners for each goal of each anchor: ``anchor``, ``goal``, ``id``, ``score`` and ``rank``.

    ``rows`` has ``id``, ``label`` and ``vector``, ``anchors`` also ``goals``: the ``id`` of each goal, and the ``low``
    and ``high`` between which its partners score.  Partners have the anchor's own label, or any other.
    """
    blocks = max(-(-anchors.count() // ANCHORS), 1)
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["block", "shard"]
    dealt = anchors.select("*", F.lit(0).alias("side"), deal(blocks, 1).alias("block"), spread(SHARDS).alias("shard"))
    dealt = dealt.unionByName(rows.select("*", F.lit(1).alias("side"), spread(blocks).alias("block"),
                                          deal(SHARDS, 2).alias("shard")), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found, vectors = [], {}, None
        for batch in batches:
            split = int((batch["side"].to_numpy() == 0).sum())  # anchors come first
            held.append(batch.slice(0, split))
            batch = batch.slice(split)
            if not len(batch):
                continue
            if vectors is None:
                block = pa.Table.from_batches(held).combine_chunks()
                if not len(block):
                    break
                ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
                vectors, goals = integers(block["vector"].combine_chunks(), scale, width, BOUND), block["goals"].to_pylist()
            others, components = batch["id"].to_numpy(), integers(batch["vector"], scale, width, BOUND)
            theirs = batch["label"].to_numpy()
            ends = [*(np.flatnonzero(np.diff(theirs)) + 1), len(batch)] if same_label else [len(batch)]
            for begin, end in zip([0, *ends], ends):
                near = np.flatnonzero(labels == theirs[begin]) if same_label else range(len(ids))
                packed = Packed(components[begin:end], vectors) if len(near) else None
                for at in near:
                    scores = packed.scores(vectors[at])
                    fits = others[begin:end] != ids[at] if same_label else theirs != labels[at]
                    fits &= (scores >= min(g["low"] for g in goals[at])) & (scores <= max(g["high"] for g in goals[at]))
                    scores, fitting = scores[fits], others[begin:end][fits]
                    for goal in goals[at]:
                        inside = (scores >= goal["low"]) & (scores <= goal["high"])
                        before = found.get((ids[at], goal["id"]), (scores[:0], fitting[:0]))
                        found[ids[at], goal["id"]] = first(np.concatenate([before[0], scores[inside]]),
                                                           np.concatenate([before[1], fitting[inside]]), count)
        rows = [(*key, i, s) for key, best in found.items() for s, i in zip(*best)]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else [[]] * 4)],
                                         ["anchor", "goal", "id", "score"])

    best = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    return (dealt.repartition(*keys).sortWithinPartitions(*keys, "side", "label").groupBy(*keys)
            .applyInArrow(run, "anchor long, goal long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))


def hard_negatives(rows: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score between ``least`` and
    ``most`` percent of the positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores."""
    used = rows.where(finite(rows[vector_column]) & rows[label_column].isNotNull() & rows[id_column].isNotNull()).select(
        rows[id_column].cast("bigint").alias("id"), rows[label_column].cast("bigint").alias("label"),
        rows[vector_column].alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    used = stored(used.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"),
                  "vectors")
    width = longest(used, "vector")
    anchors, others = used.where("anchor").drop("anchor"), used.drop("anchor")

    any_score = F.struct(F.lit(None).cast("bigint").alias("id"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high"))
    good = stored(partners(anchors.withColumn("goals", F.array(any_score)), others, width, scale, positives, True),
                  "positives")
    # Whole numbers between least / 100 and most / 100 of the score, without leaving 64 bits.
    share = lambda percent, up: F.expr(
        f"(score div 100) * {percent} + cast({'ceil' if up else 'floor'}((score % 100) * {percent} / 100) as bigint)")
    goals = good.groupBy("anchor").agg(F.collect_list(
        F.struct("id", share(least, True).alias("low"), share(most, False).alias("high"))).alias("goals"))
    found = partners(anchors.join(goals, F.col("id") == F.col("anchor")).drop("anchor"), others, width, scale, negatives,
                     False)
    scores = good.select("anchor", F.col("id").alias("goal"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor", "goal"]).select(
        F.col("anchor").alias("anchor_id"), F.col("goal").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
