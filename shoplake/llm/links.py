"""Links between sets of shingles that have enough in common, and the components they form.

A caller deals sets into groups (by a band of a sketch, or a shared token) so that linked
sets meet in at least one.  First every member of a group is compared with the group's hub, its
smallest id.  Groups that hold several components after that are searched in full: a
search starts at one member, takes all that link with it out of the group and goes on from
those, so it ends early where most members belong together, and returns no more than one link
for each member.

In a large group, all pairs across components have a member outside its largest component.
So only those outsiders are copied to all blocks of the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm import shingles
from shoplake.llm.components import connected_components
from shoplake.llm.stored import stored

BLOCK = 2000  # members of a group that are searched at once

#: Says which of the members ``others`` link with the member ``one``, all given by their rows.
Linked = Callable[[int, np.ndarray], np.ndarray]


def digests(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two numbers for each set that are equal for equal sets."""
    sums = [np.cumsum(np.concatenate([np.zeros(1, "uint64"), h])) for h in (hashes, shingles.mix(hashes + np.uint64(1)))]
    return [(s[bounds[1:]] - s[bounds[:-1]]).view("int64") for s in sums]


def classes_of(signed: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """One row for each distinct set, with its smallest ``id``, and links from the other ids to that one.

    ``signed`` has ``id``, ``n`` (the set's size), ``set_1`` and ``set_2`` (its digests) and the ``columns``.
    """
    alike = ["n", "set_1", "set_2"]
    known = signed.where("n > 0 and id is not null")
    led = known.join(known.groupBy(*alike).agg(F.min("id").alias("leader")), alike)
    # Of sets that share an id, each stands for itself.
    classes = led.where("id = leader").select("id", *alike, *columns).dropDuplicates(["id", *alike])
    return classes, led.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))


def with_hubs(places: DataFrame, *keys: str) -> DataFrame:
    """The ``places`` of ids in groups of several, with the group's ``hub`` (smallest id) and ``size``."""
    hubs = places.groupBy(*keys).agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    return places.join(hubs, list(keys))


def texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is among ``ids``.

    The ids are written first: a table of known, small size is broadcast, and the texts stay where they are.
    """
    return texts.join(stored(ids.select("id").distinct(), "ids"), "id")


def verified(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough; ``texts`` has ``id`` and ``text``."""
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shingles.Words()
        for batch in batches:
            one, other = ([h[b[i]:b[i + 1]] for _, h, b in shingles.sets(words, batch[c], size)
                           for i in range(len(b) - 1)] for c in ("text_a", "text_b"))
            shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other)], "int64")
            union = np.array([len(x) + len(y) for x, y in zip(one, other)], "int64") - shared
            yield batch.select(["a", "b"]).filter(pa.array((100 * shared >= percent * union) & (shared > 0)))

    used = stored(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts), "pair_texts")
    a, b = (used.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
    return pairs.join(a, "a").join(b.hint("merge"), "b").mapInArrow(run, "a long, b long")


class Sets:
    """Sets of hashes that tell how many members one has in common with each of others."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        values, self.codes = np.unique(hashes, return_inverse=True)
        self.marks = np.zeros(len(values), "int64")
        self.starts, self.sizes = bounds[:-1], np.diff(bounds)

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[others] - ends + sizes, sizes)
        mine = self.codes[self.starts[one]:self.starts[one] + self.sizes[one]]
        self.marks[mine] = 1
        sums = np.concatenate([[0], np.cumsum(self.marks[self.codes[places]])])
        self.marks[mine] = 0
        return sums[ends] - sums[ends - sizes]


def joining_links(component: np.ndarray, linked: Linked) -> list[tuple[int, int]]:
    """Links that join the ``component`` numbers of a group's members as far as all links would."""
    waiting, found, reached = np.arange(len(component)), [], []
    while len(waiting):
        if not reached:
            joined = component[waiting] == component[waiting[0]]
            reached, waiting = waiting[joined].tolist(), waiting[~joined]
        one = reached.pop()
        others = waiting[linked(one, waiting)]
        if len(others):
            found += [(one, other) for other in others.tolist()]
            joined = np.isin(component[waiting], component[others])
            reached += waiting[joined].tolist()
            waiting = waiting[~joined]
    return found


def by_text(size: int, threshold: float, screen: Callable[[pa.Table, np.ndarray, np.ndarray], Linked]) -> Callable[
        [pa.Table], Linked]:
    """Links members whose ``text`` has enough shingles in common.

    ``screen`` gets a group, the hashes of its sets and their bounds, and names those who may link, for a start.
    """
    percent = round(100 * threshold)

    def start(group: pa.Table) -> Linked:
        words, hashes, bounds = shingles.Words(), [], [np.zeros(1, "int64")]
        for _, some, ends in shingles.sets(words, group["text"].combine_chunks(), size):
            hashes.append(some)
            bounds.append(ends[1:] + bounds[-1][-1])
        hashes, bounds = np.concatenate(hashes), np.concatenate(bounds)
        sets, may_link = Sets(hashes, bounds), screen(group, hashes, bounds)

        def linked(one: int, others: np.ndarray) -> np.ndarray:
            out = may_link(one, others)
            shared = sets.shared(one, others[out])
            out[out] = (100 * shared >= percent * (sets.sizes[one] + sets.sizes[others[out]] - shared)) & (shared > 0)
            return out

        return linked

    return start


def within_groups(members: DataFrame, keys: list[str], found: DataFrame, details: list[DataFrame],
                  start: Callable[[pa.Table], Linked]) -> DataFrame:
    """Links (``a``, ``b``) that join the components which meet in a group, as far as all links would.

    ``members`` has the ``keys`` and ``id`` of all places, ``found`` the ``component`` of ids that aren't their own.  From
    the members' rows of all ``details``, ``start`` makes what tells the links of a group.
    """
    placed = members.select(*keys, "id").join(found, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    shares = placed.groupBy(*keys, "component").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("same"))
    mixed = shares.groupBy(*keys).agg(
        F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("size"),
        F.sum("same").alias("same")).where("parts > 1")
    one_of_each = mixed.groupBy("same").agg(F.min(F.struct(*keys, "most", "size")).alias("one")).select("one.*")
    groups = stored(placed.join(one_of_each, keys), "groups")

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    outside = F.ceil((F.col("size") - F.col("most.n")) / BLOCK).cast("int")
    deal = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    cell = lambda block, part: F.struct(block.alias("block"), part.alias("part"))
    at_home = F.transform(F.sequence(F.lit(0), outside - 1), lambda part: cell(deal(blocks), part))
    away = F.transform(F.sequence(F.lit(0), blocks - 1), lambda block: cell(block, deal(outside)))
    cells = F.when(blocks == 1, F.array(cell(F.lit(0), F.lit(0)))).when(
        F.col("component") == F.col("most.component"), at_home).otherwise(F.array_union(at_home, away))
    dealt = groups.select("id", "component", *keys, F.inline(cells))
    for table in details:
        dealt = dealt.join(stored(texts_of(groups, table), "group_details").hint("merge"), "id")

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, pairs = group["id"].to_numpy(), joining_links(group["component"].to_numpy(), start(group))
        a, b = np.array(pairs, "int64").reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return dealt.groupBy(*keys, "block", "part").applyInArrow(run, "a long, b long").where("a <> b").distinct()


def linked_components(members: DataFrame, keys: list[str], likely: Callable[[DataFrame], DataFrame], texts: DataFrame,
                      details: list[DataFrame], size: int, threshold: float, screen: Callable[[pa.Table, np.ndarray, np.ndarray],
                      Linked], copies: DataFrame, narrowed: Callable[[DataFrame, DataFrame], DataFrame] | None = None
                      ) -> DataFrame:
    """``id`` and ``component`` of all that is linked with a smaller id.

    ``members`` comes from ``with_hubs``, ``texts`` has the ``text`` of ids and ``details`` what else ``screen`` reads.
    ``likely`` keeps the pairs that may be linked, and ``copies`` has links known beforehand.  ``narrowed`` may replace the
    groups that are searched in full, given these and the components found so far, by fewer with the one key ``group``.
    """
    pairs = members.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    links = verified(stored(likely(pairs), "pairs"), texts, size, threshold)
    found = connected_components(links.unionByName(copies))
    open_groups = members.where("size > 2")
    if narrowed:
        open_groups, keys = narrowed(open_groups, found), ["group"]
    more = within_groups(open_groups, keys, found, [texts, *details], by_text(size, threshold, screen))
    return connected_components(more.unionByName(found.select(F.col("id").alias("a"), F.col("component").alias("b"))))


def placed_in(found: DataFrame, signed: DataFrame) -> DataFrame:
    """``id``, ``n`` and ``component`` of every row of ``signed``; what is linked with nothing is its own component."""
    return signed.select("id", "n").join(found, "id", "left").select(
        "id", "n", F.coalesce("component", "id").alias("component"))
