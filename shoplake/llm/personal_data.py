"""Personal data, and the terms around it that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Each value found is a protected entity.  In how many documents a term stands together
with an entity, and in how many it stands at all, tells how much it reveals: its
pointwise mutual information with the entity, as a share of the entity's own
information content.  A term that reveals ``DISCLOSURE`` of an entity becomes a span
of its own kind wherever it stands in a document that holds the entity.  It takes
``LEAST_TEXTS`` different texts that hold both: beside a value that occurs once, every
rare word would look telling.
``sanitise`` puts the kind in place of every span.

Edge cases: texts are read whole, however long and however many values they hold; a null text counts as an empty one without spans; repeated rows are
searched alike, and equal texts count once, so copies make no term telling;
spans of different kinds may overlap; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm import shingles
from shoplake.llm.stored import batch_texts, stored
from shoplake.session import read_table

KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSURE = 0.9
#: Documents of average content added to those that hold a term, so that a rare term which
#: stands beside a common value by chance does not count as telling.
PRIOR = 1.0
LEAST_TEXTS = 3  # different texts in which a term must stand together with an entity
COUNTED = 4_000_000  # words of documents that a task counts before it hands them on

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]{3,}")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, number of the kind, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each is sought from its ``@``, so long words cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def spans_of(text: str) -> list[Span]:
    """Start, number of the kind and end of everything found by its form, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def entities_of(text: str, spans: list[Span]) -> set[int]:
    """A hash for each different value among the spans."""
    def value(start: int, kind: int, end: int) -> str:
        return text[start:end].lower() if kind == 0 else NOT_DIGIT.sub("." if kind == 1 else "", text[start:end])

    return {xxhash.xxh64_intdigest(f"{KINDS[span[1]]}:{value(*span)}") for span in spans}


def terms_of(text: str, spans: list[Span], words: shingles.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word of ``text`` that touches no span."""
    starts, ends = np.array([m.span() for m in WORD.finditer(text)], "int64").reshape(-1, 2).T
    before = np.searchsorted([a for a, _, _ in spans], ends)
    free = np.maximum.accumulate([0, *(b for _, _, b in spans)])[before] <= starts
    starts, ends = starts[free], ends[free]
    data = [text[a:b].encode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
    bounds = np.cumsum([0, *map(len, data)])
    hashes, _ = shingles.shingles(*words(np.frombuffer(b"".join(data), "uint8"), bounds), 1)
    return hashes.view("int64"), starts, ends


def by_form(docs: DataFrame, text_column: str, keep: list[str]) -> DataFrame:
    """``row`` (the columns to keep) and ``spans`` for each row of ``docs``; where there are
    spans, also the ``entities`` and all ``terms`` of the text, and its hash ``content``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, none = shingles.Words(shingles.PUNCTUATION), np.empty(0, "int64")
        for batch in batches:
            spans, entities, terms, content = [], [], [], []
            for text in batch["text"].to_pylist():
                found = spans_of(text or "")
                spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
                entities.append(np.array(list(entities_of(text, found)), "uint64").view("int64") if found else none)
                terms.append(terms_of(text, found, words) if found else (none,) * 3)
                content.append(xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) if found else 0)
            values = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([none, *(t[i] for t in terms)])) for i in range(3)], ["term", "start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(t[0]) for t in terms)]), pa.int32()), values)
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(spans, kinds), pa.array(entities, pa.list_(pa.int64())), lists,
                 pa.array(np.array(content, "uint64").view("int64"))], ["row", "spans", "entities", "terms", "content"])

    rows = docs.select(F.struct(*(docs[c] for c in keep)).alias("row"), docs[text_column].alias("text"))
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(
        "spans array<struct<kind:string,start:bigint,end:bigint>>, entities array<bigint>, "
        "terms array<struct<term:bigint,start:bigint,end:bigint>>, content bigint")])
    return rows.mapInArrow(run, schema)


def document_counts(docs: DataFrame, text_column: str) -> DataFrame:
    """In how many documents each ``term`` stands, by its hash; tasks add up what they have read first."""
    def count(parts: list[np.ndarray]) -> pa.RecordBatch:
        terms, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms.view("int64")), pa.array(counts)], ["term", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, parts = shingles.Words(shingles.PUNCTUATION), []
        for batch in batches:
            parts += [hashes for _, hashes, _ in shingles.sets(words, batch["text"], 1)]
            if sum(map(len, parts)) > COUNTED:
                yield count(parts)
                parts = []
        if parts:
            yield count(parts)

    rows = docs.select(docs[text_column].alias("text"))
    return rows.mapInArrow(run, "term long, count long").groupBy("term").agg(F.sum("count").alias("count"))


def telling_terms(found: DataFrame, counts: DataFrame, documents: int) -> DataFrame:
    """``number`` (of a document) and ``term`` of every term that reveals enough of an entity in the document."""
    entities = found.select("number", "content", F.explode("entities").alias("entity"))
    held = entities.select("entity", "content").distinct().groupBy("entity").agg(F.count("*").alias("texts"))
    entities = entities.join(stored(held.where(F.col("texts") >= LEAST_TEXTS), "entities"), "entity")

    def tells(together):
        chance = F.least(F.col("texts") / F.lit(documents + 1.0), F.lit(1.0))
        given_term = F.least((together + PRIOR * chance) / (F.col("count") + PRIOR), F.lit(1.0))
        return F.log(given_term) >= (1 - DISCLOSURE) * F.log(chance)

    terms = found.select("number", F.explode(F.array_distinct("terms.term")).alias("term")).join(
        stored(counts, "term_counts"), "term")
    # A term stands together with an entity in no more texts than hold the entity.
    pairs = stored(terms.join(entities, "number").where(tells(F.col("texts"))), "entity_terms")
    telling = (pairs.select("entity", "term", "texts", "count", "content").distinct()
               .groupBy("entity", "term", "texts", "count").agg(F.count("*").alias("together"))
               .where(tells(F.col("together")) & (F.col("together") >= LEAST_TEXTS)).select("entity", "term"))
    return pairs.join(telling, ["entity", "term"]).select("number", "term").distinct()


def private_spans(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row for each row of ``docs``: ``row`` with the columns to keep (all, if none are named)
    and ``spans`` with ``kind``, ``start`` and ``end`` in code points, telling terms last."""
    batch_texts(docs.sparkSession)
    found = by_form(docs, text_column, docs.columns if keep is None else keep)
    found = stored(found.withColumn("number", F.monotonically_increasing_id()), "private_spans")
    telling = telling_terms(found, document_counts(docs, text_column), found.count())
    places = found.select("number", F.inline("terms")).join(telling, ["number", "term"])
    marked = places.groupBy("number").agg(F.sort_array(F.collect_list(F.struct(
        F.lit("term").alias("kind"), "start", "end"))).alias("marked"))
    return found.join(marked, "number", "left").select("row", F.concat(
        "spans", F.coalesce("marked", F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint>>)")))
        .alias("spans"))


def in_order(spans) -> F.Column:
    """``kind:start:end`` of all ``spans`` by start and then by kind, joined by commas."""
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
    keyed = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]], s["kind"], s["end"])))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitise(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the kind in angle brackets in place of each span; overlapping spans share the first's."""
    found = private_spans(docs, text_column)
    text = F.col("row")[text_column]
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("end"))

    def cut(done, span):
        fresh = span["start"] >= done["end"]
        gap = F.substring(text, (done["end"] + 1).cast("int"), (span["start"] - done["end"]).cast("int"))
        return F.struct(F.when(fresh, F.concat(done["text"], gap, F.lit("<"), span["kind"], F.lit(">")))
                        .otherwise(done["text"]).alias("text"), F.greatest(done["end"], span["end"]).alias("end"))

    ordered = F.array_sort("spans", lambda a, b: (a["start"] - b["start"]).cast("int"))
    masked = F.aggregate(ordered, start, cut, lambda done: F.concat(
        done["text"], F.substring(text, (done["end"] + 1).cast("int"), F.length(text))))
    return found.select(F.col("row").withField(text_column, masked).alias("row")).select("row.*")


def document_privacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data of every document."""
    found = private_spans(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in KINDS[:4]]
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("row.doc_id", *counts, F.sha2(in_order(base), 256).alias("base_sha256"),
                        in_order(F.col("spans")).alias("spans"))
