"""License scan: an exact set-similarity join of text blocks with license templates.

A block is a line of a text, or as many neighbouring words as the longest template has,
so a notice is also found where it is wrapped over several lines.  The templates are a short list, so the join runs
inside each row, against an index that is part of the plan: nothing is shuffled.
Tokens are ordered by how many documents of the corpus hold them, rarest first.  A block that holds the share ``threshold`` of a
template's tokens must hold one of the template's first
``size - ceil(threshold * size) + 1`` tokens, so only blocks with such a token
become candidates.  The length filter drops blocks with too few tokens; the
positional filter drops those whose first shared token stands so late in the
template's order that too few tokens can follow.  What is left is verified on
whole token sets.

Edge cases: a null text counts as an empty one without labels; repeated rows are
scanned alike; a block that fits several templates gets all their labels; an
empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import read_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: High enough that short notices which differ in the license's name stay apart.
THRESHOLD = 0.9


class Phrase(NamedTuple):
    """``words`` standing one after the other mean ``label``."""

    words: str
    label: str


class Template(NamedTuple):
    """A license notice; a block that holds most of its words gets ``label``."""

    text: str
    label: str


PHRASES = (
    Phrase("cc by", "cc-by"),
    Phrase("general public license", "gpl"),
    Phrase("all rights reserved", "reserved"),
)

# Customary one-line notices of public licenses, without version numbers.
TEMPLATES = (
    Template("Licensed under the Apache License, Version", "apache"),
    Template("Released under the MIT License", "mit"),
    Template("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    Template("This work is licensed under the GNU General Public License", "gpl"),
    Template("This program is free software: you can redistribute it and/or modify it", "gpl"),
    Template("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    Template("Licensed under CC BY", "cc-by"),
    Template("This work is licensed under a Creative Commons Attribution License", "cc-by"),
    Template("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
)


class Ordered(NamedTuple):
    """A template's tokens, rarest in the corpus first, and how many a block must hold."""

    label: str
    tokens: list[str]
    need: int

    @property
    def prefix(self) -> list[str]:
        return self.tokens[:len(self.tokens) - self.need + 1]


def literals(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def order_templates(docs: DataFrame, text_column: str = "text", templates: tuple[Template, ...] = TEMPLATES,
                    threshold: float = THRESHOLD) -> list[Ordered]:
    """Order every template's tokens by the documents of all ``docs`` that hold them.

    The result is as small as the list of templates, so it may come to the driver.
    """
    token_sets = [sorted({w for w in re.split(NOT_WORD, t.text.lower()) if w}) for t in templates]
    vocabulary = set().union(*token_sets)
    held = F.array_intersect(F.split(F.lower(docs[text_column]), NOT_WORD), literals(sorted(vocabulary)))
    counts = dict(docs.select(F.explode(held).alias("token")).groupBy("token").count().collect())
    return [Ordered(t.label, sorted(tokens, key=lambda w: (counts.get(w, 0), w)), math.ceil(threshold * len(tokens)))
            for t, tokens in zip(templates, token_sets)]


def scan(docs: DataFrame, text_column: str = "text", phrases: tuple[Phrase, ...] = PHRASES,
         templates: tuple[Template, ...] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each row of ``docs``, which it keeps whole in the struct ``row``.

    Adds ``n_words``; ``places``, with ``at`` (the first word's number from 0) and
    ``label`` of every phrase found; and ``notices``, with ``block`` (the number from 0
    of a line with a rare word of the notice), ``label`` and ``share`` of every template
    that the line holds, alone or with the words around it.
    """
    ordered = order_templates(docs, text_column, templates, threshold)
    longest = max(len([w for w in re.split(NOT_WORD, t.text) if w]) for t in templates)
    prefixes = literals(sorted({w for t in ordered for w in t.prefix}))
    split = docs.select(F.struct("*").alias("row"), F.lower(F.coalesce(text_column, F.lit(""))).alias("text")).select(
        "row", "text", F.split("text", NOT_WORD).alias("tokens"))
    lines = F.transform(F.split("text", "\n"), lambda line: F.split(line, NOT_WORD))
    rows = split.select(
        "row", count_words(F.col("tokens")).alias("n_words"), phrase_words(F.col("tokens"), phrases).alias("words"),
        F.when(F.arrays_overlap("tokens", prefixes), lines).otherwise(F.array()).alias("lines"))
    numbered = F.transform("lines", lambda tokens, i: F.struct(i.alias("block"), tokens.alias("tokens")))
    candidates = F.filter(numbered, lambda x: F.arrays_overlap(x["tokens"], prefixes))
    rows = rows.select("row", "n_words", "words", F.transform(candidates, lambda x: x.withField(
        "around", words_around(F.col("lines"), x["block"], longest))).alias("blocks"))
    index = F.array(*(F.struct(
        F.lit(t.label).alias("label"), literals(t.tokens).alias("tokens"), literals(t.prefix).alias("prefix"),
        F.lit(t.need).alias("need")) for t in ordered))

    def best_share(x: Column, t: Column) -> Column:
        """The largest share of a template in the line or in neighbouring words; null if none holds enough."""
        starts = F.sequence(F.lit(1), F.greatest(F.size(x["around"]) - longest + 1, F.lit(1)))
        pieces = F.concat(F.array(x["tokens"]), F.transform(starts, lambda i: F.slice(x["around"], i, longest)))
        return F.array_max(F.transform(F.filter(pieces, lambda p: holds(p, t)), lambda p: (
            F.size(F.array_intersect(t["tokens"], p)) / F.size(t["tokens"]))))

    notices = F.flatten(F.transform("blocks", lambda x: F.transform(
        F.filter(index, lambda t: holds(x["tokens"], t) | holds(x["around"], t)),
        lambda t: F.struct(x["block"].alias("block"), t["label"].alias("label"), best_share(x, t).alias("share")))))
    return rows.select("row", "n_words", phrase_places(F.col("words"), phrases).alias("places"),
                       F.filter(notices, lambda n: n["share"].isNotNull()).alias("notices"))


def words_around(lines: Column, at: Column, longest: int) -> Column:
    """The words of line ``at`` with those before and after it that a notice of ``longest`` words can reach."""
    near = longest - 1
    words = lambda start, size: F.filter(F.flatten(F.slice(lines, start, size)), lambda w: w != "")
    before = words(F.greatest(at - near, F.lit(0)) + 1, F.least(at, F.lit(near)))
    return F.concat(F.reverse(F.slice(F.reverse(before), 1, near)), words(at + 1, F.lit(1)),
                    F.slice(words(at + 2, F.lit(near)), 1, near))


def holds(tokens: Column, template: Column) -> Column:
    """Whether a block's ``tokens`` hold enough of ``template``: the filters first, then the whole sets."""
    first = F.get(F.array_intersect(template["prefix"], tokens), F.lit(0))
    from_first_on = F.size(template["tokens"]) - F.array_position(template["tokens"], first) + 1
    return ((F.size(tokens) >= template["need"])
            & F.arrays_overlap(tokens, template["prefix"])
            & (from_first_on >= template["need"])
            & (F.size(F.array_intersect(template["tokens"], tokens)) >= template["need"]))


def count_words(tokens: Column) -> Column:
    """The words of a split text; only its first and last part can be empty."""
    empty = (F.get(tokens, F.lit(0)) == "").cast("int") + (F.get(tokens, F.size(tokens) - 1) == "").cast("int")
    return F.greatest(F.size(tokens) - empty, F.lit(0)).cast("bigint")


def phrase_words(tokens: Column, phrases: tuple[Phrase, ...]) -> Column:
    """The words of a text that holds all words of a phrase; else null."""
    some = reduce(lambda a, b: a | b, (
        reduce(lambda a, b: a & b, (F.array_contains(tokens, w) for w in p.words.split())) for p in phrases))
    return F.when(some, F.filter(tokens, lambda w: w != ""))


def phrase_places(words: Column, phrases: tuple[Phrase, ...]) -> Column:
    def places(phrase: Phrase) -> Column:
        here = lambda i: reduce(lambda a, b: a & b,
                                (F.get(words, i + k) == w for k, w in enumerate(phrase.words.split())))
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
        return F.transform(starts, lambda i: F.struct(i.cast("bigint").alias("at"), F.lit(phrase.label).alias("label")))

    none = F.array().cast("array<struct<at:bigint,label:string>>")
    return F.when(words.isNotNull(), F.concat(*map(places, phrases))).otherwise(none)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document, with a score of 1 for a phrase
    and else the largest share of a notice that a block holds."""
    found = scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    labels = F.array_distinct("places.label")
    return found.select(
        "row.doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.at").alias("first_word"), F.array_max("places.at").alias("last_word"),
        F.array_join(F.sort_array(labels), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(labels, "notices.label")), ",").alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(
            F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
