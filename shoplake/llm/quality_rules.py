"""Quality rules: a threshold table compiled into one projection.

Every measure is a column expression over whole texts, and every rule is a row
of ``RULES``: a measure or ratio of two measures with the least and the most it
may be.  ``judge`` compiles the table into one projection; no user function
runs.

Edge cases: texts are judged whole, however long; a null text counts as an empty
one and fails the length rule; a text with no word has all measures 0; stop words are
those of the text's language, of all languages where it is null or ``docs`` has no such
column, and the rule is skipped for a language without a list; repeated rows
are judged alike; an empty table gives an empty result; other
columns of the input are ignored by ``judge`` and returned as they were by
``keep_good``.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import read_table

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"

# The most frequent function words, by language.
STOP_WORDS = {
    "en": "the of and to in is it that for was with as on be at by this are from or an",
    "de": "der die das und ist in zu den mit von für auf nicht ein eine im sich des dem",
    "fr": "le la les de des et un une du en est que qui dans pour par sur au",
    "es": "el la los las de y en un que del se con una por su al lo como más para",
}


class Rule(NamedTuple):
    """``measure`` (divided by ``per``, if given) must lie in [least, most]."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


#: Rules that always hold for a text worth keeping.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeats_itself", "n_repeat_words", per="n_words", most=0.5),
)
#: Thresholds on words, symbols, stop words and lines.
RULES = BASE_RULES + (
    Rule("word_length", "word_chars", per="n_words", least=2, most=14),
    Rule("symbols", "n_symbols", per="n_words", most=0.2),
    Rule("stop_words", "n_stop_words", least=2),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
)


def repeated_window_words(rows: DataFrame, size: int = 3) -> DataFrame:
    """Replace ``hashes`` (one per word) by ``n_repeat_words``: the words that lie
    in a ``size``-word window found at least twice in their text.

    Windows are compared by a 64-bit hash, whatever the text's length.  Where one
    repeats, a sort of the hashes with their positions brings equal windows together.
    """
    others = [c for c in rows.columns if c != "hashes"]
    for _ in range(size - 1):  # a window is a shorter one and its right neighbour
        rest = F.greatest(F.size("hashes") - 1, F.lit(0))
        rows = rows.select(*others, F.zip_with(F.slice("hashes", 1, rest), F.slice("hashes", 2, rest),
                                               lambda a, b: F.xxhash64(a, b)).alias("hashes"))
    placed = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(F.transform(
        "hashes", lambda h, i: F.struct(h.alias("hash"), i.cast("bigint").alias("at")))))
    rows = rows.select(*others, placed.alias("placed"))
    first = F.filter(  # indexes of windows whose right neighbour is equal
        F.sequence(F.lit(0), F.size("placed") - 2),
        lambda i: F.get("placed", i)["hash"] == F.get("placed", i + 1)["hash"])
    starts = F.sort_array(F.flatten(F.transform(
        first, lambda i: F.array(F.get("placed", i)["at"], F.get("placed", i + 1)["at"]))))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("end")),
        lambda a, p: F.struct((a["words"] + p + size - F.greatest(p, a["end"])).alias("words"),
                              (p + size).alias("end")))
    return rows.select(*others, F.when(F.col("placed").isNull(), F.lit(0).cast("bigint"))
                       .otherwise(covered["words"]).alias("n_repeat_words"))


def stop_words_of(lang: Column) -> Column:
    """The stop words of a language code; those of all languages if it is null, and null if there is no list for it."""
    every = F.array(*map(F.lit, dict.fromkeys(" ".join(STOP_WORDS.values()).split())))
    found = F.when(lang.isNull(), every)
    for code, words in STOP_WORDS.items():
        found = found.when(F.lower(F.substring_index(lang, "-", 1)) == code, F.array(*map(F.lit, words.split())))
    return found


def measures(texts: DataFrame) -> DataFrame:
    """``id``, ``text`` (whole, null for none) and ``lang`` to ``id`` and every measure."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    split = texts.select(
        "id", text.alias("text"), stop_words_of(F.col("lang")).alias("stop_words"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("lines"))
    return repeated_window_words(split.select(
        "id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("stop_words").isNotNull(), F.size(F.array_intersect("words", "stop_words"))).cast("bigint").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")))


def broken(rule: Rule) -> Column:
    """True where ``rule`` is broken; a ratio over 0 and a null measure break nothing."""
    value = F.col(rule.measure)
    bound = F.col(rule.per) if rule.per else F.lit(1)
    sides = []
    if rule.least is not None:
        sides.append(value < bound * rule.least)
    if rule.most is not None:
        sides.append(value > bound * rule.most)
    return reduce(lambda a, b: a | b, sides)


def language(docs: DataFrame, lang_column: str) -> Column:
    """The language column as text; null if ``docs`` has none."""
    return (docs[lang_column] if lang_column in docs.columns else F.lit(None)).cast("string").alias("lang")


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          rules: tuple[Rule, ...] = RULES, lang_column: str = "lang") -> DataFrame:
    """Measures, names of the broken rules and ``kept`` for every row of ``docs``."""
    found = measures(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), language(docs, lang_column)))
    names = F.filter(F.array(*(F.when(broken(r), F.lit(r.name)) for r in rules)), lambda x: x.isNotNull())
    return (found.withColumn("broken_rules", names)
            .withColumn("kept", F.size("broken_rules") == 0)
            .withColumnRenamed("id", id_column))


def keep_good(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES,
              lang_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` that break no rule, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), docs[text_column].alias("text"), language(docs, lang_column))
    # The optimizer would copy all measures into a filter below them; a numbered row holds the filter above.
    judged = judge(rows, "row", "text", rules).select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return judged.where("kept and number >= 0").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    judged = judge(read_table(spark, tables_dir, "documents"))
    base = F.exists("broken_rules", lambda r: r.isin([r.name for r in BASE_RULES]))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), "kept", "broken_rules")
