"""The corpus pipeline: documents from raw to tokens in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  A stage's
result is written as Parquet and read again as the next one's ``docs``, so a lost
executor never costs more than the stage that runs.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import bpe, decontamination, line_chunks, near_duplicates, quality_rules
from shoplake.llm.stored import stored
from shoplake.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without chunks of lines that stand earlier in the corpus.

    A document of which nothing is left goes; ``n_chars`` follows the text.
    """
    edited = line_chunks.remove_repeated(docs)
    text = F.col("row.text")
    return edited.where((F.col("removed") == 0) | (F.btrim(text, F.lit(quality_rules.SPACE)) != "")).select(
        F.col("row").withField("n_chars", F.length(text).cast("bigint")).alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    coded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("row.doc_id", "row.lang", "row.source", "ids", "decoded")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_test_items),
    ("BPE encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
