"""Line deduplication: removal of every passage of lines that stands earlier in the corpus.

A line goes when a run of two or more lines that covers it also starts earlier: in
a document with a smaller id, or before it in its own text.  Texts are cut into chunks
of lines where a hash of two neighbouring lines says so, and repeated chunks are found
by their hash.  Outside of these, every two neighbouring lines are looked up, and
matches that follow each other in both texts are joined to the longest equal run.  A
chunk or run goes once its bytes have been compared with the earlier ones.  The first
occurrence of every line stays, and so does a line that repeats alone.

Edge cases: texts are read whole, however long; a null text stays null and an empty one stays empty; a text that repeats
earlier ones from end to end becomes empty; blank lines count as lines; rows that
share an id and a text are one document, so repeated rows are edited alike; a null id
comes after all others; an empty table gives an empty result; all columns are
returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.stored import stored
from shoplake.session import read_table

CHUNK_LINES = 8  # lines of a chunk, on average


def chunks(texts: DataFrame) -> DataFrame:
    """``key`` and ``text`` to each chunk's first line ``start`` (from 0), the hashes of its ``inner`` pairs of
    neighbouring lines, and that of the pair which ``leaves`` it for the next chunk (null at the end).

    A chunk ends between two lines whose common hash is divisible by ``CHUNK_LINES``, so equal passages are cut alike,
    wherever they stand.
    """
    lines = texts.where(F.col("text").contains("\n")).select("key", F.transform(
        F.split("text", "\n"), lambda line: F.xxhash64(line)).alias("lines"))
    pairs = lines.select("key", F.transform(F.slice("lines", 2, F.size("lines")), lambda line, i: F.xxhash64(
        F.get("lines", i), line)).alias("pairs"))
    ends = F.filter(F.sequence(F.lit(0), F.size("pairs")), lambda i: (i == F.size("pairs")) | (
        F.get("pairs", i) % CHUNK_LINES == 0))

    def chunk(end, i):
        start = F.when(i == 0, 0).otherwise(F.get("ends", i - 1) + 1)
        return F.struct(start.alias("start"), F.slice("pairs", start + 1, end - start).alias("inner"),
                        F.get("pairs", end).alias("leaves"))

    return pairs.select("key", "pairs", ends.alias("ends")).select("key", F.inline(F.transform("ends", chunk)))


def first_places(places: DataFrame) -> DataFrame:
    """``hash``, ``key`` and ``start`` to the ``first`` place of every hash that has several."""
    return (places.groupBy("hash").agg(F.min(F.struct("key", "start")).alias("first"), F.count("*").alias("n"))
            .where("n > 1").select("hash", "first"))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``size`` of the runs of lines whose hashes also occur earlier, with the
    ``source`` (a key) and the line ``at`` which they start there.

    Chunks that repeat an earlier one are runs.  Pairs of lines are looked up outside of them only: what a repeated
    chunk holds also stands in the chunk it repeats.
    """
    cut = chunks(texts).withColumn("hash", F.when(F.size("inner") > 0, F.xxhash64("inner")))
    known = stored(first_places(cut.where("hash is not null")), "first_chunks")
    cut = stored(cut.join(known, "hash", "left").withColumn("repeats", F.coalesce(
        F.struct("key", "start") != F.col("first"), F.lit(False))).drop("hash"), "chunks")
    whole = cut.where("repeats").select("key", "start", F.col("first.key").alias("source"), F.col("first.start").alias("at"),
                                        (F.size("inner") + 1).alias("size")).distinct()
    last = F.struct((F.col("start") + F.size("inner")).alias("start"), F.col("leaves").alias("hash"))
    inner = F.transform("inner", lambda h, i: F.struct((F.col("start") + i).alias("start"), h.alias("hash")))
    pairs = cut.select("key", F.inline(F.when(F.col("repeats"), F.array(last)).otherwise(
        F.array_append(inner, last)))).where("hash is not null")
    return whole.unionByName(joined_pairs(pairs))


def joined_pairs(pairs: DataFrame) -> DataFrame:
    """Repeated pairs of lines as the longest runs that follow each other in both texts."""
    firsts = stored(first_places(pairs), "line_pairs")
    repeats = pairs.join(firsts, "hash").where(F.struct("key", "start") != F.col("first")).groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", F.col("first.key").alias("source"),
                                            F.col("first.start").alias("at")))).alias("pairs"))

    def begins(i):
        pair, last = F.get("pairs", i), F.get("pairs", i - 1)
        return (i == 0) | (pair["start"] != last["start"] + 1) | (pair["at"] != last["at"] + 1) | (
            pair["source"] != last["source"])

    runs = F.transform("begins", lambda begin, i: F.struct(
        F.get("pairs", begin).alias("pair"),
        (F.coalesce(F.get("begins", i + 1), F.size("pairs")) - begin + 1).alias("size")))
    return (repeats.select("key", "pairs", F.filter(F.sequence(F.lit(0), F.size("pairs") - 1), begins).alias("begins"))
            .select("key", F.inline(runs)).select("key", "pair.*", "size"))


def earlier_lines(rows: DataFrame, runs: DataFrame, text_column: str) -> DataFrame:
    """The lines ``earlier`` that each run repeats, by ``source``, ``at`` and ``size``."""
    wanted = runs.groupBy(F.col("source").alias("key")).agg(F.collect_set(F.struct("at", "size")).alias("wanted"))
    # The lambda takes the whole row, so texts dealt by key for it are dealt for later joins by key, too.
    lines = F.transform(F.array("row"), lambda row: F.split(row[text_column], "\n"))
    cut = rows.join(wanted, "key").select("key", "wanted", F.explode(lines).alias("lines")).select(
        "key", "lines", F.explode("wanted").alias("run"))
    return cut.select(F.col("key").alias("source"), "run.at", "run.size", F.array_join(
        F.slice("lines", F.col("run.at") + 1, F.col("run.size")), "\n").alias("earlier")).dropDuplicates(["source", "at", "size"])


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` in the struct ``row`` without repeated runs of lines, and ``removed``, their number of lines."""
    key = F.struct(docs[id_column].isNull().alias("no_id"), docs[id_column].alias("id"),
                   F.xxhash64(docs[text_column]).alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    texts = docs.select(key.alias("key"), docs[text_column].alias("text"))
    runs = stored(repeated_runs(texts), "line_runs")
    found = runs.join(earlier_lines(rows, runs, text_column), ["source", "at", "size"]).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "size", "earlier"))).alias("found"))
    text = F.col("row")[text_column]
    split = rows.join(found, "key", "left").select(
        "row", "found", F.when(F.col("found").isNotNull(), F.split(text, "\n")).alias("lines"))
    equal = F.filter("found", lambda run: F.array_join(
        F.slice("lines", run["start"] + 1, run["size"]), "\n") == run["earlier"])
    gone = F.transform(equal, lambda run: F.struct(run["start"].alias("start"), (run["start"] + run["size"]).alias("end")))
    marked = split.select("row", "lines", F.array_append(
        gone, F.struct(F.size("lines").alias("start"), F.size("lines").alias("end"))).alias("gone"))

    def before(run, i):
        """The lines between the run and the one before it, which may share a line."""
        last = F.coalesce(F.get("gone", i - 1)["end"], F.lit(0))
        return F.slice("lines", last + 1, F.greatest(run["start"] - last, F.lit(0)))

    kept = marked.select("row", "lines", F.flatten(F.transform("gone", before)).alias("kept"))
    return kept.select(
        F.col("row").withField(text_column, F.when(F.col("lines").isNull(), text).otherwise(
            F.array_join("kept", "\n"))).alias("row"),
        F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("bigint").alias("removed"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated runs of lines, and how many lines went."""
    edited = remove_repeated(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return edited.select("row.doc_id", F.col("removed").alias("n_removed_lines"), "row.text")
