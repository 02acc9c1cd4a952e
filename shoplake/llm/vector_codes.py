"""Vectors compressed to short codes by exact integer clustering.

Vectors become integers and are cut into equal parts.  Each part has a codebook,
found by rounds of assignment and averaging, and a vector's code names the
nearest entry of each part.  The inner products behind the distances come from
float64 matrix products that are exact: integers are broken into limbs so small
that no sum reaches 2**53, and the limbs' products are put together as 64-bit
integers.  So every machine and every order of rows gives the same codes.

The codebooks are all that passes through the driver: as many integers as
``entries`` vectors have.

Edge cases: rows whose vector is null or holds a null or non-finite component are
left out; shorter vectors, and vectors that don't divide into the parts, end in
zeros; integers beyond 2**27 count as 2**27; a table with fewer rows than entries
has an entry for each row; repeated rows and rows that share an id are all coded;
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.stored import stored
from shoplake.llm.vectors import finite, integers, longest
from shoplake.session import read_table

BOUND = 1 << 27


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as digits of ``bits`` bits, lowest first; the highest digit has the sign."""
    out = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        out.append(values & ((1 << bits) - 1))
        values = values >> bits
    return [*out, values]


def inner_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of the integer rows of ``x`` with those of ``y``."""
    bits = (53 - max(x.shape[1] - 1, 1).bit_length()) // 2
    out = np.zeros((len(x), len(y)), "int64")
    for i, low in enumerate(limbs(x, bits)):
        for j, high in enumerate(limbs(y, bits)):
            product = low.astype("float64") @ high.T.astype("float64")
            out += product.astype("int64") << (bits * (i + j))
    return out


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry (the first of equals) of each part, and the squared distance to it.

    ``vectors`` has the axes row, part and component, ``books`` part, entry and component.
    """
    codes = np.empty(vectors.shape[:2], "int64")
    errors = np.empty(vectors.shape[:2], "int64")
    for part, book in enumerate(books):
        x = np.ascontiguousarray(vectors[:, part])
        apart = (book * book).sum(1) - 2 * inner_products(x, book)
        codes[:, part] = apart.argmin(1)
        errors[:, part] = (x * x).sum(1) + apart.min(1)
    return codes, errors


def refined(rows: DataFrame, books: np.ndarray, read) -> np.ndarray:
    """The codebooks after one round: each entry the floored mean of its parts, unused ones as they were."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), "int64")
        for batch in batches:
            vectors = read(batch["vector"])
            codes, _ = nearest(vectors, books)
            for part in range(len(books)):
                np.add.at(totals[part, :, :-1], codes[:, part], vectors[:, part])
                totals[part, :, -1] += np.bincount(codes[:, part], minlength=books.shape[1])
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals.ravel()[places])], ["place", "total"])

    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), "int64")
    for place, total in rows.select("vector").mapInArrow(run, "place long, total long").groupBy("place").agg(
            F.sum("total")).collect():
        totals.ravel()[place] = total
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def vector_codes(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 4096,
                 parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``row`` (all columns), ``code`` (an entry number for each part) and ``error`` (the squared distance of the
    vector from its entries), and the codebooks."""
    rows = vectors.where(finite(vectors[vector_column])).select(
        F.struct("*").alias("row"), vectors[id_column].alias("id"), vectors[vector_column].alias("vector"))
    width = -(-longest(rows, "vector") // parts)

    def read(column: pa.Array) -> np.ndarray:
        return integers(column, scale, parts * width, BOUND).reshape(len(column), parts, width)

    first = rows.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()
    books = read(first["vector"].combine_chunks()).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        books = refined(rows, books, read)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest(read(batch["vector"]), books)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel().astype("int32")), parts)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], lists.cast(pa.list_(pa.int32())), pa.array(errors.sum(1))], ["row", "code", "error"])

    schema = rows.select("row", F.array(F.lit(0)).alias("code"), F.lit(0).cast("long").alias("error")).schema
    return rows.mapInArrow(run, schema), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code and error, with the summed error of its label and a digest of the codebooks."""
    coded, books = vector_codes(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.concat_ws("", F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))))
    coded = stored(coded.select("row.vec_id", "row.label", code.alias("code"), "error"), "vector_codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
