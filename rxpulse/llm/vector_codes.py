"""Short codes for embedding vectors by product quantisation in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the index of the
nearest entry of that position's codebook. Distances are compared after a
Walsh-Hadamard transform of parts and entries, padded with zeros to a power of
two: it multiplies every squared distance by the padded width and gathers most
of it in the slowly changing coefficients. Squared differences are added up in
that order, and entries already farther away than one complete distance are
dropped. All sums are integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.text import written
from rxpulse.sources.tables import open_tables

SCALE = 256
#: Scaled components beyond this (16,384 before scaling) count as this, so that sums of squares fit 64 bits.
LARGEST = 1 << 22
BLOCK = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros to a power of two, in sequency order."""
    width = 1 << (rows.shape[1] - 1).bit_length()
    out = np.zeros((len(rows), width), np.int64)
    out[:, : rows.shape[1]] = rows
    half = 1
    while half < width:
        pairs = out.reshape(len(rows), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
        half *= 2
    at = np.arange(width)
    odd = np.bitwise_count(at[:, None] & at) % 2
    return out[:, np.argsort(np.abs(np.diff(odd.astype(int), axis=1)).sum(axis=1), kind="stable")]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower of equals, and the squared distance."""
    x, e = hadamard(parts), hadamard(entries)
    first = (x[:, :1] - e[:, 0]) ** 2
    limit = ((x - e[first.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= limit[:, None])
    sums = first[row, entry]
    for k in range(1, x.shape[1]):
        sums = sums + (x[row, k] - e[entry, k]) ** 2
        near = sums <= limit[row]
        row, entry, sums = row[near], entry[near], sums[near]
    order = np.lexsort((entry, sums, row))
    best = order[np.searchsorted(row, np.arange(len(parts)))]
    return entry[best], sums[best] // x.shape[1]


def whole_vectors(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id``, ``label`` and ``whole``, the scaled components as integers, of the usable vectors."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", bad))
    scaled = lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(x.cast("double") * SCALE, F.lit(LARGEST)))).cast("int")
    kept = written(usable.select("vec_id", "label", F.transform("embedding", scaled).alias("whole")), "whole-vectors")
    width = -(-(kept.agg(F.max(F.size("whole"))).first()[0] or 1) // parts) * parts
    filled = F.concat("whole", F.array_repeat(F.lit(0), F.lit(width) - F.size("whole")))
    return kept.withColumn("whole", F.when(F.size("whole") == width, F.col("whole")).otherwise(filled))


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            piece = batch.slice(at, BLOCK)
            yield piece, piece.column("whole").flatten().to_numpy().astype(np.int64).reshape(piece.num_rows, parts, -1)


def improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry moved to the floored mean of its parts."""
    parts, size, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, size), np.int64)
        for _, block in _blocks(batches, parts):
            for p in range(parts):
                code, _ = nearest(block[:, p], books[p])
                np.add.at(sums[p], code, block[:, p])
                counts[p] += np.bincount(code, minlength=size)
        used = np.flatnonzero(counts)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(sums.reshape(-1, width)[used].ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]), lists], ["entry", "n", "sums"])

    found = vectors.select("whole").mapInArrow(add_up, "entry long, n long, sums array<long>")
    totals = found.groupBy("entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(width)])
    books = books.reshape(-1, width).copy()
    for entry, n, *sums in totals.collect():  # one row for each codebook entry
        books[entry] = [s // n for s in sums]
    return books.reshape(parts, size, width)


def encode(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of all usable vectors.

    Vectors that are null or hold null or non-finite components are dropped.
    Codebooks start as the parts of the ``entries`` (256 at most) smallest
    vec_ids, nulls last, and are improved ``rounds`` times; entries without
    parts stay. With fewer vectors there are fewer entries. Vectors shorter
    than the longest, and lengths that ``parts`` doesn't divide, are filled up
    with zeros. Repeated rows stay, other columns are dropped, and an empty
    table gives an empty result.
    """
    vectors = whole_vectors(vectors, parts)
    start = vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()  # as many rows as entries
    if not start:
        columns = "code string, error long, label_error long, codebooks_sha256 string"
        return vectors.sparkSession.createDataFrame([], f"vec_id {dict(vectors.dtypes)['vec_id']}, label {dict(vectors.dtypes)['label']}, {columns}")
    books = np.array([r.whole for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = improved(vectors, books)

    def write_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, block in _blocks(batches, parts):
            found = [nearest(block[:, p], books[p]) for p in range(parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            arrays = [piece.column("vec_id"), piece.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    coded = written(vectors.mapInArrow(write_codes, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (
        coded.join(labels, coded["label"].eqNullSafe(labels["_label"]))
        .drop("_label")
        .withColumn("codebooks_sha256", F.lit(digest))
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, with the squared error of each vector and of its label."""
    coded = encode(open_tables(spark, folder).read("embeddings").select("vec_id", "label", "embedding"))
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
