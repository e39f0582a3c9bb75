"""Removing runs of lines that repeat earlier text.

A run is a sequence of whole lines with at least ``min_words`` words. Every
line gets an ID by its text, and every suffix of a document's line sequence
gets names for its first 1, 2, 4, 8... lines, each made of two names of half
the length (prefix doubling). Two names also identify a prefix of any length
in between, so suffixes that share their first ``min_words`` words have equal
names: such a set is an interval of the suffix array whose longest common
prefix reaches the limit. The earliest member of an interval is kept and the
lines that the later ones share with it are deleted. Taking the shortest long
enough runs that start at each line, and those that end at each line, covers
every maximal repeated run from its first to its last line.

Names are hashes, so documents are named independently and only names are
shuffled; no suffix order between different runs is ever needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.text import bind, read_documents, written

RUN_COLUMNS = ["doc_id", "body", "first", "lines", "name", "again"]
MIX = np.uint64(0x9E3779B97F4A7C15)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A name for each pair of names, depending on their order."""
    x = (a ^ (a >> np.uint64(31))) * MIX + b
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def named_runs(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, number of lines and name of the shortest runs of ``min_words`` words from and up to each line."""
    parts = text.encode("utf-8", "surrogatepass").split(b"\n")
    total = np.cumsum([0, *(len(p.split()) for p in parts)])
    n = len(parts)
    if total[-1] < min_words:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    at = np.arange(n)
    stop = np.searchsorted(total, total[:-1] + min_words)  # first end of a long enough run from each line
    start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    whole = stop <= n
    ends = total[1:] >= min_words
    runs = np.unique(np.r_[at[whole] * (n + 1) + stop[whole], start[ends] * (n + 1) + at[ends] + 1])
    first, length = runs // (n + 1), runs % (n + 1) - runs // (n + 1)
    names = np.fromiter((xxhash.xxh64_intdigest(p.strip()) for p in parts), np.uint64, n)
    out, size = np.zeros(len(runs), np.uint64), 1
    while True:
        here = (length >= size) & (length < 2 * size)
        out[here] = _pair(_pair(names[first[here]], names[first[here] + length[here] - size]), length[here].astype(np.uint64))
        if 2 * size > length.max():
            return first, length, out
        names = _pair(names[:-size], names[size:])
        size *= 2


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id``, ``body`` (hash of the text) and the ``runs`` (first line, lines) that repeat earlier text.

    Documents are ordered by ``doc_id``; a run counts as repeated if a document
    with a smaller id holds it, or the same text at an earlier line. Different
    texts under one ``doc_id`` don't repeat each other. Null ids, null texts
    and short texts have no runs, and texts without repeats have no row.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, bodies = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            rows = []
            for doc, text, body in zip(docs, batch.column(1), bodies, strict=True):
                first, length, names = named_runs(text.as_py(), min_words)
                again = np.ones(len(first), np.int64)
                again[np.unique(names, return_index=True)[1]] = 0
                rows.append(np.stack([np.full(len(first), doc), np.full(len(first), body), first, length, names.view(np.int64), again]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(rows, axis=1)], RUN_COLUMNS)

    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text")).where("doc_id is not null and text is not null")
    runs = written(texts.mapInArrow(name, ", ".join(f"{c} long" for c in RUN_COLUMNS)), "line-runs")
    originals = runs.groupBy("name", "lines").agg(F.min("doc_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        runs.join(originals, ["name", "lines"])
        .where("again = 1 or doc_id > original")
        .groupBy("doc_id", "body")
        .agg(F.sort_array(F.collect_set(F.struct("first", "lines"))).alias("runs"))
    )


def covered_lines(runs: Column) -> Column:
    """Numbers of the lines in any of the ``runs`` (first line, lines; in order). Overlapping runs are merged first."""
    stretch = lambda first, end: F.struct(first.alias("first"), end.alias("end"))
    none = F.array().cast("array<struct<first: bigint, end: bigint>>")
    nowhere = F.lit(-1).cast("long")
    state = lambda done, first, end: F.struct(done.alias("done"), first.alias("first"), end.alias("end"))
    finished = lambda s: F.when(s["end"] < 0, s["done"]).otherwise(F.concat(s["done"], F.array(stretch(s["first"], s["end"]))))

    def extend(s: Column, run: Column) -> Column:
        end = run["first"] + run["lines"]
        longer = state(s["done"], s["first"], F.greatest(s["end"], end))
        return F.when(run["first"] <= s["end"], longer).otherwise(state(finished(s), run["first"], end))

    merged = F.reduce(runs, state(none, nowhere, nowhere), extend, finished)
    return F.flatten(F.transform(merged, lambda r: F.sequence(r["first"], r["end"] - 1)))


def drop_repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents with repeated runs deleted from ``text`` and their line numbers in ``removed_lines``.

    All rows and columns stay; a text that only repeats earlier ones becomes empty.
    """
    columns = [F.col(f"`{c}`") for c in documents.columns if c.lower() != "removed_lines"]
    runs = repeated_runs(documents, min_words).select(
        F.col("doc_id").alias("_run_doc"),
        F.col("body").alias("_run_body"),
        covered_lines(F.col("runs")).alias("removed_lines"),
    )
    same_text = (F.col("doc_id") == F.col("_run_doc")) & (F.xxhash64("text") == F.col("_run_body"))
    joined = documents.select(*columns).join(runs, same_text, "left").drop("_run_doc", "_run_body")

    def without_removed(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1)
        return F.array_join(F.transform(F.array_except(numbers, F.col("removed_lines")), lambda i: F.get(lines, i.cast("int"))), "\n")

    return joined.withColumn(
        "text", F.when(F.size("removed_lines") > 0, bind(F.split("text", "\n"), without_removed)).otherwise(F.col("text"))
    ).withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<bigint>")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds in the same lines."""
    return drop_repeated_runs(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "removed_lines", "text")
