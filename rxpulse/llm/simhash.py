"""Near duplicates by SimHash, searched with a Gray-order hierarchical index.

A text's 64-bit fingerprint keeps the majority of its shingles' hash bits, so
similar texts differ in few bits. The index finds every pair of fingerprints
within ``max_bits`` differences:

* Two such fingerprints agree on at least two of ``max_bits + 2`` bit segments.
  Each pair of segments masks the fingerprints; those with an equal masked
  pattern form one top node, and nodes are spread over the cluster.
* Within a node, fingerprints are sorted by Gray rank, so neighbours share most
  bits. Runs of neighbours form upper nodes that hold the bits all members
  share. Two nodes are compared by their shared bits first: once these differ
  in more than ``max_bits`` places, no member pair is looked at.

Nodes report links between their connected parts instead of all close pairs,
so a group of copies costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.components import connect, join_labels
from rxpulse.llm.text import read_documents, written

SHINGLE_BLOCK = 100_000
LEAF = 32
FANOUT = 16
PAIR_BLOCK = 1 << 20


def simhash(text: str | None, words: int, seed: int) -> int:
    """Fingerprint of a whole text, as a signed 64-bit number; a text without words has 0."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    words = min(words, len(parts))
    shingles = map(b" ".join, zip(*(parts[k:] for k in range(words)), strict=False))
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    while hashes := [digest(shingle, seed) for shingle in islice(shingles, SHINGLE_BLOCK)]:
        octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = ones * 2 > len(parts) - words + 1
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 4, seed: int = 42) -> Column:
    """SimHash of a text's lower-cased (A-Z) word shingles, repeats included, as a long."""

    @F.pandas_udf("long")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(x, words, seed) for x in texts], dtype="int64")

    return digest(text)


def segment_masks(max_bits: int) -> list[int]:
    """Masks of two segments each; fingerprints within ``max_bits`` agree under at least one."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    segments = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(segments, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Groups:
    """Disjoint groups of 0..n-1, joined in bulk; a group's label is its smallest member."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        label = self.label
        while True:
            x, y = label[a], label[b]
            differ = x != y
            if not differ.any():
                return
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := label[label], label):
                label[:] = up


def link_close(codes: np.ndarray, nodes: np.ndarray, max_bits: int) -> np.ndarray:
    """Group labels of codes that chains of links within their own node connect.

    ``codes`` must be sorted by node and Gray rank within it.
    """
    groups, n = Groups(len(codes)), len(codes)
    first = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
    sizes = np.diff(np.r_[first, n])
    small = np.repeat(sizes <= LEAF, sizes)
    for step in range(1, LEAF):
        at = np.flatnonzero(small[: n - step] & (nodes[: n - step] == nodes[step:]))
        if not len(at):
            break
        close = np.bitwise_count(codes[at] ^ codes[at + step]) <= max_bits
        groups.join(at[close], at[close] + step)
    for begin, size in zip(first[sizes > LEAF], sizes[sizes > LEAF], strict=True):
        _link_tree(codes[begin : begin + size], int(begin), max_bits, groups)
    return groups.label


def _link_tree(codes: np.ndarray, offset: int, max_bits: int, groups: Groups) -> None:
    """Links within one large node, from pairs of upper nodes down to pairs of codes."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        pattern, shared = levels[-1]
        starts = np.arange(0, len(pattern), FANOUT)
        ones, zeros = np.bitwise_and.reduceat(pattern & shared, starts), np.bitwise_and.reduceat(~pattern & shared, starts)
        levels.append((ones, ones | zeros))
    top = len(levels[-1][0])
    work = [(len(levels) - 1, *np.triu_indices(top))]
    while work:
        level, a, b = work.pop()
        pattern, shared = levels[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= max_bits
        a, b = a[near], b[near]
        if level == 0:
            groups.join(a + offset, b + offset)
            continue
        below, step = len(levels[level - 1][0]), PAIR_BLOCK // FANOUT**2
        if level == 1 and len(a):  # skip pairs of leaves whose codes are all connected already
            label = groups.label[offset : offset + len(codes)]
            starts = np.arange(0, len(codes), FANOUT)
            low, high = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
            open_ = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
            a, b = a[open_], b[open_]
        if len(a) > step:
            work += [(level, a[i : i + step], b[i : i + step]) for i in range(0, len(a), step)][::-1]
            continue
        grid = np.arange(FANOUT)
        x = (a[:, None, None] * FANOUT + grid[None, :, None]).repeat(FANOUT, 2).ravel()
        y = (b[:, None, None] * FANOUT + grid[None, None, :]).repeat(FANOUT, 1).ravel()
        keep = (x < below) & (y < below) & ((x <= y) if level > 1 else (x < y))
        work.append((level - 1, x[keep], y[keep]))


def close_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct ``code``; links name codes, and ``b`` is
    the smallest code of the part that a node connects.
    """
    masks = [_signed(m) for m in segment_masks(max_bits)]
    dealt = prints.select(
        "code", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask", "bits")
    ).select("code", F.xxhash64("mask", F.col("code").bitwiseAND(F.col("bits"))).alias("node"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        ids, nodes = (table.column(c).to_numpy() for c in ("code", "node"))
        codes = ids.view(np.uint64)
        order = np.lexsort((gray_rank(codes), nodes))
        ids, codes, nodes = ids[order], codes[order], nodes[order]
        label = link_close(codes, nodes, max_bits)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        b = least[label]
        links = np.unique(np.stack([ids[ids != b], b[ids != b]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    return dealt.repartition("node").mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``prints`` (``doc_id``, ``code``) with ``component_id``, the smallest doc_id that chains of links reach.

    Equal fingerprints are one node of the search, however many documents have
    them. Repeated rows stay; null codes count as zero. Documents with a null id
    are linked like others, and a group of only such has a null ``component_id``.
    ``doc_id`` may have any type that can be ordered.
    """
    prints = prints.withColumn("code", F.coalesce("code", F.lit(0).cast("long")))
    distinct = written(prints.groupBy("code").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("n")), "simhash-codes")
    labelled = join_labels(distinct, connect(close_links(distinct, max_bits)), "code")
    components = labelled.groupBy("label").agg(F.min("id").alias("least_id"), F.sum("n").alias("members")).where("members > 1")
    groups = labelled.join(components, "label").select(F.col("code").alias("group_code"), "least_id")
    return (
        prints.join(groups, prints["code"] == groups["group_code"], "left")
        .withColumn("component_id", F.coalesce("least_id", "doc_id"))
        .drop("group_code", "least_id")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    prints = written(
        read_documents(spark, folder).select("doc_id", fingerprint(F.col("text")).alias("code")), "simhash-prints"
    )
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
