"""Stretches of text that repeat a short pattern many times in a row.

A run is a stretch of words with a smallest period that no neighbouring word
extends. Every run holds a Lyndon word of its period's length that is the
longest Lyndon word at its place, under the order of words or its reverse. So
each position gives two candidates, and each candidate is extended to the right
and to the left as far as the period holds. Both extensions are longest common
extensions: the lowest common ancestor of two leaves in a suffix tree of the
words, or of the reversed words. Trees are built by Ukkonen's algorithm; an
Euler tour lists the leaves with the depth of the lowest node between
neighbours, and a table of minima over it answers each query in constant time.

A run of four periods repeats each of its three-word shingles three times, so
words outside such shingles are left out of the trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: long, length: long, period: long>>"
OPEN = 1 << 60


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Edges (parent times alphabet size plus first symbol, to child), and where each node's edge label begins and ends.

    ``symbols`` are positive but for a closing zero; node 0 is the root and
    leaves have an open end.
    """
    size = max(symbols) + 1
    edges, begin, end, link = {}, [0], [0], [0]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * size + symbols[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begin)
                begin.append(i), end.append(OPEN), link.append(0)
                if unlinked:
                    link[unlinked] = node
                unlinked = 0
            else:
                at = begin[child]
                span = (end[child] if end[child] != OPEN else i + 1) - at
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if symbols[at + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = len(begin)
                begin.extend((at, i)), end.extend((at + length, OPEN)), link.extend((0, 0))
                edges[key] = inner
                edges[inner * size + symbol] = inner + 1
                edges[inner * size + symbols[at + length]] = child
                begin[child] = at + length
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return edges, begin, end, size


def leaf_tour(tree: tuple, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in word order (or the reverse order), and the depth of the lowest node between each and the one before."""
    edges, begin, end, size = tree
    keys = np.fromiter(edges.keys(), np.int64, len(edges))
    parent, symbol = np.divmod(keys, size)
    # Children come last first, as the stack turns them round; the closing zero is smallest in both orders.
    order = np.lexsort((np.where(symbol == 0, size, symbol) if reverse else -symbol, parent))
    kids = np.fromiter(edges.values(), np.int64, len(edges))[order].tolist()
    first = np.searchsorted(parent[order], np.arange(len(begin) + 1)).tolist()
    suffixes, lowest = [], []
    stack = [(0, 0, 0)]
    while stack:
        node, depth, low = stack.pop()
        if end[node] == OPEN:
            suffixes.append(begin[node] - depth)
            lowest.append(low)
            continue
        depth += end[node] - begin[node]
        below = kids[first[node] : first[node + 1]]
        stack.extend([(kid, depth, depth) for kid in below[:-1]])
        stack.append((below[-1], depth, low))
    return np.array(suffixes), np.array(lowest)


class CommonExtensions:
    """Length of the longest common prefix of any two suffixes."""

    def __init__(self, suffixes: np.ndarray, lowest: np.ndarray) -> None:
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.minima = [lowest.astype(np.int32)]
        while (step := 1 << (len(self.minima) - 1)) * 2 <= len(lowest):
            self.minima.append(np.minimum(self.minima[-1][:-step], self.minima[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For positions ``a`` and ``b`` that differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            table = self.minima[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return out


def lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position: the way to the next smaller suffix."""
    order = rank.tolist()
    n = len(order) - 1
    smaller = [n] * (n + 1)
    for i in range(n - 1, -1, -1):
        j = i + 1
        while order[j] > order[i]:
            j = smaller[j]
        smaller[i] = j
    return np.array(smaller[:n]) - np.arange(n)


def runs_of(codes: np.ndarray, periods: int, shortest: int) -> np.ndarray:
    """(start, length, period) of the runs in a sequence of positive codes, in order."""
    n = len(codes)
    symbols = codes.tolist()
    tree = suffix_tree([*symbols, 0])
    ahead = CommonExtensions(*leaf_tour(tree))
    back = CommonExtensions(*leaf_tour(suffix_tree([*symbols[::-1], 0])))
    other = np.empty(n + 1, np.int64)
    other[leaf_tour(tree, reverse=True)[0]] = np.arange(n + 1)
    at = np.tile(np.arange(n), 2)
    period = np.concatenate([lyndon_lengths(ahead.rank), lyndon_lengths(other)])
    right = ahead(at, at + period)
    left = back(n - at, n - at - period)
    found = np.stack([at - left, left + period + right, period], axis=1)
    found = found[found[:, 1] >= np.maximum(shortest, periods * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def find_runs(words: list, periods: int = 4, shortest: int = 6) -> np.ndarray:
    """(start, length, period) of all runs of at least ``periods`` periods and ``shortest`` words, by start and period."""
    none = np.zeros((0, 3), np.int64)
    if len(words) < shortest:
        return none
    known: dict = {}
    codes = np.fromiter((known.setdefault(w, len(known) + 1) for w in words), np.int64, len(words))
    if len(known) == len(words):
        return none
    _, pair = np.unique(codes[:-1] * (len(known) + 1) + codes[1:], return_inverse=True)
    _, shingle, times = np.unique(pair[:-1] * (len(known) + 1) + codes[2:], return_inverse=True, return_counts=True)
    edge = np.flatnonzero(np.diff(np.r_[False, times[shingle] >= periods - 1, False]))
    found = [none]
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
        if b + 2 - a >= shortest:
            found.append(runs_of(codes[a : b + 2], periods, shortest) + [a, 0, 0])
    return np.concatenate(found)


def collapse(words: list, runs: np.ndarray) -> list:
    """The words without those that repeat the first period of a run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        kept[start + period : start + length] = False
    return [w for w, keep in zip(words, kept.tolist(), strict=True) if keep]


def repeated_patterns(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, the periodic runs of its ``text`` in word numbers, and ``collapsed``, the text without the repeats.

    Words are what ASCII white space divides. A run repeats its period four
    times or more and has six words or more. Null and blank texts have no runs
    and an empty ``collapsed``. Repeated rows stay; only ``doc_id`` and ``text``
    are read, and no other column is returned.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                found = find_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                texts.append(b" ".join(collapse(words, found) if len(found) else words).decode("utf-8", "surrogatepass"))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, runs {RUNS}, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the greatest exact ratio of length to period, the first of equals; null without runs."""
    better = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    return F.when(F.size(runs) > 0, F.reduce(runs, F.get(runs, F.lit(0)), better))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = repeated_patterns(docs).withColumn("top", most_repeated(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("top")[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * F.col("top")["length"] / F.col("top")["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
