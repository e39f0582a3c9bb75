"""Documents whose word shingles overlap, by an exact join in Jaccard's metric space.

One minus the Jaccard similarity of two sets is a distance that obeys the
triangle inequality. The join uses that in four steps:

* Sieve: of the first quarter of two near sets' shingles, in hash order, a
  known part is shared. Texts that share less with all others are done.
* Pivots: the shingles of the remaining texts are ordered by how many of them
  hold each. Two near sets share one of their rarest fifth (of the first two
  fifths in hash order, which is enough). So every such
  shingle makes the text with the smallest id among its holders a pivot, and
  each holder enters that pivot's region: near texts always meet. Regions too
  large for a task are cut into blocks, and each pair of blocks is a region.
* Inside a region, members go to the nearest of a few pivots. A member near
  the boundary of another pivot's Voronoi cell enters that cell too: it is
  copied where its distance exceeds the nearest by at most twice the radius.
* Cells are joined in the same way until their members are connected or used up.
  Copies of one text with many edits are all about equally far from any pivot, so
  no cell divides them; such members are compared at once as rows of a matrix.

The result names groups, not pairs, so groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.components import connect, join_labels
from rxpulse.llm.simhash import Groups
from rxpulse.llm.text import read_documents, written

#: Shingles with this many holders or more are equally common in the order, so that no task keeps more of them.
CROWD = 4096
#: Bits of the filter that spares most other texts a second reading.
FILTER_BITS = 1 << 24
#: Shingles that a region may hold before it is cut into blocks.
REGION = 4_000_000
PIVOTS = 4
#: Sets compared with all others at a time, and the part of them that makes a shingle worth a matrix column.
ROWS, COMMON = 256, 8
WORDS_HELD = 1 << 20


class WordHashes(dict):
    """Hashes of words seen so far; it starts anew when it holds many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_HELD:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


def shingle_set(text: str | None, words: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit codes of a text's lower-cased (A-Z) word shingles; a shorter text is one shingle."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts))
    words = min(words, len(parts))
    last = len(parts) - words + 1
    mixed = np.full(last, words, np.uint64)
    for k in range(words):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + last]
    for _ in range(2):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def shingle_sets(texts: DataFrame, words: int, share: float = 1.0, wanted: np.ndarray | None = None) -> DataFrame:
    """``doc_id``, ``text_id``, the number ``n`` of distinct shingles and the first ``share`` of them (one at least).

    A text that recurs in a partition has its shingles listed once. Texts
    outside the filter ``wanted`` are left out.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = WordHashes(), set()
        for batch in rows:
            if wanted is not None:
                batch = batch.filter(pa.array(may_hold(wanted, batch.column("text_id").to_numpy())))
            sizes, held = [], [np.zeros(0, np.int64)]
            for text, text_id in zip(batch.column("text"), batch.column("text_id").to_pylist(), strict=True):
                codes = shingle_set(text.as_py(), words, known)
                sizes.append(len(codes))
                held.append(codes[: 0 if text_id in seen else int(len(codes) * share + 1e-9) + 1].view(np.int64))
                seen.add(text_id)
            ends = np.cumsum([len(h) for h in held]).astype(np.int32)
            arrays = [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(held)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), *arrays], ["doc_id", "text_id", "n", "shingles"]
            )

    return texts.select("doc_id", "text_id", "text").mapInArrow(batches, f"doc_id {kind}, text_id long, n long, shingles array<long>")


def filter_of(ids: DataFrame) -> np.ndarray:
    """A bit for each hash value among the ``text_id``; the size is fixed."""
    at = F.pmod("text_id", F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, cast(at % 64 AS int))")
    words = ids.select(at.alias("at")).groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in words.collect():  # FILTER_BITS / 64 rows at most
        bits[word] = value
    return bits


def may_hold(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids % FILTER_BITS
    return (bits[at // 64] >> (at % 64)) & 1 == 1


def shared_shingles(sets: DataFrame) -> DataFrame:
    """(``text_id``, ``shingle``, ``holders``, ``pivot``) for every listed shingle that several texts hold.

    ``holders`` counts them up to ``CROWD``; ``pivot`` is the smallest text_id.
    """

    def found(shingles: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]][: len(shingles)])
        sizes = np.diff(np.r_[first, len(shingles)])
        holders, pivot = np.repeat(np.minimum(sizes, CROWD), sizes), np.repeat(texts[first], sizes)
        shared = holders > 1
        return batch_of(texts[shared], shingles[shared], holders[shared], pivot[shared])

    def batch_of(*columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["text_id", "shingle", "holders", "pivot"])

    def scan(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)  # holders of the last shingle so far
        last, crowded = None, None  # the last row, and shingle and pivot of a crowd that is passed on at once
        for batch in rows:
            if not batch.num_rows:
                continue
            new = np.stack([batch.column("shingle").to_numpy(), batch.column("text_id").to_numpy()])
            again = np.r_[last is not None and (new[:, 0] == last).all(), (new[:, 1:] == new[:, :-1]).all(axis=0)]
            last, new = new[:, -1], new[:, ~again]
            if crowded is not None:
                same = new[0] == crowded[0]
                texts, new = new[1, same], new[:, ~same]
                yield batch_of(texts, np.full(len(texts), crowded[0]), np.full(len(texts), CROWD), np.full(len(texts), crowded[1]))
            if not new.shape[1]:
                continue
            held, crowded = np.concatenate([held, new], axis=1), None
            cut = np.searchsorted(held[0], held[0, -1])
            yield found(*held[:, :cut])
            held = held[:, cut:]
            if held.shape[1] >= CROWD:
                yield found(*held)
                held, crowded = held[:, :0], held[:, 0]
        yield found(*held)

    listed = sets.select("text_id", F.explode("shingles").alias("shingle"))
    spread = listed.repartition("shingle").sortWithinPartitions("shingle", "text_id")
    return spread.mapInArrow(scan, "text_id long, shingle long, holders long, pivot long")


def sharing_texts(held: DataFrame, lacking: float) -> DataFrame:
    """(``text_id``, ``n``) of texts that share as much as near ones must among their first shingles.

    A set lacks at most ``lacking`` of a near one, so of the first 1.25 times
    that many shingles over a fifth is shared.
    """
    first = F.slice("shingles", 1, F.floor(F.col("n") * 1.25 * lacking + 1e-9).cast("int") + 1).alias("shingles")
    sizes = held.where("n > 0").groupBy("text_id").agg(F.max("n").alias("n"))
    counts = shared_shingles(held.where("n > 0").select("text_id", first)).groupBy("text_id").count()
    return counts.join(sizes, "text_id").where(F.col("count") > F.floor(F.col("n") * 0.25 * lacking - 1e-6)).select("text_id", "n")


def pivot_regions(held: DataFrame, near: DataFrame, lacking: float) -> DataFrame:
    """(``region``, ``text_id``, ``n``) for the ``near`` texts that share one of their rarest shingles; the pivot names the region.

    ``held`` lists twice as many shingles as a near text can lack. Of those, one
    more than it can lack, and one for rounding, must include a common one.
    """
    bits = filter_of(near)

    def pick(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield batch.filter(pa.array(may_hold(bits, batch.column("text_id").to_numpy())))

    listed = held.where("n > 0").select("text_id", "shingles").mapInArrow(pick, "text_id long, shingles array<long>")
    rarest = F.sort_array(F.collect_list(F.struct("holders", "shingle", "pivot"))).alias("shared")
    shared = shared_shingles(listed).groupBy("text_id").agg(rarest).join(near, "text_id")
    alone = F.floor(F.col("n") * 2 * lacking + 1e-9) + 1 - F.size("shared")
    need = (F.floor(F.col("n") * lacking + 1e-9) + 2 - alone).cast("int")
    regions = shared.where(need > 0).select(
        F.explode(F.array_distinct(F.slice("shared", 1, need)["pivot"])).alias("region"), "text_id", "n"
    )
    return written(regions, "regions")


def overlaps(pivot: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set shares with the pivot."""
    every = np.concatenate(sets)
    at = np.minimum(np.searchsorted(pivot, every), len(pivot) - 1)
    return np.add.reduceat(pivot[at] == every, np.cumsum([0, *map(len, sets[:-1])]), dtype=np.int64)


def all_overlaps(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """How many shingles sets share with every set: the number of the first row, and a few rows at a time.

    Shingles that many sets hold are counted by a matrix product, the others by their lists of holders.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held * COMMON >= len(sets)
    dense = np.zeros((len(sets), int(common.sum())), np.float32)
    at = np.flatnonzero(common[code])
    dense[owner[at], (np.cumsum(common) - 1)[code[at]]] = 1
    rare = np.flatnonzero((~common & (held > 1))[code])
    by_code = rare[np.argsort(code[rare], kind="stable")]
    first, holders, count = np.searchsorted(code[by_code], code[rare]), owner[by_code], held[code[rare]]
    ends = np.searchsorted(owner[rare], np.arange(len(sets) + 1))
    for start in range(0, len(sets), ROWS):
        both = dense[start : start + ROWS] @ dense.T
        for k, row in enumerate(both, start):
            own = slice(ends[k], ends[k + 1])
            lists = count[own]
            places = np.arange(lists.sum()) + np.repeat(first[own] - np.cumsum(lists) + lists, lists)
            row += np.bincount(holders[places], minlength=len(sets))
        yield start, both


def join_all(groups: Groups, sets: list[np.ndarray], cell: np.ndarray, percent: int) -> None:
    """Join the groups of all sets of a cell that link, by comparing each with each."""
    sizes = np.array([len(sets[i]) for i in cell])
    for start, both in all_overlaps([sets[i] for i in cell]):
        rows = cell[start : start + len(both)]
        close = both * (100 + percent) >= percent * (sizes[start : start + len(both), None] + sizes)
        a, b = np.nonzero(close & (groups.label[rows][:, None] != groups.label[cell]))
        groups.join(rows[a], cell[b])


def join_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group labels of sets that chains of links connect; two sets link at ``percent`` Jaccard similarity."""
    groups, sizes = Groups(len(sets)), np.array([len(s) for s in sets])
    reach = 2 * (1 - percent / 100) + 1e-9
    cells = [np.arange(len(sets))]
    while cells:
        cell = cells.pop()
        if len(cell) < 2 or (groups.label[cell] == groups.label[cell[0]]).all():
            continue
        far, used = np.full(len(cell), np.inf), []
        distances = []
        for _ in range(min(PIVOTS, len(cell) - 1)):
            at = int(np.argmax(far))
            both = overlaps(sets[cell[at]], [sets[i] for i in cell])
            total = sizes[cell] + sizes[cell[at]]
            close = np.flatnonzero(both * (100 + percent) >= percent * total)
            groups.join(np.full(len(close), cell[at]), cell[close])
            distances.append(1 - both / (total - both))
            used.append(at)
            far = np.minimum(far, distances[-1])
            far[used] = -1
        rest = np.setdiff1d(np.arange(len(cell)), used)
        if not len(rest):
            continue
        away = np.stack(distances)[:, rest]
        inside = away <= away.min(axis=0) + reach
        if inside.sum() > 1.5 * len(rest):  # the cells overlap too much to save work
            join_all(groups, sets, cell[rest], percent)
        else:
            cells += [cell[rest[held]] for held in inside]
    return groups.label


def region_links(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between texts that connect all near texts of each region."""
    blocks = F.ceil(F.sum("n") / REGION).cast("int").alias("blocks")
    blocks = regions.groupBy("region").agg(blocks, F.count(F.lit(1)).alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cut = regions.join(blocks, "region").select("region", "text_id", own.alias("own"), others)
    placed = cut.select("text_id", F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"))

    def link(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets_held in whole_regions(rows):
            label = join_region(sets_held, percent)
            linked = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[label[linked]])], ["a", "b"])

    spread = placed.join(sets.select("text_id", "shingles"), "text_id").repartition("region").sortWithinPartitions("region")
    return spread.select("region", "text_id", "shingles").mapInArrow(link, "a long, b long").distinct()


def whole_regions(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and sets of one region after the other, from rows in region order."""
    region, ids, sets = None, [], []
    for batch in rows:
        lists = batch.column("shingles")
        values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        for k, (name, text) in enumerate(zip(batch.column("region").to_pylist(), batch.column("text_id").to_pylist(), strict=True)):
            if name != region:
                if len(ids) > 1:
                    yield np.array(ids), sets
                region, ids, sets = name, [], []
            ids.append(text)
            sets.append(values[ends[k] : ends[k + 1]].copy())
    if len(ids) > 1:
        yield np.array(ids), sets


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two texts link when their sets of ``words``-word shingles have at least
    ``percent`` Jaccard similarity; ``component_id`` is the smallest doc_id
    that chains of links reach. Texts with fewer words are one shingle. Null
    texts and texts without words have no shingles, link with nothing and keep
    their own id. Repeated rows stay. Rows with a null id are linked like
    others, and a group of only such has a null ``component_id``. Other columns
    are ignored. Texts and shingles are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    lacking = 1 - percent / 100
    held = written(shingle_sets(docs, words, share=2 * lacking), "shingle-sets")
    regions = pivot_regions(held, written(sharing_texts(held, lacking), "sharing-texts"), lacking)
    peopled = regions.groupBy("region").count().where("count > 1").select("region")
    regions = written(regions.join(peopled, "region", "left_semi"), "peopled-regions")
    members = regions.select("text_id").distinct()
    sets = shingle_sets(docs, words, wanted=filter_of(members)).where(F.size("shingles") > 0)
    sets = written(sets.join(members, "text_id", "left_semi").dropDuplicates(["text_id"]), "region-sets")
    labels = connect(region_links(regions, sets, percent))

    ids = held.where("n > 0").groupBy("text_id").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    labelled = written(join_labels(ids, labels, "text_id"), "text-labels")
    groups = labelled.groupBy("label").agg(F.min("least").alias("component"), F.sum("copies").alias("members")).where("members > 1")
    groups = labelled.join(groups, "label").select("text_id", "component")
    own = F.when(F.col("n") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return held.join(groups, "text_id", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return similar_documents(read_documents(spark, folder))
