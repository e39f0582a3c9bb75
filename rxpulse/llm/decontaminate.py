"""Finding benchmark items inside training documents.

A leaked item is a window of a document that has the item's length and nearly
its word shingles. Windows are laid where a document shares a shingle with an
item, at the item's alignment, and get a SimHash fingerprint. Fingerprints of
windows and items are cut into one bit block more than the allowed radius, so
any pair within the radius shares a block and is found by an equality join.
Pairs within the radius are then compared exactly: the similarity weighs each
shingle by how often it occurs on either side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.text import bind, read_documents, shingle_hashes, split_words, written
from rxpulse.sources.tables import open_tables

LANES = 16


def normal_words(text: Column) -> Column:
    """Lower-cased words without punctuation, so that reformatted copies still match."""
    return split_words(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\x20\x09-\x0D]+", ""))


def simhash_of(hashes: Column) -> Column:
    """Majority of each bit over an array of under 65,536 hashes, counted in 16-bit lanes."""
    lane_ones = sum(1 << (LANES * lane) for lane in range(64 // LANES))

    def lanes(k: int) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(lane_ones)))

    def majority(counts: Column) -> Column:
        bits = []
        for k in range(LANES):
            for lane in range(64 // LANES):
                ones = F.shiftrightunsigned(counts[k], LANES * lane).bitwiseAND(F.lit((1 << LANES) - 1))
                at = k + LANES * lane
                value = (1 << at) - (1 << 64 if at == 63 else 0)
                bits.append(F.when(ones * 2 > F.size(hashes), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return bind(F.array(*[lanes(k) for k in range(LANES)]), majority)


def hamming_blocks(code: Column, radius: int) -> Column:
    """The ``radius + 1`` bit blocks of a fingerprint; two within the radius have an equal block."""
    edges = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    return F.array(
        *[F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:], strict=False)]
    )


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared by joint weight of two shingle arrays; a shingle weighs as often as it occurs."""
    times = lambda hashes, h: F.size(F.filter(hashes, lambda x: x == h))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_items(documents: DataFrame, items: DataFrame, words: int = 5, similarity: float = 0.8, radius: int = 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and the first word of each leaked item's best window in a document.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Null texts and items under ``words`` words match nothing.
    Repeated rows are searched once. Different texts that share an id, null
    included, are searched each and reported under that id. A pair at
    ``similarity`` differs in about 10 of 64 fingerprint bits, so the default
    radius loses practically none.
    """
    items = written(
        items.select("item_id", shingle_hashes(normal_words(F.col("text")), words).alias("item"))
        .where("size(item) > 0")
        .withColumn("item_code", simhash_of(F.col("item")))
        .distinct(),
        "benchmark-items",
    )
    # Written, so that Spark knows its size before it plans the join with every document's shingles.
    anchors = written(items.select(F.size("item").alias("length"), F.posexplode("item").alias("offset", "hash")).distinct(), "benchmark-shingles")
    hashes = shingle_hashes(normal_words(F.col("text")), words)
    documents = documents.select(F.struct("doc_id", F.xxhash64("text").alias("body")).alias("doc"), "text")
    starts = (
        documents.select("doc", F.posexplode(hashes).alias("at", "hash"))
        .join(anchors, "hash")
        .groupBy("doc", "length", (F.col("at") - F.col("offset")).alias("start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "length")).alias("windows"))
    )
    cut = lambda h: F.transform(
        "windows",
        lambda w: F.struct(
            w["start"].alias("start"), w["length"].alias("length"), F.slice(h, F.greatest(w["start"], F.lit(0)) + 1, w["length"]).alias("window")
        ),
    )
    windows = written(
        documents.join(starts, "doc")
        .select("doc", F.explode(bind(hashes, cut)).alias("w"))
        .select("doc", "w.*")
        .distinct()
        .withColumn("code", simhash_of(F.col("window"))),
        "benchmark-windows",
    )
    blocks = lambda df, code: df.select("*", F.posexplode(hamming_blocks(F.col(code), radius)).alias("block", "bits"))
    near = (
        blocks(windows.select("doc", "start", "length", "code"), "code")
        .join(blocks(items.select("item_id", F.size("item").alias("length"), "item_code"), "item_code"), ["length", "block", "bits"])
        .where(F.bit_count(F.col("code").bitwiseXOR(F.col("item_code"))) <= radius)
        .select("doc", "start", "length", "item_id")
        .distinct()
    )
    return (
        near.join(windows.select("doc", "start", "length", "window"), ["doc", "start", "length"])
        .join(items.select("item_id", "item"), "item_id")
        .withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
        .where(F.col("similarity") >= similarity)
        .groupBy("doc.doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.start")).alias("first_word"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items occur in which documents, so that these can be left out of training."""
    return find_items(read_documents(spark, folder), open_tables(spark, folder).read("benchmark"))
