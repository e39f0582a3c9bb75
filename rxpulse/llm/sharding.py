"""Random shards of a record table by a two-pass external shuffle.

Pass one scatters whole records into memory-sized buckets by a seeded hash of
their key; keys with too many records for that are spread over all buckets.
Pass two shuffles each bucket in memory (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and deals the resulting order out to the shards, so that
shard sizes differ by one record at most and every shard is a random sample.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpulse.llm.text import read_documents, written

#: Records of one key are spread when they take more than this part of a bucket.
CROWD = 8


def shard_records(
    records: DataFrame,
    shards: int = 16,
    keys: list[str] | None = None,
    seed: int = 7,
    bucket_bytes: int = 64 << 20,
) -> DataFrame:
    """The records in random order, each with its ``shard`` and gapless ``slot`` there.

    ``keys`` (all columns unless given) name the columns that tell records
    apart. Equal keys share a bucket unless their records would crowd it; then
    each record goes its own way, and copies of one record are dealt evenly.
    ``bucket_bytes`` bounds what one task shuffles in memory. Nulls hash like any value, repeated records keep their
    own slots, and an empty table gives an empty result. Input columns named
    ``shard`` or ``slot`` are replaced. The same input and settings give the
    same shards.
    """
    columns = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in keys or columns]).alias("key")
    sizes = written(records.groupBy(key).agg(F.count(F.lit(1)).alias("copies"), F.sum(_row_bytes(records, columns)).alias("bytes")), "shard-keys")
    buckets = max(shards, math.ceil((sizes.agg(F.sum("bytes")).first()[0] or 0) / bucket_bytes))
    bucket = F.pmod("key", F.lit(buckets)).cast("int").alias("bucket")
    crowded = sizes.where((F.col("copies") > 1) & (F.col("bytes") > bucket_bytes / CROWD)).select("key")

    records = records.select(key, F.struct(*[F.col(f"`{c}`") for c in columns]).alias("record"))
    if crowded.isEmpty():
        dealt, counts = records.select(bucket, "record"), sizes.select(bucket, "copies")
    else:
        spread = _spread(records.join(crowded, "key", "left_semi"), buckets, seed)
        copies = spread.select("bucket", F.explode(F.sequence(F.lit(1).cast("long"), "copies")), "record")
        dealt = records.join(crowded, "key", "left_anti").select(bucket, "record").union(copies.select("bucket", "record"))
        counts = sizes.join(crowded, "key", "left_anti").select(bucket, "copies").union(spread.select("bucket", "copies"))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.groupBy("bucket")
        .agg(F.sum("copies").alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    shuffled = (
        dealt.repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.shuffle("records", seed).alias("records"))
    )
    place = F.col("offset") + F.col("pos")
    return (
        shuffled.join(offsets, "bucket")
        .select("offset", F.posexplode("records").alias("pos", "record"))
        .select(
            "record.*",
            F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
            F.floor(place / shards).cast("long").alias("slot"),
        )
    )


def _spread(records: DataFrame, buckets: int, seed: int) -> DataFrame:
    """Every distinct ``record`` with the buckets that get copies of it and how many each; none gets two more than another."""
    distinct = written(records.groupBy("record").agg(F.count(F.lit(1)).alias("n")), "shard-crowds")
    first = F.pmod(F.xxhash64(F.lit(seed), "record"), F.lit(buckets))
    turns = F.explode(F.sequence(F.lit(0).cast("long"), F.least("n", F.lit(buckets)) - 1)).alias("turn")
    return distinct.select("record", "n", first.alias("first"), turns).select(
        F.pmod(F.col("first") + F.col("turn"), F.lit(buckets)).cast("int").alias("bucket"),
        F.ceil((F.col("n") - F.col("turn")) / buckets).alias("copies"),
        "record",
    )


def _row_bytes(records: DataFrame, columns: list[str]) -> Column:
    """About what a record takes in memory: its texts' bytes and 16 for each column."""
    texts = [F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) for c, kind in records.dtypes if kind == "string" and c in columns]
    return sum(texts, F.lit(16 * len(columns))).cast("long")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 random training shards whose counts differ by one at most.

    Whole documents are shuffled; their sizes and checksums are taken from the shards.
    """
    return shard_records(read_documents(spark, folder), shards=16, keys=["doc_id"]).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
