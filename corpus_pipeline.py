"""Turning a raw document table into shuffled training shards.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. All but the last return the columns of the
document table. Decisions are made for each row, on narrow tables of row keys,
which Spark sends to the texts when they are small; rows may share a
``doc_id``, null included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.llm.decontaminate import find_items
from rxpulse.llm.mixing import copies_taken, extra_copy_preference, sampling_plan
from rxpulse.llm.quality import judge_documents
from rxpulse.llm.sharding import shard_records
from rxpulse.llm.simhash import fingerprint, near_duplicate_groups
from rxpulse.llm.text import count_words, read_documents, written
from rxpulse.sources.tables import open_tables


def row_key(docs: DataFrame) -> Column:
    """The id and a hash of the whole row: never null, the same for equal rows only, and ordered by id with nulls last."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), row.alias("row"))


def keyed(docs: DataFrame) -> DataFrame:
    """Row keys as ``doc_id``, with what verdicts are based on."""
    return docs.select(row_key(docs).alias("doc_id"), *[c for c in ("text", "lang") if c in docs.columns])


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose row key is not among the ``doc_id`` of ``keys``."""
    keys = written(keys.select(F.col("doc_id").alias("_gone")).distinct(), "dropped-documents")
    return docs.join(keys, row_key(docs) == keys["_gone"], "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language."""
    return without(docs, judge_documents(keyed(docs)).where("not kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group, that with the smallest id, and once if its row is repeated.

    Texts that share an id are compared like any others, so different ones stay.
    """
    prints = written(keyed(docs).select("doc_id", fingerprint(F.col("text")).alias("code")), "simhash-prints")
    kept = without(docs, near_duplicate_groups(prints).where("component_id != doc_id"))
    repeated = prints.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated.withColumnRenamed("doc_id", "_again"), row_key(kept) == F.col("_again"), "left_semi")
    return without(kept, repeated).unionByName(again.distinct())


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, find_items(keyed(docs), open_tables(spark, sf_dir).read("benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample whole documents until every source has its target share of words."""
    size = count_words(F.col("text")).alias("size")
    wanted = docs.select("doc_id", "source", size, F.struct("*").alias("document")).withColumn("preference", extra_copy_preference(F.col("size")))
    sized = written(wanted.select("doc_id", "source", "size", "preference"), "mix-sizes")
    taken = copies_taken(wanted, sampling_plan(sized)).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all documents and deal them to 16 shards."""
    return shard_records(docs, shards=16, keys=["doc_id"])


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shards of all documents that pass every stage; each stage's result is written to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
