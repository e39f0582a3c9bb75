"""Mixing document sources to target weights.

Every source gets a target in words. Documents are first repeated whole as
often as the target covers the source (the certain copies). The rest of the
target is filled by Pareto order sampling: each document draws random odds,
divides them by its inclusion odds, and the smallest quotients are taken until
their words fill the rest. Only one row per source is ever gathered: the rank
at which its sample ends. Each document then decides for itself, so texts are
not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpulse.llm.text import count_words, read_documents, written

#: Rank intervals per source whose sizes are added up before any ranks are sorted.
BINS = 1 << 12


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """One row per source: its size, its target and the fraction of documents to draw.

    Sources in code-point order, null last, take the weights in turn. A target
    above ``max_copies`` times its source stops there, and the excess goes to
    the other sources by weight: all uncapped targets are one level times
    their weight. Sources fill up in the order of cap by weight, so running
    sums over that order give the level.
    """
    listed = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("preferred").alias("preferred"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    listed = listed.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    listed = listed.withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return (
        listed.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .withColumn("certain", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("certain") * F.col("source_size"))
        .select("source", "source_size", "target", "certain", "rest", (F.col("rest") / F.col("preferred")).alias("rate"))
    )


def pareto_rank(key: Column, inclusion: Column, seed: int) -> Column:
    """Random odds divided by inclusion odds, mapped from [0, inf) to [0, 1); null where nothing is drawn."""
    draw = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    chance = F.least(inclusion, F.lit(1 - 1e-9))
    quotient = draw / (1 - draw) * (1 - chance) / chance
    return F.when(inclusion > 0, quotient / (1 + quotient))


def sampling_plan(
    sized: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_copies: int = 3,
    seed: int = 11,
) -> DataFrame:
    """One row per source: size, target, certain copies and the last rank that gets one copy more.

    ``sized`` has ``doc_id``, ``source``, ``size`` and ``preference`` (relative
    chance of an extra copy). It is read three times, so pass a written table.
    """
    targets = written(source_targets(sized.withColumn("preferred", F.col("size") * F.col("preference")), weights, max_copies), "mix-targets")
    ranked = (
        sized.where("size > 0")
        .join(targets, sized["source"].eqNullSafe(targets["source"]))
        .select(targets["source"], "size", "rest", pareto_rank(F.col("doc_id"), F.col("rate") * F.col("preference"), seed).alias("rank"))
        .where("rank is not null")
        .withColumn("bin", F.floor(F.col("rank") * BINS))
    )
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        ranked.groupBy("source", "bin", "rest")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
        .where("before < rest and before + words >= rest")
        .select(F.col("source").alias("edge_source"), F.col("bin").alias("edge_bin"), "before")
    )
    in_order = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranked.join(edges, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("bin") == F.col("edge_bin")))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)))
        .groupBy("source", "edge_bin")
        .agg(F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("rest"), F.col("rank"))).alias("last"))
        .select(F.col("source").alias("cut_source"), F.coalesce("last", F.col("edge_bin") / BINS - 1e-12).alias("last_rank"))
    )
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    sampled = F.when(F.col("rest") > 0, F.coalesce("last_rank", F.lit(1.0))).otherwise(-1.0)
    return plan.select("source", "source_size", "target", "certain", "rate", sampled.alias("last_rank"), F.lit(seed).alias("seed"))


def copies_taken(documents: DataFrame, plan: DataFrame, seed: int = 11) -> DataFrame:
    """The documents with ``source_size``, ``target`` and ``copies``, the times the mix takes each.

    ``documents`` has the columns of ``sized`` above and may have more. Null
    sources form a source of their own, documents without words are taken no
    times, rows that share a ``doc_id`` are drawn together, and equal input
    gives equal copies.
    """
    plan = written(plan.withColumnsRenamed({c: f"_{c}" for c in plan.columns}), "mix-plan")
    rank = pareto_rank(F.col("doc_id"), F.col("_rate") * F.col("preference"), seed)
    extra = F.coalesce(rank <= F.col("_last_rank"), F.lit(False)).cast("long")
    return (
        documents.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("source_size", F.col("_source_size"))
        .withColumn("target", F.col("_target"))
        .withColumn("copies", F.when(F.col("size") > 0, F.col("_certain") + extra).otherwise(0).cast("long"))
        .drop(*plan.columns)
    )


def extra_copy_preference(size: Column) -> Column:
    """Fragments under 50 words are half as likely as full documents to be drawn."""
    return F.when(size < 50, 0.5).otherwise(1.0)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix takes each document when sources weigh 5, 2, 1 in turn."""
    sized = written(
        read_documents(spark, folder)
        .select("doc_id", "source", count_words(F.col("text")).alias("size"))
        .withColumn("preference", extra_copy_preference(F.col("size"))),
        "mix-sizes",
    )
    return copies_taken(sized, sampling_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
