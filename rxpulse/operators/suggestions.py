"""Stock codes suggested for medications that have none, by similar name.

Names are alike within ``EDITS`` edits. If a stock name is cut into one piece
more than that, an alike name holds some piece unchanged, at most that many
characters away. Only names that share such a piece are compared, so no group
of names is ever compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import normalize_key, strip_ws

EDITS = 2


def _digits(name: Column) -> Column:
    return F.regexp_replace(name, "[^0-9]", "")


def _piece(name: Column, length: Column, i: Column, shift: Column) -> Column:
    """What a name has where piece ``i`` of a stock name of ``length`` would lie, moved by ``shift``; null outside the name."""
    start = F.floor(length * i / (EDITS + 1)).cast("int")
    size = F.floor(length * (i + 1) / (EDITS + 1)).cast("int") - start
    at = start + shift
    return F.when((at >= 0) & (at + size <= F.length(name)), F.substring(name, at + 1, size))


def _numbers(start: Column | int, stop: Column | int) -> Column:
    return F.explode(F.sequence(*[x if isinstance(x, Column) else F.lit(x) for x in (start, stop)]))


def stock_names(stock: DataFrame) -> DataFrame:
    """The normalised name of each stock code, from its last listed row."""
    return (
        stock.withColumn("code", strip_ws(F.col("code")))
        .where("code != ''")
        .groupBy("code")
        .agg(normalize_key(F.max_by("medication_name", "row_no")).alias("stock_key"))
        .where("stock_key != ''")
    )


def med_map_suggestions(unmapped: DataFrame, stock: DataFrame) -> DataFrame:
    """Every unmapped medication with the codes of alike names that have the same digits, so that strengths never mix."""
    pieces = (
        stock_names(stock)
        .withColumn("length", F.length("stock_key"))
        .withColumn("i", _numbers(0, EDITS))
        .select("code", "stock_key", "length", "i", _digits(F.col("stock_key")).alias("digits"),
                _piece(F.col("stock_key"), F.col("length"), F.col("i"), F.lit(0)).alias("piece"))
    )
    name = F.col("med_key")
    probes = (
        unmapped.where("med_key != ''")
        .select("med_key", "items", _numbers(F.greatest(F.lit(1), F.length(name) - EDITS), F.length(name) + EDITS).alias("length"))
        .withColumn("i", _numbers(0, EDITS))
        .withColumn("shift", _numbers(-EDITS, EDITS))
        .select("med_key", "items", "length", "i", _digits(name).alias("digits"), _piece(name, F.col("length"), F.col("i"), F.col("shift")).alias("piece"))
        .distinct()
    )
    return (
        probes.join(pieces, ["digits", "length", "i", "piece"])
        .select("med_key", "code", "stock_key", F.levenshtein("med_key", "stock_key").alias("distance"), "items")
        .where(F.col("distance") <= EDITS)
        .distinct()
    )
