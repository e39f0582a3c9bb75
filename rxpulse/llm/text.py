"""Shared access to the document table and column expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.session import run_folder
from rxpulse.sources.tables import open_tables

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return open_tables(spark, folder).read("documents")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, read back from a table in the shared folder, so that later steps don't compute them again."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_words(text: Column) -> Column:
    """Words between ASCII white space; null and blank texts have none."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, SPACE_RUN))


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it.

    Spark merges neighbouring projections, so a named column that a lambda
    reads would be computed again for each element; a lambda variable is not.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(words: Column, length: int) -> Column:
    """Hash of each run of ``length`` neighbouring words, in order; shorter texts have none."""

    def hashes(held: Column) -> Column:
        last = F.size(held) - length
        each = F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(held, i + k) for k in range(length)]),
        )
        return F.when(last >= 0, each).otherwise(F.array().cast("array<bigint>"))

    return bind(words, hashes)
