"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.llm.text import written


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node it is connected with) for every linked node above its label.

    ``links`` has ids ``a`` and ``b``. Each round first links every node's
    larger neighbours to its smallest neighbour, then does the same with its
    smaller ones, which at least halves long chains. Each round's links are
    written to the shared folder, so a lost executor never restarts the search,
    and the rounds end when one changes nothing.
    """
    current = written(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = _digest(current)
    while before[0]:
        both = current.union(current.select("b", "a"))
        large = _to_smallest(both).where("a > b").distinct()
        current = written(_to_smallest(large, keep_centre=True).where("a > b").distinct(), "links")
        after = _digest(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("label"))


def _to_smallest(pairs: DataFrame, keep_centre: bool = False) -> DataFrame:
    """For every node ``a``, its neighbours ``b`` linked to the smallest of them and itself.

    With ``keep_centre`` the node itself is linked there too.
    """
    least = pairs.groupBy(F.col("a").alias("centre")).agg(F.min("b").alias("least"))
    joined = pairs.join(least, F.col("a") == F.col("centre")).select("a", "b", F.least("a", "least").alias("least"))
    if keep_centre:
        own = least.select(F.col("centre").alias("a"), F.col("least").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b"))


def _digest(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def join_labels(nodes: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``nodes`` with the ``label`` of the id in ``column``; an unlinked node is its own label."""
    return (
        nodes.join(labels, nodes[column] == labels["node"], "left")
        .withColumn("label", F.coalesce("label", column))
        .drop("node")
    )
