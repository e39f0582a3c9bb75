"""Running totals and exact medians within groups of any size.

A window sorts each of its groups in one task. Where one group may hold most of
the rows, all rows are sorted together instead, into ranges of even size. A
large group spans several ranges, and each range needs to know only what those
before it hold of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.session import stage_once


def running_total(rows: DataFrame, groups: list[str], order: list[Column], weight: Column, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``weight`` from the first row of the group to this one, in ``order``.

    Groups are never null and no two rows of a group are equal in ``order``.
    The sorted rows are written once, so that their ranges stay as they are.
    """
    ranges = stage_once(rows.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()), f"sorted-{name}")
    piece, earlier = ["_range", *groups], (Window.unboundedPreceding, -1)
    held = ranges.groupBy(*piece).agg(F.sum(weight).alias("_held"))
    before = F.coalesce(F.sum("_held").over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(*earlier)), F.lit(0))
    within = F.sum(weight).over(Window.partitionBy(*piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ranges.join(held.select(*piece, before.alias("_before")), piece).withColumn(name, within + F.col("_before")).drop("_range", "_before")


def exact_median(rows: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """Per group the median of ``value``, a number that is never null: the mean of the two middle ones where they are even in number."""
    histogram = rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_total(histogram, groups, [F.col(value)], F.col("_n"), "_last")
    sizes = histogram.groupBy(*groups).agg(F.sum("_n").alias("_size"))

    def half(place: str) -> Column:
        return F.when(F.expr(place).between(F.col("_last") - F.col("_n") + 1, F.col("_last")), 0.5).otherwise(0.0)

    share = half("(_size + 1) div 2") + half("_size div 2 + 1")
    middle = placed.join(sizes, groups).withColumn("_share", share).where("_share > 0")
    return middle.groupBy(*groups).agg(F.sum(F.col(value) * F.col("_share")).alias(name))
