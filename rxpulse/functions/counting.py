"""Aggregate helpers with the counting rules of the KPI reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_with_null(c: Column) -> Column:
    """Exact distinct count where a null is one more value (not ignored)."""
    return (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("bigint")


def approx_distinct_with_null(c: Column, log_size: int = 14) -> Column:
    """Distinct values by a theta sketch, a null counting as one value.

    Counts up to ``2 ** log_size`` are exact; beyond, the standard error is
    under 1%. The leading letter lets the sketch count empty text as a value.
    """
    sketch = F.theta_sketch_agg(F.concat(F.lit("v"), c.cast("string")), log_size)
    return (F.theta_sketch_estimate(sketch) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("bigint")


def count_true(c: Column) -> Column:
    return F.count_if(c).cast("bigint")
