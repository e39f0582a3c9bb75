"""Ordered nested lists, as the dashboard document nests them.

Each list is built from already-aggregated rows (one row per store of an
employee, per employee or per reason of a month), collected per owner and
sorted inside the row with ``array_sort`` on a sort-key struct, so no global
sort or ordering-sensitive collect is needed. List sizes are bounded by the
number of stores, employees or reasons of one month, not by data volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

G = ("site", "month")


def _sorted_list(rows: DataFrame, owner: list[str], sort_key: list, payload: list, name: str) -> DataFrame:
    """Collect ``payload`` per owner, ordered ascending by ``sort_key`` (columns), into ``name``."""
    keyed = rows.select(*owner, F.struct(F.struct(*sort_key).alias("k"), F.struct(*payload).alias("v")).alias("e"))
    return keyed.groupBy(*owner).agg(
        F.transform(F.array_sort(F.collect_list("e")), lambda e: e["v"]).alias(name)
    )


def store_lists(employees: DataFrame, stores: DataFrame) -> DataFrame:
    """Per (site, month, emp_key): stores by orders desc, then store asc, a null store last."""
    sort_key = [
        (-F.col("orders")).alias("neg_orders"),
        F.col("store").isNull().alias("store_is_null"),
        F.col("store").alias("store_key"),
    ]
    patients = F.col("patients") if "patients" in stores.columns else F.lit(None)
    payload = [
        F.col("store"),
        F.col("orders").cast("bigint").alias("orders"),
        patients.cast("bigint").alias("patients"),
        F.col("share").cast("double").alias("share"),
    ]
    lists = _sorted_list(stores, [*G, "emp_key"], sort_key, payload, "stores")
    listed = F.coalesce(F.col("stores"), F.array().cast(lists.schema["stores"].dataType)).alias("stores")
    return (
        employees.select(*G, "emp_key")
        .join(lists, [*G, "emp_key"], "left")
        .select(*G, "emp_key", listed)
        .withColumn("store_count", F.size("stores"))
    )


def ordered_store_lists(
    dispensing_employees: DataFrame, dispensing_stores: DataFrame, stat_employees: DataFrame, stat_stores: DataFrame
) -> DataFrame:
    """The store lists of both domains, with their ``domain``."""
    dispensing, stat = store_lists(dispensing_employees, dispensing_stores), store_lists(stat_employees, stat_stores)
    named = [df.select(F.lit(name).alias("domain"), *df.columns) for name, df in (("dispensing", dispensing), ("stat", stat))]
    return named[0].unionByName(named[1])


def ordered_breakdown_lists(stat_employees: DataFrame, hold_employees: DataFrame, hold_reasons: DataFrame) -> DataFrame:
    """Per (list, site, month): ordered keys of the STAT employee, hold employee and hold reason breakdowns."""
    specs = [
        ("stat_employees", stat_employees, [F.col("emp_key")], F.col("emp_key")),
        ("hold_employees", hold_employees, [(-F.col("holds")).alias("n"), F.col("emp_key")], F.col("emp_key")),
        ("hold_reasons", hold_reasons, [(-F.col("count")).alias("n"), F.col("reason")], F.col("reason")),
    ]
    parts = []
    for name, rows, sort_key, item in specs:
        lists = _sorted_list(rows, list(G), sort_key, [item.alias("item")], "entries_list")
        parts.append(
            lists.select(
                F.lit(name).alias("list"),
                *G,
                F.transform("entries_list", lambda e: e["item"]).alias("items"),
            ).withColumn("entries", F.size("items"))
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
