"""The dashboard's month axis, dense site-month grids and cross-domain views.

The axis is the sorted set of months that appear in any domain's results; it
is not a gap-free calendar. Densifying gives every domain a row for every
hospital and axis month, with zero counts where nothing landed (stock counts
stay null: "no data" is not "zero matched").

Plan shape: the grid is built by exploding the (short) list of hospitals and
domains onto the axis months, not by a cross join, and every input is an
aggregated summary (one row per site and month), so these steps are tiny
whatever the size of the raw data. The axis position is a window over the
distinct months only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.functions import approx_distinct_with_null

G = ("site", "month")


def month_axis(frames: list[DataFrame]) -> DataFrame:
    months = reduce(lambda a, b: a.unionByName(b), [f.select("month") for f in frames]).distinct()
    return months.withColumn("position", F.row_number().over(Window.orderBy("month")))


def site_month_grid(axis: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    sites = F.array(*[F.lit(s) for s in settings.sites])
    return axis.select(F.explode(sites).alias("site"), "month")


def densify_months(
    axis: DataFrame,
    summaries: dict[str, DataFrame],
    primary: dict[str, str],
    stock_matched: DataFrame,
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    """One row per (domain, site, axis month): whether the domain had data and its first count."""
    grid = site_month_grid(axis, settings)
    parts = []
    for domain, summary in summaries.items():
        present = summary.select(*G, F.col(primary[domain]).alias("primary"), F.lit(True).alias("has_data"))
        dense = grid.join(present, list(G), "left").select(
            F.lit(domain).alias("domain"),
            *G,
            F.coalesce(F.col("has_data"), F.lit(False)).alias("has_data"),
            F.coalesce(F.col("primary"), F.lit(0)).cast("bigint").alias("primary"),
        )
        if domain == "rx":
            dense = dense.join(stock_matched.select(*G, "stock_matched"), list(G), "left")
        else:
            dense = dense.withColumn("stock_matched", F.lit(None).cast("bigint"))
        parts.append(dense)
    return reduce(lambda a, b: a.unionByName(b), parts)


def site_month_overview(
    axis: DataFrame,
    dispensing: DataFrame,
    stat: DataFrame,
    holds: DataFrame,
    rx: DataFrame,
    availability: DataFrame,
    settings: KpiSettings = DEFAULT,
) -> DataFrame:
    grid = site_month_grid(axis, settings)
    out = (
        grid.join(dispensing.select(*G, "orders", "completion"), list(G), "left")
        .join(stat.select(*G, F.col("orders").alias("stat_orders"), "compliance"), list(G), "left")
        .join(holds.select(*G, "holds"), list(G), "left")
        .join(rx.select(*G, "items", "prescriptions"), list(G), "left")
        .join(availability.select(*G, F.col("inventory_matched_items").alias("stock_matched")), list(G), "left")
    )
    counts = ["orders", "stat_orders", "holds", "items", "prescriptions"]
    rates = ["completion", "compliance"]
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in counts}
    filled.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in rates})
    order = ["orders", "completion", "stat_orders", "compliance", "holds", "items", "prescriptions"]
    return out.select(*G, *[filled[c].alias(c) for c in order], "stock_matched")


def employee_cross_domain_activity(dispensing: DataFrame, stat: DataFrame, holds: DataFrame) -> DataFrame:
    """Dispensing orders, urgent orders and holds per (site, month, emp_key), zero where absent.

    A union and one grouped sum rather than two full outer joins: each input
    contributes its own column and the aggregate lines them up.
    """
    zero = F.lit(0).cast("bigint")
    parts = [
        dispensing.select(*G, "emp_key", F.col("orders").alias("dispensing_orders"), zero.alias("stat_orders"), zero.alias("holds")),
        stat.select(*G, "emp_key", zero.alias("dispensing_orders"), F.col("orders").alias("stat_orders"), zero.alias("holds")),
        holds.select(*G, "emp_key", zero.alias("dispensing_orders"), zero.alias("stat_orders"), F.col("holds")),
    ]
    return (
        reduce(lambda a, b: a.unionByName(b), parts)
        .groupBy(*G, "emp_key")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("dispensing_orders", "stat_orders", "holds")])
    )


def previous_month(month: F.Column) -> F.Column:
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), -1), "yyyy-MM")


def rx_month_over_month(rx: DataFrame) -> DataFrame:
    """Percent change of items from the same site's immediately preceding calendar month."""
    prev = rx.select("site", F.col("month").alias("prev_month"), F.col("items").alias("prev_items"))
    return (
        rx.select(*G, "items")
        .withColumn("prev_month", previous_month(F.col("month")))
        .join(prev, ["site", "prev_month"], "left")
        .select(
            *G,
            "items",
            "prev_items",
            F.when(
                F.col("prev_items") != 0,
                F.lit(100.0) * (F.col("items") - F.col("prev_items")) / F.col("prev_items"),
            ).alias("mom"),
        )
    )


def rx_per_thousand(rx: DataFrame, dispensing: DataFrame) -> DataFrame:
    """Prescriptions per thousand dispensing patients of the same site and month."""
    return (
        rx.select(*G, "prescriptions")
        .join(dispensing.select(*G, F.col("patients").alias("patients_dispensing")), list(G), "left")
        .select(
            *G,
            "prescriptions",
            "patients_dispensing",
            F.when(
                F.col("patients_dispensing") != 0,
                F.lit(1000.0) * F.col("prescriptions") / F.col("patients_dispensing"),
            ).alias("per1000"),
        )
    )


def approx_distinct_counts(rows: DataFrame, patient: str, order: str, domain: str) -> DataFrame:
    """Distinct patients and orders per (site, month) in one pass of mergeable sketches, exact for small groups."""
    return (
        rows.groupBy(*G)
        .agg(approx_distinct_with_null(F.col(patient)).alias("patients"), approx_distinct_with_null(F.col(order)).alias("orders"))
        .select(F.lit(domain).alias("domain"), *G, "patients", "orders")
    )
