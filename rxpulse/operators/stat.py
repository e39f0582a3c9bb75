"""STAT (urgent order) KPIs: turnaround compliance per hospital-month, employee and store.

An urgent order is compliant when dispensed within the limit (30 minutes by
default; exactly 30 is compliant). Every row is one order, so counts are row
counts: repeated rows count each time, as the export reports them.

Plan shape: all aggregates are partial (map-side) aggregates keyed on
(site, month[, emp_key[, store]]); the exact median comes from a histogram of
durations that is sorted over all tasks, so that no task holds all durations of
an employee. The store
share uses a window over employee-level store rows, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.functions import count_true, r1, r1_scaled, strip_ws
from rxpulse.operators.cleaning import (
    CLEAN_REPORT_ROWS_SQL,
    first_value,
    keep_winning_files,
    sql_r1,
    sql_strip,
    stat_rows,
)
from rxpulse.functions.durations import duration_minutes, usable_minutes
from rxpulse.operators.ranking import exact_median

G = ("site", "month")


def counted_stat_rows(raw: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    return keep_winning_files(stat_rows(raw, settings))


def _counts(limit: float):
    m = F.col("minutes")
    return [
        F.count(F.lit(1)).alias("orders"),
        count_true(m <= F.lit(limit)).alias("within"),
        count_true(m > F.lit(limit)).alias("over"),
    ]


def _compliance():
    return r1_scaled(F.lit(100.0) * F.try_divide(F.col("within"), F.col("orders")))


def stat_summary(rows: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    return (
        rows.groupBy(*G)
        .agg(*_counts(settings.stat_limit_minutes))
        .withColumn("compliance", F.coalesce(_compliance(), F.lit(0.0)))
        .select(*G, "orders", "within", "over", "compliance")
    )


def stat_by_employee(rows: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    named = rows.where(F.col("emp_key") != "")
    return (
        named.groupBy(*G, "emp_key")
        .agg(
            *_counts(settings.stat_limit_minutes),
            F.avg("minutes").alias("mean_minutes"),
        )
        .join(exact_median(named, [*G, "emp_key"], "minutes", "median_minutes"), [*G, "emp_key"])
        .join(first_value(named, (*G, "emp_key"), "employee", "row_no", "raw_name"), [*G, "emp_key"])
        .select(
            *G,
            "emp_key",
            strip_ws(F.col("raw_name")).alias("name"),
            "orders",
            "within",
            "over",
            F.coalesce(_compliance(), F.lit(0.0)).alias("compliance"),
            r1(F.col("mean_minutes")).alias("avg"),
            r1(F.col("median_minutes")).alias("median"),
        )
    )


def stat_by_store(rows: DataFrame) -> DataFrame:
    per_store = rows.where(F.col("emp_key") != "").groupBy(*G, "emp_key", "store").agg(F.count(F.lit(1)).alias("orders"))
    emp = Window.partitionBy(*G, "emp_key")
    return per_store.select(
        *G,
        "emp_key",
        "store",
        "orders",
        F.coalesce(r1(F.try_divide(F.lit(100.0) * F.col("orders"), F.sum("orders").over(emp))), F.lit(0.0)).alias(
            "share"
        ),
    )


def stat_breaches(rows: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Counted urgent orders dispensed over the limit, one row per report row."""
    return rows.where(F.col("minutes") > F.lit(settings.stat_limit_minutes)).select(
        "row_no", *G, "order_id", "emp_key", "store", "minutes"
    )


def stat_minutes(raw: DataFrame) -> DataFrame:
    """(row_no, minutes) for every STAT row with a usable duration, whatever its file or month."""
    return (
        raw.select("row_no", duration_minutes(F.col("duration"), F.col("duration_kind")).alias("minutes"))
        .where(usable_minutes(F.col("minutes")))
    )


def stat_duration_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of minutes per (site, month) with the exact order count.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    orders/accuracy), so a hot month costs no more memory than a quiet one.
    """
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy(*G)
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(*G, "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# Reference SQL (DuckDB) over the report views.

STAT_SUMMARY_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + """SELECT site, month, count(*)::BIGINT AS orders, count(*) FILTER (WHERE minutes <= 30)::BIGINT AS within,
       count(*) FILTER (WHERE minutes > 30)::BIGINT AS over,
       round_even(100.0::DOUBLE * (count(*) FILTER (WHERE minutes <= 30) / count(*)) * 10, 0) / 10 AS compliance
FROM s GROUP BY ALL"""
)

STAT_BY_EMPLOYEE_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + f"""SELECT site, month, emp_key, {sql_strip('arg_min(employee, row_no)')} AS name, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE minutes <= 30)::BIGINT AS within, count(*) FILTER (WHERE minutes > 30)::BIGINT AS over,
       round_even(100.0::DOUBLE * (count(*) FILTER (WHERE minutes <= 30) / count(*)) * 10, 0) / 10 AS compliance,
       {sql_r1('avg(minutes)')} AS avg, {sql_r1('median(minutes)')} AS median
FROM s WHERE emp_key <> '' GROUP BY site, month, emp_key"""
)

STAT_BY_STORE_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + f""", st AS (SELECT site, month, emp_key, store, count(*)::BIGINT AS orders FROM s WHERE emp_key <> '' GROUP BY ALL)
SELECT site, month, emp_key, store, orders,
       {sql_r1('100.0::DOUBLE * orders / sum(orders) OVER (PARTITION BY site, month, emp_key)')} AS share
FROM st"""
)

STAT_BREACHES_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + "SELECT row_no, site, month, order_id, emp_key, store, minutes FROM s WHERE minutes > 30"
)

STAT_MINUTES_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + """SELECT row_no, minutes FROM s_raw
WHERE minutes IS NOT NULL AND NOT isnan(minutes) AND minutes >= 0 AND NOT isinf(minutes)"""
)
