"""Hold KPIs: orders put on hold, attributed to a hospital through the dispensing roster.

Hold exports carry no hospital. A hold belongs to a hospital only when its
employee is on exactly one hospital's dispensing roster (all months of counted
dispensing); staff on both rosters or on none are set aside, with no prefix or
fuzzy matching.

Plan shape: the roster is a distinct list of staff keys (bounded by the staff
count, not by rows), aggregated to one row per employee; the hold rows join it
by ``emp_key`` and adaptive execution broadcasts it. The winner rule applies
after attribution, per (site, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.functions import strip_ws
from rxpulse.operators.cleaning import CLEAN_REPORT_ROWS_SQL, first_value, keep_winning_files, sql_strip
from rxpulse.operators.ranking import running_total

G = ("site", "month")


def attribute_holds(holds: DataFrame, roster: DataFrame) -> DataFrame:
    """Every hold row with ``site`` (null unless exactly one roster holds its employee) and ``status``."""
    sites = roster.groupBy("emp_key").agg(
        F.count(F.lit(1)).alias("sites"), F.min("site").alias("one_site")
    )
    joined = holds.join(sites, "emp_key", "left")
    return joined.withColumn("site", F.when(F.col("sites") == 1, F.col("one_site"))).withColumn(
        "status",
        F.when(F.col("sites") == 1, F.lit("attributed")).when(F.col("sites") > 1, F.lit("shared")).otherwise(
            F.lit("unknown")
        ),
    ).drop("sites", "one_site")


def counted_holds(holds: DataFrame, roster: DataFrame) -> DataFrame:
    """Attributed holds of the winning file per (site, month)."""
    attributed = attribute_holds(holds, roster).where(F.col("status") == "attributed").drop("status")
    return keep_winning_files(attributed)


def hold_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*G).agg(F.count(F.lit(1)).alias("holds"))


def hold_by_employee(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*G).orderBy(F.col("holds").desc(), F.col("emp_key").asc())
    return (
        rows.groupBy(*G, "emp_key")
        .agg(F.count(F.lit(1)).alias("holds"))
        .join(first_value(rows, (*G, "emp_key"), "employee", "row_no", "raw_name"), [*G, "emp_key"])
        .select(*G, "emp_key", strip_ws(F.col("raw_name")).alias("name"), "holds")
        .withColumn("position", F.row_number().over(w))
    )


def hold_reasons(rows: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Holds per raw reason (no trimming or case folding); null is the unspecified reason.

    Reasons are free text, so a month may have very many; they are ranked over all tasks.
    """
    counts = (
        rows.withColumn("reason", F.coalesce(F.col("reason"), F.lit(settings.unspecified_reason)))
        .groupBy(*G, "reason")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    placed = running_total(counts, list(G), [F.col("count").desc(), F.col("reason").asc()], F.lit(1), "position")
    return placed.withColumn("position", F.col("position").cast("int"))


# Reference SQL (DuckDB) over the report views.

HOLD_ATTRIBUTION_SQL = CLEAN_REPORT_ROWS_SQL + "SELECT row_no, month, emp_key, site, status FROM h_attr"

HOLD_SUMMARY_SQL = CLEAN_REPORT_ROWS_SQL + "SELECT site, month, count(*)::BIGINT AS holds FROM h GROUP BY ALL"

HOLD_BY_EMPLOYEE_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + f""", e AS (SELECT site, month, emp_key, {sql_strip('arg_min(employee, row_no)')} AS name, count(*)::BIGINT AS holds
       FROM h GROUP BY site, month, emp_key)
SELECT *, row_number() OVER (PARTITION BY site, month ORDER BY holds DESC, emp_key)::INTEGER AS position FROM e"""
)

HOLD_REASONS_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + """, e AS (SELECT site, month, coalesce(reason, 'Unspecified') AS reason, count(*)::BIGINT AS count FROM h GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY site, month ORDER BY count DESC, reason)::INTEGER AS position FROM e"""
)
