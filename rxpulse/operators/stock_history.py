"""Stock over time: availability as it was in each month, and the outages of each code.

A snapshot is all stock rows of one day. Reports over past months use the
snapshot of their time, so a later one never changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.functions import distinct_with_null, event_date, is_dispensed, month_of_timestamp, normalize_key
from rxpulse.operators.cleaning import CLEAN_REPORT_ROWS_SQL, sql_dispensed, sql_key, sql_strip, sql_time
from rxpulse.operators.prescriptions import current_med_map, current_stock, match_inventory, quantity, rx_availability

DAY = "snapshot_date"


def with_snapshot_date(history: DataFrame) -> DataFrame:
    return history.withColumn(DAY, F.to_date("snapshot_at")).where(F.col(DAY).isNotNull())


def snapshot_of_month(history: DataFrame, months: DataFrame) -> DataFrame:
    """The last snapshot up to the end of each month, null before the first one.

    The window has no key, but one row per month only.
    """
    last = history.groupBy(month_of_timestamp(F.col(DAY)).alias("month")).agg(F.max(DAY).alias(DAY))
    known = months.select("month").distinct().join(last, "month", "full")
    return known.withColumn(DAY, F.max(DAY).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)))


def historic_availability(items: DataFrame, med_map: DataFrame, history: DataFrame) -> DataFrame:
    """Stock counts per (site, month) of the counted ``items``, by the snapshot of that month."""
    history = with_snapshot_date(history)
    current = snapshot_of_month(history, items)
    dated = items.select("site", "month", "medication").join(current, "month")
    counts = rx_availability(match_inventory(dated, med_map, history, by=(DAY,)))
    return counts.join(current, "month").select("site", "month", DAY, *[c for c in counts.columns if c not in ("site", "month")])


def outages(history: DataFrame) -> DataFrame:
    """Each unbroken run of a code's snapshots without stock: code, started_on, ended_on (null if it lasts), snapshots."""
    in_order = Window.partitionBy("code").orderBy(DAY)
    return (
        current_stock(with_snapshot_date(history), by=(DAY,))
        .withColumn("next", F.lead(DAY).over(in_order))
        .withColumn("refills", F.count_if("available").over(in_order))
        .where("not available")
        .groupBy("code", "refills")
        .agg(F.min(DAY).alias("started_on"), F.max_by("next", DAY).alias("ended_on"), F.count(F.lit(1)).alias("snapshots"))
        .drop("refills")
    )


def stock_outages(history: DataFrame, items: DataFrame, med_map: DataFrame) -> DataFrame:
    """Outages with the distinct prescriptions and patients that asked for the code meanwhile."""
    runs = outages(history)
    asked = (
        items.select(
            normalize_key(F.col("medication")).alias("med_key"), event_date(F.col("event_time")).alias("day"), "encounter_id", "patient_id"
        )
        .where("day is not null")
        .distinct()
        .join(current_med_map(med_map), "med_key")
    )
    during = (F.col("day") >= F.col("started_on")) & (F.col("ended_on").isNull() | (F.col("day") < F.col("ended_on")))
    counts = (
        asked.join(runs.withColumnRenamed("code", "out_code"), (F.col("code") == F.col("out_code")) & during)
        .groupBy("code", "started_on")
        .agg(distinct_with_null(F.col("encounter_id")).alias("prescriptions"), distinct_with_null(F.col("patient_id")).alias("patients"))
    )
    return runs.join(counts, ["code", "started_on"], "left").select(
        "code", "started_on", "ended_on", "snapshots",
        F.coalesce("prescriptions", F.lit(0).cast("long")).alias("prescriptions"),
        F.coalesce("patients", F.lit(0).cast("long")).alias("patients"),
    )


def stock_cover(dispensing: DataFrame, med_map: DataFrame, stock: DataFrame, days: int = 90) -> DataFrame:
    """How long each code's stock lasts at the rate of the last ``days`` days, counted back from the latest dispensed line.

    Lines equal but for their row and file are one, so repeated rows and
    re-sent files change nothing. ``days_left`` is null for unused codes.
    """
    dated = dispensing.where(is_dispensed(F.col("status"))).withColumn("_day", event_date(F.col("event_time"))).where("_day IS NOT NULL")
    latest = dated.agg(F.max("_day")).first()[0]
    recent = dated.where(F.col("_day") > F.date_sub(F.lit(latest).cast("date"), days)).drop("row_no", "source_file").distinct()
    used = (
        recent.groupBy(normalize_key(F.col("item_description")).alias("med_key"))
        .agg(F.sum(F.greatest(quantity("quantity"), F.lit(0.0))).alias("used"))
        .join(current_med_map(med_map), "med_key")
        .groupBy("code")
        .agg(F.sum("used").alias("used"))
    )
    held = current_stock(stock).select("code", F.greatest(F.col("lc_qty") + F.col("mosool_qty"), F.lit(0.0)).alias("stock"))
    covered = held.join(used, "code", "left").withColumn("used", F.coalesce("used", F.lit(0.0)))
    return covered.select("code", "used", "stock", F.try_divide(days * F.col("stock"), F.col("used")).alias("days_left"))


# Reference SQL (DuckDB) over the report views.

_QUANTITY = f"TRY_CAST({sql_strip('quantity')} AS DOUBLE)"
STOCK_COVER_SQL = CLEAN_REPORT_ROWS_SQL + f""",
lines AS (
  SELECT * EXCLUDE (row_no, source_file), CAST({sql_time('event_time')} AS DATE) AS day
  FROM dispense_rows WHERE {sql_dispensed('status')}
),
recent AS (SELECT DISTINCT * FROM lines WHERE day > (SELECT max(day) FROM lines) - 90),
used AS (
  SELECT cur_map.code, sum(CASE WHEN isfinite({_QUANTITY}) THEN greatest({_QUANTITY}, 0) ELSE 0 END) AS used
  FROM recent JOIN cur_map ON cur_map.med_key = {sql_key('item_description')} GROUP BY 1
)
SELECT code, coalesce(used, 0.0) AS used, greatest(lc + mo, 0) AS stock,
       CASE WHEN used > 0 THEN 90 * greatest(lc + mo, 0) / used END AS days_left
FROM cur_stock LEFT JOIN used USING (code)
"""
