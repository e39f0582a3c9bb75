"""Prescription (Wasfaty) KPIs: items per hospital-month, stock availability and top lists.

Prescriptions carry no hospital: a physician rule sends an item to a hospital,
optionally only when its medication type contains a text (``CHRON`` matches
``Non-chronic`` too: a substring test, kept on purpose); every other item,
including a null physician, goes to the default hospital.

Each item is matched to the stock snapshot through the medication map: the
normalised medication gives a code (last map row wins), and the code must be
present in the snapshot (last stock row wins). The snapshot is an explicit
input, so rerunning old months with today's stock is a caller's decision.

Plan shape: rules, map and snapshot are lookups bounded by the formulary and
physician list, not by prescription volume; they are reduced to one row per
key before the joins so the item count never changes, and adaptive execution
broadcasts them. Top lists count per (site, month, name) first and rank only
those aggregated rows (Spark inserts a per-partition group limit before the
window's shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.functions import count_true, distinct_with_null, normalize_key, read_number, strip_ws
from rxpulse.operators.cleaning import (
    CLEAN_REPORT_ROWS_SQL,
    keep_winning_files,
    sql_distinct_with_null,
    sql_key,
)

G = ("site", "month")


def physician_rules(rules: DataFrame) -> DataFrame:
    """One rule per normalised physician key: (physician_key, rule_site, type_contains)."""
    return (
        rules.select(
            normalize_key(F.col("physician_key")).alias("physician_key"),
            F.col("site").alias("rule_site"),
            "type_contains",
        )
        .groupBy("physician_key")
        .agg(F.min("rule_site").alias("rule_site"), F.min("type_contains").alias("type_contains"))
    )


def attribute_rx(items: DataFrame, rules: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Add ``site`` to every item from the physician rules and the default hospital."""
    keyed = items.withColumn("physician_key", normalize_key(F.col("physician")))
    joined = keyed.join(physician_rules(rules), "physician_key", "left")
    type_key = normalize_key(F.col("medication_type"))
    site = (
        F.when(F.col("rule_site").isNull(), F.lit(settings.default_rx_site))
        .when(F.col("type_contains").isNull(), F.col("rule_site"))
        .when(F.instr(type_key, F.col("type_contains")) > 0, F.col("rule_site"))
        .otherwise(F.lit(settings.default_rx_site))
    )
    return joined.withColumn("site", site).drop("rule_site", "type_contains")


def counted_rx(items: DataFrame, rules: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    return keep_winning_files(attribute_rx(items, rules, settings))


def quantity(c: str) -> Column:
    """A quantity cell as a double; what is no finite number counts as 0."""
    v = read_number(strip_ws(F.col(c)))
    return F.when(F.abs(v) <= F.lit(1.7976931348623157e308), v).otherwise(F.lit(0.0))


def current_stock(stock: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per trimmed stock code, the greatest row_no winning; quantities parsed leniently.

    ``by`` names columns that tell snapshots apart, each of which has its own row per code.
    """
    latest = (
        stock.withColumn("code", strip_ws(F.col("code")))
        .where(F.col("code").isNotNull() & (F.col("code") != ""))
        .groupBy(*by, "code")
        .agg(F.max_by(F.struct("lc_qty", "mosool_qty"), "row_no").alias("w"))
    )
    return latest.select(
        *by, "code", quantity("w.lc_qty").alias("lc_qty"), quantity("w.mosool_qty").alias("mosool_qty")
    ).withColumn("available", (F.col("lc_qty") + F.col("mosool_qty")) > 0)


def current_med_map(med_map: DataFrame) -> DataFrame:
    """One code per normalised medication, the greatest row_no winning even when its code is empty."""
    return (
        med_map.withColumn("med_key", normalize_key(F.col("medication")))
        .groupBy("med_key")
        .agg(F.max_by(strip_ws(F.col("code")), "row_no").alias("code"))
    )


def match_inventory(items: DataFrame, med_map: DataFrame, stock: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``code``, ``matched`` and ``available`` to every item; the row count is unchanged.

    With several snapshots in ``stock``, the columns ``by`` of an item name the one that counts for it.
    """
    mapped = items.withColumn("med_key", normalize_key(F.col("medication"))).join(
        current_med_map(med_map), "med_key", "left"
    )
    keys = [*by, "code"]
    snapshot = current_stock(stock, by).select(*[F.col(c).alias(f"stock_{c}") for c in keys], F.col("available").alias("in_stock"))
    joined = mapped.join(snapshot, [mapped[c] == snapshot[f"stock_{c}"] for c in keys], "left")
    matched = F.col("code").isNotNull() & (F.col("code") != "") & F.col("stock_code").isNotNull()
    return (
        joined.withColumn("matched", F.coalesce(matched, F.lit(False)))
        .withColumn("available", F.when(F.col("matched"), F.col("in_stock")))
        .drop(*[f"stock_{c}" for c in keys], "in_stock")
    )


def rx_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*G).agg(
        F.count(F.lit(1)).alias("items"),
        distinct_with_null(F.col("encounter_id")).alias("prescriptions"),
        distinct_with_null(F.col("patient_id")).alias("patients"),
    )


def rx_availability(matched_rows: DataFrame) -> DataFrame:
    """Stock counts per (site, month); all four are null when no item matched."""
    m, a = F.col("matched"), F.col("available")
    agg = matched_rows.groupBy(*G).agg(
        count_true(m & a).alias("despite_availability"),
        count_true(m & ~a).alias("due_to_unavailability"),
        count_true(m).alias("inventory_matched_items"),
        count_true(~m).alias("inventory_unmatched_items"),
    )
    cols = ["despite_availability", "due_to_unavailability", "inventory_matched_items", "inventory_unmatched_items"]
    return agg.select(*G, *[F.when(F.col("inventory_matched_items") > 0, F.col(c)).alias(c) for c in cols])


def top_names(rows: DataFrame, column: str, k: int, settings: KpiSettings = DEFAULT) -> DataFrame:
    """The k most frequent raw values of ``column`` per (site, month): count desc, then name asc."""
    w = Window.partitionBy(*G).orderBy(F.col("count").desc(), F.col("name").asc())
    return (
        rows.withColumn("name", F.coalesce(F.col(column), F.lit(settings.unknown_name)))
        .groupBy(*G, "name")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select(*G, "position", "name", "count")
    )


def top_physicians(rows: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    return top_names(rows, "physician", settings.top_physicians, settings)


def top_medications(rows: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    return top_names(rows, "medication", settings.top_medications, settings)


# Reference SQL (DuckDB) over the report views.

RX_SUMMARY_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + f"""SELECT site, month, count(*)::BIGINT AS items, {sql_distinct_with_null('encounter_id')} AS prescriptions,
       {sql_distinct_with_null('patient_id')} AS patients FROM r GROUP BY ALL"""
)

RX_AVAILABILITY_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + """, a AS (SELECT site, month, count(*) FILTER (WHERE matched AND available)::BIGINT AS despite_availability,
       count(*) FILTER (WHERE matched AND NOT available)::BIGINT AS due_to_unavailability,
       count(*) FILTER (WHERE matched)::BIGINT AS inventory_matched_items,
       count(*) FILTER (WHERE NOT matched)::BIGINT AS inventory_unmatched_items FROM r_match GROUP BY ALL)
SELECT site, month,
  CASE WHEN inventory_matched_items > 0 THEN despite_availability END AS despite_availability,
  CASE WHEN inventory_matched_items > 0 THEN due_to_unavailability END AS due_to_unavailability,
  CASE WHEN inventory_matched_items > 0 THEN inventory_matched_items END AS inventory_matched_items,
  CASE WHEN inventory_matched_items > 0 THEN inventory_unmatched_items END AS inventory_unmatched_items
FROM a"""
)


def _top_sql(column: str, k: int) -> str:
    return (
        CLEAN_REPORT_ROWS_SQL
        + f""", c AS (SELECT site, month, coalesce({column}, 'Unknown') AS name, count(*)::BIGINT AS count FROM r GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site, month ORDER BY count DESC, name)::INTEGER AS position FROM c)
SELECT site, month, position, name, count FROM ranked WHERE position <= {k}"""
    )


TOP_PHYSICIANS_SQL = _top_sql("physician", 30)
TOP_MEDICATIONS_SQL = _top_sql("medication", 50)

RX_SITE_ATTRIBUTION_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + f"""SELECT row_no, CASE WHEN rules.pkey IS NULL THEN 'WVH' WHEN rules.type_contains IS NULL THEN rules.rule_site
  WHEN contains({sql_key('medication_type')}, rules.type_contains) THEN rules.rule_site ELSE 'WVH' END AS site
FROM rx_items LEFT JOIN rules ON {sql_key('physician')} = rules.pkey"""
)

RX_INVENTORY_MATCH_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + f"""SELECT row_no, cur_map.code AS code,
       (cur_map.code IS NOT NULL AND cur_map.code <> '' AND cur_stock.code IS NOT NULL) AS matched,
       CASE WHEN cur_map.code IS NOT NULL AND cur_map.code <> '' AND cur_stock.code IS NOT NULL
            THEN cur_stock.available END AS available
FROM rx_items LEFT JOIN cur_map ON {sql_key('medication')} = cur_map.med_key
LEFT JOIN cur_stock ON cur_map.code = cur_stock.code"""
)

CURRENT_STOCK_SQL = CLEAN_REPORT_ROWS_SQL + "SELECT code, lc AS lc_qty, mo AS mosool_qty, available FROM cur_stock"

CURRENT_MED_MAP_SQL = CLEAN_REPORT_ROWS_SQL + "SELECT med_key, code FROM cur_map"
