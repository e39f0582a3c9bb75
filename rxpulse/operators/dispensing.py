"""Dispensing KPIs: completion per hospital-month, per employee and per store.

An order's status is that of its *first* reported row (least ``row_no``), not
"any row dispensed". Distinct counts treat a null id as one value.

Plan shape: the winner-filtered lines are first reduced to one row per
(site, month, emp_key, order_id, patient_id, store) carrying the first row
number, its status and the raw employee spelling. That grain is about one row
per order (lines of one order share patient, employee and store), so it is the
only aggregation that reads raw lines; the summary, employee and store tables
are aggregates of it, and Spark reuses its shuffle when they are computed in
one plan. Every shuffle key includes a high-cardinality column (order, patient
or employee) or is a partial aggregate, so a hot employee or a hot month never
lands in one task. Windows run only on employee-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.functions import count_true, distinct_with_null, r1, strip_ws
from rxpulse.operators.cleaning import (
    CLEAN_REPORT_ROWS_SQL,
    dispensing_rows,
    first_value,
    keep_winning_files,
    sql_distinct_with_null,
    sql_r1,
    sql_strip,
)

G = ("site", "month")


def counted_dispensing_rows(raw: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Routed dispensing lines with a readable month, winning file only."""
    return keep_winning_files(dispensing_rows(raw, settings))


def dispensing_grain(rows: DataFrame, *more: str) -> DataFrame:
    """One row per (site, month, emp_key, order_id, patient_id, store, raw spelling) with its first row.

    The raw employee spelling is a grouping key rather than a ``min_by``
    value: aggregation buffers then hold only a number and a flag, so this
    aggregate over every line is hash-based with a map-side partial. Spelling
    variants of one employee on one order are rare, so the grain stays about
    one row per order; every consumer regroups it by its own keys. ``more``
    names further keys, and ``rows`` counts the lines behind each row.
    """
    return (
        rows.groupBy(*G, *more, "emp_key", "order_id", "patient_id", "store", "employee")
        .agg(
            F.min("row_no").alias("first_row"),
            F.min_by("is_dispensed", "row_no").alias("first_dispensed"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumnRenamed("employee", "first_employee")
    )


def order_first_status(rows: DataFrame) -> DataFrame:
    """Per (site, month, order_id): the dispensed flag of the order's least-row_no row and its row count."""
    return rows.groupBy(*G, "order_id").agg(
        F.min_by("is_dispensed", "row_no").alias("is_dispensed"),
        F.count(F.lit(1)).alias("rows"),
    )


def _completion(dispensed: str = "dispensed", orders: str = "orders"):
    return F.coalesce(r1(F.try_divide(F.lit(100.0) * F.col(dispensed), F.col(orders))), F.lit(0.0))


def _tagged(kind: str, key: str, flag: str | None = None):
    return F.struct(
        F.lit(kind).alias("kind"),
        F.col(key).alias("key"),
        (F.col(flag) if flag else F.lit(None).cast("boolean")).alias("flag"),
    )


def dispensing_summary(grain: DataFrame) -> DataFrame:
    """Per (site, month): distinct patients and orders, first-row dispensed orders, completion.

    Orders and patients are counted in one aggregation chain: each grain row is
    exploded into an order key and a patient key, tagged by kind, so one
    shuffle on (site, month, kind, key) yields both distinct counts. A null id
    is its own group, so it counts as one value.
    """
    keyed = grain.select(
        *G,
        "first_row",
        F.explode(F.array(_tagged("o", "order_id", "first_dispensed"), _tagged("p", "patient_id"))).alias("k"),
    ).select(*G, "first_row", "k.kind", "k.key", "k.flag")
    per_key = keyed.groupBy(*G, "kind", "key").agg(F.min_by("flag", "first_row").alias("d"))
    return (
        per_key.groupBy(*G)
        .agg(
            count_true(F.col("kind") == "p").alias("patients"),
            count_true(F.col("kind") == "o").alias("orders"),
            count_true((F.col("kind") == "o") & F.col("d")).alias("dispensed"),
        )
        .withColumn("not_dispensed", F.greatest(F.lit(0).cast("bigint"), F.col("orders") - F.col("dispensed")))
        .withColumn("completion", _completion())
        .select(*G, "patients", "orders", "dispensed", "not_dispensed", "completion")
    )


def employee_orders(grain: DataFrame) -> DataFrame:
    """(site, month, emp_key) -> distinct orders and first-row dispensed orders, named staff only."""
    return (
        grain.where(F.col("emp_key") != "")
        .groupBy(*G, "emp_key", "order_id")
        .agg(F.min_by("first_dispensed", "first_row").alias("d"))
        .groupBy(*G, "emp_key")
        .agg(F.count(F.lit(1)).alias("orders"), count_true(F.col("d")).alias("dispensed"))
    )


def employee_measures(grain: DataFrame) -> DataFrame:
    """(site, month, emp_key) -> orders, dispensed, patients, store_count and raw first name.

    One chain: grain rows of named staff are exploded into order, patient and
    store keys; one shuffle on (site, month, emp_key, kind, key) dedupes them
    and a partial aggregate per employee counts them. A hot employee (an
    automated cabinet dispensing a tenth of all orders) is spread over the
    key column and reduced map-side before its single output row. The first
    spelling comes from distinct spellings only and joins on the employee key
    both sides are already partitioned by.
    """
    named = grain.where(F.col("emp_key") != "")
    keyed = named.select(
        *G,
        "emp_key",
        "first_row",
        F.explode(
            F.array(
                _tagged("o", "order_id", "first_dispensed"),
                _tagged("p", "patient_id"),
                _tagged("s", "store"),
            )
        ).alias("k"),
    ).select(*G, "emp_key", "first_row", "k.kind", "k.key", "k.flag")
    per_key = keyed.groupBy(*G, "emp_key", "kind", "key").agg(F.min_by("flag", "first_row").alias("d"))
    measures = per_key.groupBy(*G, "emp_key").agg(
        count_true(F.col("kind") == "o").alias("orders"),
        count_true((F.col("kind") == "o") & F.col("d")).alias("dispensed"),
        count_true(F.col("kind") == "p").alias("patients"),
        count_true(F.col("kind") == "s").alias("store_count"),
    )
    names = first_value(named, (*G, "emp_key"), "first_employee", "first_row", "raw_name")
    return measures.join(names, [*G, "emp_key"])


def dispensing_by_employee(grain: DataFrame, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Leaderboard per (site, month): completion, workload index, performance index, position.

    The windows run over employee-level rows only (one row per employee and
    month), never over raw lines.
    """
    month_window = Window.partitionBy(*G)
    rank_window = Window.partitionBy(*G).orderBy(
        F.col("performance_index").desc(), F.col("orders").desc(), F.col("emp_key").asc()
    )
    return (
        employee_measures(grain)
        .withColumn("name", strip_ws(F.col("raw_name")))
        .withColumn("not_dispensed", F.greatest(F.lit(0).cast("bigint"), F.col("orders") - F.col("dispensed")))
        .withColumn("completion", _completion())
        .withColumn(
            "workload_index",
            F.coalesce(
                r1(F.try_divide(F.lit(100.0) * F.col("orders"), F.max("orders").over(month_window))), F.lit(0.0)
            ),
        )
        .withColumn(
            "performance_index",
            r1(
                F.lit(settings.completion_weight) * F.col("completion")
                + F.lit(settings.workload_weight) * F.col("workload_index")
            ),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .select(
            *G,
            "emp_key",
            "name",
            "patients",
            "orders",
            "dispensed",
            "not_dispensed",
            "completion",
            "store_count",
            "workload_index",
            "performance_index",
            "position",
        )
    )


def dispensing_by_store(grain: DataFrame) -> DataFrame:
    named = grain.where(F.col("emp_key") != "")
    per_store = named.groupBy(*G, "emp_key", "store").agg(
        distinct_with_null(F.col("order_id")).alias("orders"),
        distinct_with_null(F.col("patient_id")).alias("patients"),
    )
    totals = employee_orders(grain).select(*G, "emp_key", F.col("orders").alias("emp_orders"))
    return (
        per_store.join(totals, [*G, "emp_key"])
        .withColumn(
            "share",
            F.coalesce(r1(F.try_divide(F.lit(100.0) * F.col("orders"), F.col("emp_orders"))), F.lit(0.0)),
        )
        .select(*G, "emp_key", "store", "orders", "patients", "share")
    )


def staff_roster(grain: DataFrame) -> DataFrame:
    """Distinct (site, emp_key) of named staff in counted dispensing rows, over all months."""
    return grain.where(F.col("emp_key") != "").select("site", "emp_key").distinct()


def roster_overlap(roster: DataFrame) -> DataFrame:
    """Per rostered employee: which rosters hold them ('<SITE> only' or 'both') and how many."""
    return (
        roster.groupBy("emp_key")
        .agg(F.count(F.lit(1)).cast("int").alias("sites"), F.min("site").alias("one_site"))
        .select(
            "emp_key",
            F.when(F.col("sites") == 1, F.concat(F.col("one_site"), F.lit(" only")))
            .otherwise(F.lit("both"))
            .alias("membership"),
            "sites",
        )
    )


# Reference SQL (DuckDB) over the report views.

DISPENSING_SUMMARY_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + f""",
o AS (SELECT site, month, order_id, arg_min(is_dispensed, row_no) AS d FROM d GROUP BY ALL),
oc AS (SELECT site, month, count(*)::BIGINT AS orders, count(*) FILTER (WHERE d)::BIGINT AS dispensed FROM o GROUP BY ALL),
pc AS (SELECT site, month, {sql_distinct_with_null('patient_id')} AS patients FROM d GROUP BY ALL)
SELECT site, month, patients, orders, dispensed, greatest(0, orders - dispensed)::BIGINT AS not_dispensed,
       {sql_r1('100.0::DOUBLE * dispensed / orders')} AS completion
FROM pc JOIN oc USING (site, month)
"""
)

DISPENSING_BY_EMPLOYEE_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + f""",
n AS (SELECT * FROM d WHERE emp_key <> ''),
o AS (SELECT site, month, emp_key, order_id, arg_min(is_dispensed, row_no) AS dd FROM n GROUP BY ALL),
oc AS (SELECT site, month, emp_key, count(*)::BIGINT AS orders, count(*) FILTER (WHERE dd)::BIGINT AS dispensed
       FROM o GROUP BY ALL),
pc AS (SELECT site, month, emp_key, {sql_strip('arg_min(employee, row_no)')} AS name,
              {sql_distinct_with_null('patient_id')} AS patients, {sql_distinct_with_null('store')} AS store_count
       FROM n GROUP BY ALL),
e AS (
  SELECT site, month, emp_key, name, patients, orders, dispensed, greatest(0, orders - dispensed)::BIGINT AS not_dispensed,
         {sql_r1('100.0::DOUBLE * dispensed / orders')} AS completion, store_count,
         {sql_r1('100.0::DOUBLE * orders / max(orders) OVER (PARTITION BY site, month)')} AS workload_index
  FROM pc JOIN oc USING (site, month, emp_key)
),
p AS (SELECT *, {sql_r1('0.6 * completion + 0.4 * workload_index')} AS performance_index FROM e)
SELECT *, row_number() OVER (PARTITION BY site, month ORDER BY performance_index DESC, orders DESC, emp_key)::INTEGER
       AS position
FROM p
"""
)

DISPENSING_BY_STORE_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + f""",
n AS (SELECT * FROM d WHERE emp_key <> ''),
eo AS (SELECT site, month, emp_key, count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS emp_orders
       FROM n GROUP BY ALL),
st AS (SELECT site, month, emp_key, store, {sql_distinct_with_null('order_id')} AS orders,
              {sql_distinct_with_null('patient_id')} AS patients FROM n GROUP BY ALL)
SELECT site, month, emp_key, store, orders, patients, {sql_r1('100.0::DOUBLE * orders / emp_orders')} AS share
FROM st JOIN eo USING (site, month, emp_key)
"""
)

STAFF_ROSTER_SQL = CLEAN_REPORT_ROWS_SQL + "SELECT site, emp_key FROM roster"

ROSTER_OVERLAP_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + """SELECT emp_key, CASE WHEN sites = 1 THEN one_site || ' only' ELSE 'both' END AS membership,
       sites::INTEGER AS sites FROM roster_sites"""
)

ORDER_FIRST_STATUS_SQL = (
    CLEAN_REPORT_ROWS_SQL
    + """SELECT site, month, order_id, arg_min(is_dispensed, row_no) AS is_dispensed, count(*)::BIGINT AS rows
FROM d_all GROUP BY ALL"""
)
