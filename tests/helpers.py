"""Building small report folders for hand-worked test cases."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import SparkSession

REPORT_COLUMNS = {
    "dispense_rows": [
        "row_no", "source_file", "event_time", "patient_id", "status", "order_id", "employee", "store",
        "item_description", "quantity", "location",
    ],
    "stat_orders": ["row_no", "source_file", "event_time", "order_id", "duration", "duration_kind", "store", "employee"],
    "hold_rows": ["row_no", "source_file", "event_time", "employee", "reason", "order_id"],
    "rx_items": [
        "row_no", "source_file", "event_time", "patient_id", "encounter_id", "physician", "medication",
        "medication_type",
    ],
    "stock_levels": ["row_no", "code", "medication_name", "lc_qty", "mosool_qty", "updated_at"],
    "med_map": ["row_no", "medication", "code"],
    "physician_rules": ["physician_key", "site", "type_contains"],
}


def write_table(spark: SparkSession, folder: str, name: str, rows: list[dict]) -> None:
    """Write ``rows`` (dicts; missing columns are null) as ``<folder>/<name>.parquet`` with the report schema."""
    cols = REPORT_COLUMNS[name]
    schema = ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in cols)
    data = [tuple(r.get(c) for c in cols) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet")
    )


def empty_reports(spark: SparkSession, folder: str, skip: tuple[str, ...] = ()) -> None:
    for name in REPORT_COLUMNS:
        if name not in skip:
            write_table(spark, folder, name, [])


REPORT_TABLES = (
    "dispense_rows",
    "stat_orders",
    "hold_rows",
    "rx_items",
    "stock_levels",
    "med_map",
    "physician_rules",
    "staff_directory",
    "manual_evals",
    "staff_activity",
    "mail_messages",
    "mail_blobs",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in REPORT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(folder)
    got = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in got), key=repr)


def assert_same(spark_df, folder: str, sql: str):
    cols = spark_df.columns
    left = rows_of(spark_df)
    right = sql_rows(folder, sql, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
