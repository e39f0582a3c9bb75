"""Monthly refresh jobs: landed reports to stored per-hospital, per-month KPI tables.

Every domain job follows the same steps:

1. clean, route and attribute the landed rows, keep only the winning file per
   (site, month), and stage the result as Parquet in the run's work folder
   (the parse happens once; later steps read the staged table, and a failed
   run is retried from stored files, not from lineage);
2. aggregate the summary and detail tables from the staged rows;
3. merge into the store: each computed (site, month) partition replaces the
   stored one whole (dynamic partition overwrite), others stay untouched.
   Detail tables are written before the summary and every row carries the
   run id; readers keep detail rows whose (site, month, run_id) matches the
   summary, so a restated month never shows detail rows of an older run;
4. densify: every hospital times every stored month of the domain, zeros for
   counts and rates where a pair has no data (stock counts stay null).

Rerunning a job over the same landed data rewrites the same partitions with
the same values, so a run stopped halfway is repaired by running it again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.operators import calendar
from rxpulse.operators import cleaning as clean_ops
from rxpulse.operators import dispensing as disp
from rxpulse.operators import holds as hold_ops
from rxpulse.operators import prescriptions as rx_ops
from rxpulse.operators import stat as stat_ops
from rxpulse.session import is_missing, run_folder, stage_once
from rxpulse.sources.tables import ReportTables, open_tables

G = ["site", "month"]

# Summary columns of each domain and the value a densified gap gets.
SUMMARY_COLUMNS = {
    "dispensing": {"patients": 0, "orders": 0, "dispensed": 0, "not_dispensed": 0, "completion": 0.0},
    "stat": {"orders": 0, "within": 0, "over": 0, "compliance": 0.0},
    "hold": {"holds": 0},
    "rx": {
        "items": 0,
        "prescriptions": 0,
        "patients": 0,
        "mom": 0.0,
        "per1000": 0.0,
        "despite_availability": None,
        "due_to_unavailability": None,
        "inventory_matched_items": None,
        "inventory_unmatched_items": None,
    },
}
DETAIL_TABLES = {
    "dispensing": ("employees", "stores"),
    "stat": ("employees", "stores"),
    "hold": ("employees", "reasons"),
    "rx": ("physicians", "medications"),
}


def summary_schema(domain: str) -> str:
    """The measures of a domain's summary with their types."""
    return ", ".join(f"{name} {'double' if isinstance(gap, float) else 'bigint'}" for name, gap in SUMMARY_COLUMNS[domain].items())


class Store:
    """Stored KPI tables under one folder: ``<root>/<domain>/<table>``, partitioned by site and month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.written = {}  # schemas of this run's tables: Spark stores none for a table without rows

    def path(self, domain: str, table: str) -> str:
        return f"{self.root}/{domain}/{table}"

    def _read_raw(self, domain: str, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(domain, table))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None

    def write(self, domain: str, table: str, df: DataFrame, run_id: str) -> None:
        self.written[domain, table] = df.schema
        (
            df.withColumn("run_id", F.lit(run_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*G)
            .parquet(self.path(domain, table))
        )

    def summary(self, domain: str) -> DataFrame | None:
        return self._read_raw(domain, "summary")

    def table(self, domain: str, table: str) -> DataFrame | None:
        """A stored table; detail rows only where they belong to the summary's run of their partition."""
        df = self._read_raw(domain, table)
        if df is None and table == "summary":
            return self.spark.createDataFrame([], f"site string, month string, {summary_schema(domain)}")
        if df is None:
            schema = self.written.get((domain, table))
            return None if schema is None else self.spark.createDataFrame([], schema)
        if table == "summary":
            return df.drop("run_id")
        summary = self.summary(domain)
        if summary is None:
            return None
        return df.join(summary.select(*G, "run_id"), [*G, "run_id"], "left_semi").drop("run_id")


def _stage(spark: SparkSession, df: DataFrame, work: str, name: str) -> DataFrame:
    path = f"{work}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def result_tables(
    domain: str, rows: DataFrame, med_map: DataFrame | None = None, stock: DataFrame | None = None, settings: KpiSettings = DEFAULT
) -> dict[str, DataFrame]:
    """Detail tables and then the summary of a domain's counted rows; prescriptions need the medication map and stock."""
    if domain == "dispensing":
        return {
            "employees": disp.dispensing_by_employee(rows, settings),
            "stores": disp.dispensing_by_store(rows),
            "summary": disp.dispensing_summary(rows),
        }
    if domain == "stat":
        return {
            "employees": stat_ops.stat_by_employee(rows, settings),
            "stores": stat_ops.stat_by_store(rows),
            "summary": stat_ops.stat_summary(rows, settings),
        }
    if domain == "hold":
        return {
            "employees": hold_ops.hold_by_employee(rows),
            "reasons": hold_ops.hold_reasons(rows, settings),
            "summary": hold_ops.hold_summary(rows),
        }
    counts = rx_ops.rx_summary(rows).withColumn("mom", F.lit(0.0)).withColumn("per1000", F.lit(0.0))
    return {
        "physicians": rx_ops.top_physicians(rows, settings),
        "medications": rx_ops.top_medications(rows, settings),
        "summary": counts.join(rx_ops.rx_availability(rx_ops.match_inventory(rows, med_map, stock)), G),
    }


def _merge(
    store: Store, domain: str, rows: DataFrame, run_id: str, med_map: DataFrame | None = None, stock: DataFrame | None = None,
    settings: KpiSettings = DEFAULT,
) -> None:
    """Write the result tables of the counted rows, the summary last."""
    for table, df in result_tables(domain, rows, med_map, stock, settings).items():
        store.write(domain, table, df, run_id)


def densified_summary(store: Store, domain: str, settings: KpiSettings = DEFAULT, axis: DataFrame | None = None) -> DataFrame:
    """The stored summary on the full grid of hospitals and months (the domain's own months by default)."""
    summary = store.table(domain, "summary")
    if axis is None:
        axis = summary.select("month").distinct()
    grid = calendar.site_month_grid(axis.select("month"), settings)
    filled = grid.join(summary, G, "left")
    cols = []
    for name, gap in SUMMARY_COLUMNS[domain].items():
        c = F.col(name)
        cols.append((F.coalesce(c, F.lit(gap)) if gap is not None else c).alias(name))
    return filled.select(*G, *cols)


# Domain jobs -------------------------------------------------------------------


def run_dispensing(spark, tables: ReportTables, store: Store, work: str, run_id: str, settings=DEFAULT) -> None:
    merge_dispensing(spark, tables.dispensing, store, work, run_id, settings)


def merge_dispensing(spark, reports: DataFrame, store: Store, work: str, run_id: str, settings=DEFAULT) -> None:
    """Summary, employees and stores of the given report rows into the store; their months are replaced whole."""
    lines = clean_ops.dispensing_rows(reports, settings)
    grains = _stage(spark, disp.dispensing_grain(lines, "source_file"), work, "dispensing_grain")
    _merge(store, "dispensing", clean_ops.of_winning_files(grains, clean_ops.file_candidates(grains)), run_id, settings=settings)


def run_stat(spark, tables: ReportTables, store: Store, work: str, run_id: str, settings=DEFAULT) -> None:
    _merge(store, "stat", stat_ops.counted_stat_rows(tables.stat, settings), run_id, settings=settings)


def stored_roster(store: Store) -> DataFrame:
    """Roster from all stored dispensing employees (every month), after dispensing has been merged."""
    employees = store.table("dispensing", "employees")
    return employees.where(F.col("emp_key") != "").select("site", "emp_key").distinct()


def run_hold(spark, tables: ReportTables, store: Store, work: str, run_id: str, roster: DataFrame, settings=DEFAULT) -> None:
    rows = hold_ops.counted_holds(clean_ops.hold_rows(tables.hold, settings), roster)
    _merge(store, "hold", rows, run_id, settings=settings)


def run_rx(
    spark,
    tables: ReportTables,
    store: Store,
    work: str,
    run_id: str,
    stock: DataFrame,
    med_map: DataFrame,
    settings=DEFAULT,
) -> None:
    """Prescriptions; ``stock`` and ``med_map`` are the snapshot this run applies to every month it computes."""
    rows = rx_ops.counted_rx(clean_ops.rx_rows(tables.rx, settings), tables.physician_rules, settings)
    _merge(store, "rx", rows, run_id, med_map, stock, settings)


def _job(spark: SparkSession, folder: str, store_root: str | None):
    tables = open_tables(spark, folder)
    root = store_root or run_folder(spark, "store")
    store = Store(spark, root)
    run_id = uuid.uuid4().hex
    work = f"{root}/_work/{run_id}"
    return tables, store, work, run_id


def dispensing_refresh(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, store_root: str | None = None) -> DataFrame:
    """Dispensing job into the store (a fresh one by default); returns the densified stored summary."""
    tables, store, work, run_id = _job(spark, folder, store_root)
    run_dispensing(spark, tables, store, work, run_id, settings)
    return densified_summary(store, "dispensing", settings)


def stat_refresh(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, store_root: str | None = None) -> DataFrame:
    """STAT job into the store; returns the densified stored summary."""
    tables, store, work, run_id = _job(spark, folder, store_root)
    run_stat(spark, tables, store, work, run_id, settings)
    return densified_summary(store, "stat", settings)


def hold_refresh(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, store_root: str | None = None) -> DataFrame:
    """Hold job: dispensing is merged first, then holds are attributed through the stored roster."""
    tables, store, work, run_id = _job(spark, folder, store_root)
    run_dispensing(spark, tables, store, work, run_id, settings)
    run_hold(spark, tables, store, work, run_id, stored_roster(store), settings)
    return densified_summary(store, "hold", settings)


def rx_refresh(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, store_root: str | None = None) -> DataFrame:
    """Prescription job with the folder's stock snapshot and medication map; returns the densified summary."""
    tables, store, work, run_id = _job(spark, folder, store_root)
    run_rx(spark, tables, store, work, run_id, tables.stock_levels, tables.med_map, settings)
    return densified_summary(store, "rx", settings)


def run_monthly(
    spark: SparkSession, folder: str, store_root: str, settings: KpiSettings = DEFAULT, tables: ReportTables | None = None
) -> Store:
    """All four domains in dependency order (dispensing before holds) into ``store_root``; ``tables`` may replace the folder's."""
    own, store, work, run_id = _job(spark, folder, store_root)
    tables = tables or own
    run_dispensing(spark, tables, store, work, run_id, settings)
    run_stat(spark, tables, store, work, run_id, settings)
    run_hold(spark, tables, store, work, run_id, stored_roster(store), settings)
    run_rx(spark, tables, store, work, run_id, tables.stock_levels, tables.med_map, settings)
    return store


def store_month_axis(store: Store) -> DataFrame:
    return calendar.month_axis([store.table(d, "summary") for d in SUMMARY_COLUMNS])


def stored_rows(store: Store) -> DataFrame:
    """Every row of every stored table as text, with its partition; run ids are left out."""
    parts = []
    for domain, details in DETAIL_TABLES.items():
        for name in ("summary", *details):
            table = store.table(domain, name)
            if table is not None:
                row = F.to_json(F.struct(*sorted(table.columns)), {"ignoreNullFields": "false"})
                parts.append(table.select(F.lit(domain).alias("domain"), *G, F.lit(name).alias("table"), row.alias("row")))
    return reduce(DataFrame.unionByName, parts)


def partition_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per stored partition, its rows before and how many rows of either side the other lacks."""
    both = before.withColumn("n", F.lit(1)).unionByName(after.withColumn("n", F.lit(-1)))
    return (
        both.groupBy("domain", *G, "table", "row")
        .agg(F.count_if(F.col("n") == 1).alias("stored"), F.abs(F.sum("n")).alias("changed"))
        .groupBy("domain", *G)
        .agg(F.sum("stored").alias("stored_rows"), F.sum("changed").alias("changed_rows"))
    )


def refresh_rerun_equivalence(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Whether a second refresh over the same reports changes any stored partition; a correct one changes none."""
    root = run_folder(spark, "rerun")
    first = stage_once(stored_rows(run_monthly(spark, folder, root, settings)), "rerun-before")
    return partition_changes(first, stored_rows(run_monthly(spark, folder, root, settings)))
