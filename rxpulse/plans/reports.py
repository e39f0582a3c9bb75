"""Audit, calendar and cross-domain reports over a folder of landed tables.

Like ``rxpulse.plans.kpis``, each function takes a session and the folder of
tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.operators import audits, calendar, lists, publication, stock_history, suggestions, workload
from rxpulse.operators import cleaning as clean_ops
from rxpulse.operators import dispensing as disp
from rxpulse.operators import holds as hold_ops
from rxpulse.operators import prescriptions as rx_ops
from rxpulse.operators import stat as stat_ops
from rxpulse.plans import kpis
from rxpulse.plans.landed import LandedReports
from rxpulse.session import run_folder, stage_once, stage_together
from rxpulse.sources.routing import route_report_files as route_files
from rxpulse.sources.tables import open_tables


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = open_tables(spark, folder)
    return {"dispensing": t.dispensing, "stat": t.stat, "hold": t.hold, "rx": t.rx}


def _kept(found: DataFrame, purpose: str, out: str | None, per_file: list[str]) -> DataFrame:
    """Write the rows for review under ``out`` (by default a fresh folder), with their number per file, and read them back."""
    root = out or run_folder(found.sparkSession, purpose)
    found.write.mode("overwrite").parquet(f"{root}/rows")
    rows = found.sparkSession.read.schema(found.schema).parquet(f"{root}/rows")
    if per_file:
        rows.groupBy(*per_file).count().write.mode("overwrite").parquet(f"{root}/files")
    return rows


def route_report_files(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Domain and hospital of every landed report file, decided by its name."""
    return route_files(list(_raw(spark, folder).values()), settings)


def event_month_counts(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Rows per report table and event month, unreadable times apart."""
    return clean_ops.event_month_counts(_raw(spark, folder))


def dispensed_status_flags(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Each raw dispensing status, whether it counts as dispensed, and its rows."""
    return audits.dispensed_status_flags(open_tables(spark, folder).dispensing)


def employee_name_variants(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Raw spellings behind each employee key across dispensing, STAT and hold reports."""
    raw = _raw(spark, folder)
    return audits.employee_name_variants([raw["dispensing"], raw["stat"], raw["hold"]])


def employee_display_names(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Name shown per domain, hospital, month and employee key: the first raw spelling."""
    raw = _raw(spark, folder)
    return audits.employee_display_names(
        {
            "dispensing": clean_ops.dispensing_rows(raw["dispensing"], settings),
            "stat": clean_ops.stat_rows(raw["stat"], settings),
        }
    )


def duplicate_report_rows(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, out: str | None = None) -> DataFrame:
    """Report rows exported more than once within one file; the list and its counts per file are written."""
    return _kept(audits.duplicate_report_rows(_raw(spark, folder)), "repeated-rows", out, ["domain", "source_file"])


def resent_files(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Workbooks re-sent under a copy name, and whether each copy equals its original."""
    return audits.resent_files(_raw(spark, folder))


def late_month_rows(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Rows whose event month differs from their file's export month."""
    return audits.late_month_rows(_raw(spark, folder))


def report_row_quarantine(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, out: str | None = None) -> DataFrame:
    """Report rows the KPI jobs cannot use, with the reason, written to a quarantine table with counts per file."""
    return _kept(audits.report_row_quarantine(_raw(spark, folder), settings), "quarantine", out, ["domain", "source_file", "reason"])


def latest_file_per_partition(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Winning file per domain, hospital and month, with kept and dropped rows."""
    return audits.latest_file_per_partition(LandedReports(spark, folder, settings).files())


def late_file_losses(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Records that some file reports for a month but the winning file does not."""
    reports = LandedReports(spark, folder, settings)
    candidates = {
        "dispensing": reports.dispensing_candidates,
        "stat": reports.stat_candidates,
        "hold": reports.attributed_holds.where("status = 'attributed'"),
        "rx": reports.rx_candidates,
    }
    return audits.late_file_losses(candidates, {"dispensing": "order_id", "stat": "order_id", "hold": "order_id", "rx": "encounter_id"})


def shared_hold_recovery(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """A hospital for each hold whose employee works at both: where they dispensed last before it."""
    reports = LandedReports(spark, folder, settings)
    duty = workload.duty_days(reports.tables.dispensing, settings)
    return workload.shared_hold_recovery(reports.attributed_holds.where("status = 'shared'"), duty)


def stat_queue_load(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Turnaround compliance per hospital and store by how many urgent orders were still open."""
    return workload.stat_queue_load(open_tables(spark, folder).stat, settings)


def stock_cover(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Days that each stocked code lasts at the rate of the last 90 days."""
    t = open_tables(spark, folder)
    return stock_history.stock_cover(t.dispensing, t.med_map, t.stock_levels)


def stock_quantity_issues(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, out: str | None = None) -> DataFrame:
    """Stock snapshot rows whose code or quantities cannot be used as given, written to a review table."""
    return _kept(audits.stock_quantity_issues(open_tables(spark, folder).stock_levels), "stock-review", out, [])


def unmapped_medications(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Prescribed medications that cannot be matched to stock, why, and how many items."""
    t = open_tables(spark, folder)
    return audits.unmapped_medications(t.rx, t.med_map, t.stock_levels)


def med_map_suggestions(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Stock codes with a name like that of a medication that cannot be matched to stock."""
    return suggestions.med_map_suggestions(unmapped_medications(spark, folder, settings), open_tables(spark, folder).stock_levels)


def physician_name_variants(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Raw physician spellings per normalised key, with item counts and the applying rule."""
    t = open_tables(spark, folder)
    return audits.physician_name_variants(t.rx, t.physician_rules)


def _staged_summaries(reports: LandedReports) -> dict[str, DataFrame]:
    """The four summaries and the stock counts, computed in one job and read back from a written table.

    A summary holds one row per hospital and month, so the table is small
    whatever the size of the reports.
    """
    matched = rx_ops.match_inventory(reports.rx, reports.tables.med_map, reports.tables.stock_levels)
    return stage_together(
        {
            "dispensing": disp.dispensing_summary(reports.dispensing),
            "stat": stat_ops.stat_summary(reports.stat, reports.settings),
            "hold": hold_ops.hold_summary(reports.holds),
            "rx": rx_ops.rx_summary(reports.rx),
            "stock": rx_ops.rx_availability(matched),
        },
        "domain-summaries",
    )


def month_axis(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Sorted months present in any domain's results, numbered from 1, read from the file catalogue."""
    return calendar.month_axis([LandedReports(spark, folder, settings).files()])


def densify_months(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Every domain x hospital x axis month, flagging which pairs had data."""
    summaries = _staged_summaries(LandedReports(spark, folder, settings))
    stock = summaries.pop("stock").withColumnRenamed("inventory_matched_items", "stock_matched")
    axis = calendar.month_axis(list(summaries.values()))
    primary = {"dispensing": "orders", "stat": "orders", "hold": "holds", "rx": "items"}
    return calendar.densify_months(axis, summaries, primary, stock, settings)


def site_month_overview(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """One flat row per hospital and axis month with each domain's headline figures."""
    s = _staged_summaries(LandedReports(spark, folder, settings))
    axis = calendar.month_axis([s[d] for d in clean_ops.DOMAINS])
    return calendar.site_month_overview(axis, s["dispensing"], s["stat"], s["hold"], s["rx"], s["stock"], settings)


def employee_cross_domain_activity(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Dispensing orders, urgent orders and holds per hospital, month and employee."""
    reports = LandedReports(spark, folder, settings)
    return calendar.employee_cross_domain_activity(
        disp.dispensing_by_employee(reports.dispensing, settings),
        stat_ops.stat_by_employee(reports.stat, settings),
        hold_ops.hold_by_employee(reports.holds),
    )


def rx_month_over_month(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Percent change in prescribed items from the previous calendar month."""
    return calendar.rx_month_over_month(kpis.rx_summary(spark, folder, settings))


def rx_per_thousand(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Prescriptions per thousand dispensing patients."""
    return calendar.rx_per_thousand(kpis.rx_summary(spark, folder, settings), kpis.dispensing_summary(spark, folder, settings))


def approx_distinct_counts(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Approximate distinct patients and orders (prescriptions) per hospital and month."""
    reports = LandedReports(spark, folder, settings)
    return calendar.approx_distinct_counts(reports.dispensing, "patient_id", "order_id", "dispensing").unionByName(
        calendar.approx_distinct_counts(reports.rx, "patient_id", "encounter_id", "rx")
    )


def ordered_store_lists(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Each employee's stores as one ordered list, for dispensing and STAT."""
    reports = LandedReports(spark, folder, settings)
    return lists.ordered_store_lists(
        disp.dispensing_by_employee(reports.dispensing, settings),
        disp.dispensing_by_store(reports.dispensing),
        stat_ops.stat_by_employee(reports.stat, settings),
        stat_ops.stat_by_store(reports.stat),
    )


def ordered_breakdown_lists(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Ordered key lists of the STAT employee, hold employee and hold reason breakdowns."""
    reports = LandedReports(spark, folder, settings)
    return lists.ordered_breakdown_lists(
        stat_ops.stat_by_employee(reports.stat, settings),
        hold_ops.hold_by_employee(reports.holds),
        hold_ops.hold_reasons(reports.holds, settings),
    )


def publication_history(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, out: str | None = None) -> DataFrame:
    """Every figure that one of the monthly refreshes so far first published or restated.

    The figures after each run are written under ``out`` (by default a fresh
    folder), one partition per run. A run may lack some kind of report.
    """
    t = open_tables(spark, folder)
    per_file = lambda rows, *keys: publication.with_landing(rows).groupBy(*keys, "month", "source_file", "landed").agg(F.count(F.lit(1)).alias("value"))
    landed = {
        "orders": per_file(clean_ops.dispensing_rows(t.dispensing, settings), "site", "emp_key", "order_id").drop("value"),
        "stat": per_file(clean_ops.stat_rows(t.stat, settings), "site"),
        "holds": per_file(clean_ops.hold_rows(t.hold, settings), "emp_key"),
        "rx": per_file(rx_ops.attribute_rx(clean_ops.rx_rows(t.rx, settings), t.physician_rules, settings), "site"),
    }
    landed = {name: stage_once(df, f"landed-{name}") for name, df in landed.items()}
    months = {row.landed for df in landed.values() for row in df.select("landed").distinct().collect()}
    runs = sorted(months)
    figures = publication.published_figures(**landed, runs=runs)
    path = f"{out or run_folder(spark, 'published')}/figures"
    figures.repartition("run_month").write.mode("overwrite").partitionBy("run_month").parquet(path)
    stored = spark.read.schema(figures.schema).parquet(path)
    return publication.restatements(stored, runs)
