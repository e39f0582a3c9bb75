"""Monthly KPI reports over a folder of landed tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Cleaned report rows are
written to the shared folder when a function is called; the rest runs when the
caller acts on the result. These are the per-table views of what the refresh jobs
in ``rxpulse.plans.refresh`` compute and store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.operators import cleaning as clean_ops
from rxpulse.operators import dispensing as disp
from rxpulse.operators import holds as hold_ops
from rxpulse.operators import prescriptions as rx_ops
from rxpulse.operators import stat as stat_ops
from rxpulse.operators import stock_history as history_ops
from rxpulse.plans.landed import HoldReports, LandedReports
from rxpulse.sources.tables import open_tables


def dispensing_summary(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital and month: distinct patients and orders, first-row dispensed orders and completion."""
    return disp.dispensing_summary(LandedReports(spark, folder, settings).dispensing)


def dispensing_by_employee(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital, month and employee: completion, workload and performance leaderboard."""
    return disp.dispensing_by_employee(LandedReports(spark, folder, settings).dispensing, settings)


def dispensing_by_store(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital, month, employee and store: distinct orders, patients and share of the employee's orders."""
    return disp.dispensing_by_store(LandedReports(spark, folder, settings).dispensing)


def staff_roster(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Employees who dispense at each hospital over all months (the hold-attribution roster)."""
    return disp.staff_roster(LandedReports(spark, folder, settings).dispensing)


def roster_overlap(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per rostered employee: one hospital only, or both."""
    return disp.roster_overlap(staff_roster(spark, folder, settings))


def order_first_status(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital, month and order: status of the first reported row (all files)."""
    return disp.order_first_status(clean_ops.dispensing_rows(open_tables(spark, folder).dispensing, settings))


# STAT -----------------------------------------------------------------------

def stat_summary(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital and month: urgent orders, within and over the limit, compliance."""
    return stat_ops.stat_summary(LandedReports(spark, folder, settings).stat, settings)


def stat_by_employee(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital, month and employee: urgent orders, compliance, mean and median minutes."""
    return stat_ops.stat_by_employee(LandedReports(spark, folder, settings).stat, settings)


def stat_by_store(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital, month, employee and store: urgent orders and share of the employee's orders."""
    return stat_ops.stat_by_store(LandedReports(spark, folder, settings).stat)


def stat_breaches(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Counted urgent orders dispensed over the limit, for follow-up."""
    return stat_ops.stat_breaches(LandedReports(spark, folder, settings).stat, settings)


def stat_minutes(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Minutes of every STAT row with a usable duration."""
    return stat_ops.stat_minutes(open_tables(spark, folder).stat)


def stat_duration_quantiles(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Approximate median, p90 and p99 of dispensing minutes per hospital and month."""
    return stat_ops.stat_duration_quantiles(LandedReports(spark, folder, settings).stat)


# Holds ----------------------------------------------------------------------

def hold_attribution(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Every routed hold with a readable month: its hospital, or why it has none."""
    return HoldReports(spark, folder, settings).attributed_holds.select("row_no", "month", "emp_key", "site", "status")


def hold_summary(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital and month: attributed holds of the winning file."""
    return hold_ops.hold_summary(HoldReports(spark, folder, settings).holds)


def hold_by_employee(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital, month and employee: holds, display name and rank."""
    return hold_ops.hold_by_employee(HoldReports(spark, folder, settings).holds)


def hold_reasons(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital and month: holds per raw reason, most frequent first."""
    return hold_ops.hold_reasons(HoldReports(spark, folder, settings).holds, settings)


# Prescriptions ----------------------------------------------------------------

def rx_summary(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital and month: items, distinct prescriptions and patients."""
    return rx_ops.rx_summary(LandedReports(spark, folder, settings).rx)


def rx_availability(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital and month: items in stock, out of stock, matched and unmatched."""
    tables = open_tables(spark, folder)
    matched = rx_ops.match_inventory(LandedReports(spark, folder, settings).rx, tables.med_map, tables.stock_levels)
    return rx_ops.rx_availability(matched)


def historic_availability(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital and month: items in and out of stock by the snapshot of that month."""
    tables = open_tables(spark, folder)
    return history_ops.historic_availability(LandedReports(spark, folder, settings).rx, tables.med_map, tables.read("stock_history"))


def stock_outages(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """When each stock code was out, and the prescriptions and patients that it was written for meanwhile."""
    tables = open_tables(spark, folder)
    return history_ops.stock_outages(tables.read("stock_history"), tables.rx, tables.med_map)


def top_physicians(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital and month: the most prescribing physicians by raw name."""
    return rx_ops.top_physicians(LandedReports(spark, folder, settings).rx, settings)


def top_medications(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Per hospital and month: the most prescribed medications by raw name."""
    return rx_ops.top_medications(LandedReports(spark, folder, settings).rx, settings)


def rx_site_attribution(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Hospital of every prescribed item from the physician rules."""
    tables = open_tables(spark, folder)
    return rx_ops.attribute_rx(tables.rx, tables.physician_rules, settings).select("row_no", "site")


def rx_inventory_match(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Stock code, match and availability of every prescribed item."""
    tables = open_tables(spark, folder)
    return rx_ops.match_inventory(tables.rx, tables.med_map, tables.stock_levels).select(
        "row_no", "code", "matched", "available"
    )


def current_stock(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """The stock snapshot reduced to one row per code with parsed quantities."""
    return rx_ops.current_stock(open_tables(spark, folder).stock_levels)


def current_med_map(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """The medication map reduced to one code per normalised medication."""
    return rx_ops.current_med_map(open_tables(spark, folder).med_map)
