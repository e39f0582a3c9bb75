"""Staff scorecard reports and the monthly scorecard job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.operators import dispensing as disp
from rxpulse.operators import holds as hold_ops
from rxpulse.operators import scorecards as sc
from rxpulse.operators import stat as stat_ops
from rxpulse.plans.landed import LandedReports
from rxpulse.session import run_folder
from rxpulse.sources.tables import open_tables

log = logging.getLogger(__name__)


def staff_activity_monthly(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Movements, interventions and reviews per hospital, month, employee and kind."""
    return sc.staff_activity_monthly(open_tables(spark, folder).staff_activity)


def regular_staff_score(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Regular dispensing staff: performance 70 / STAT compliance 30, STAT dropped under 10 orders."""
    return _regular_staff_score(LandedReports(spark, folder, settings))


def _regular_staff_score(reports: LandedReports) -> DataFrame:
    return sc.regular_staff_score(
        disp.dispensing_by_employee(reports.dispensing, reports.settings),
        stat_ops.stat_by_employee(reports.stat, reports.settings),
        reports.tables.staff_directory,
        reports.settings,
    )


#: Weight settings (dispensing, hold, stat) to compare; the last shows how a faulty one is reported.
WEIGHTS = {"default": (70, 0, 30), "balanced": (50, 20, 30), "faulty": (60, 30, 20)}


def kpi_weight_scores(
    spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, weights: dict[str, tuple[float, float, float]] = WEIGHTS
) -> DataFrame:
    """Regular staff under several weight settings; rejected settings are logged with their total."""
    for name, total in sc.weight_faults(weights).items():
        log.warning("weight setting %s rejected: weights must be 0 or more and total 100, not %s", name, total)
    reports = LandedReports(spark, folder, settings)
    return sc.weighted_staff_scores(
        _regular_staff_score(reports),
        disp.dispensing_by_employee(reports.dispensing, settings),
        hold_ops.hold_by_employee(reports.holds),
        weights,
        settings,
    )


def inventory_track_score(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Inventory staff: movements indexed to the busiest inventory employee."""
    t = open_tables(spark, folder)
    return sc.inventory_track_score(t.staff_activity, t.staff_directory)


def clinical_track_score(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Clinical pharmacists: interventions, acceptance and reviews among clinical peers."""
    t = open_tables(spark, folder)
    return sc.clinical_track_score(t.staff_activity, t.staff_directory, settings)


def manual_evaluation_score(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Supervisor ratings per employee, month and category on a 0-100 scale."""
    return sc.manual_evaluation_score(open_tables(spark, folder).manual_evals)


def invalid_evaluations(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Evaluation rows left out of the ratings, with the reason."""
    return sc.invalid_evaluations(open_tables(spark, folder).manual_evals)


def role_weighted_score(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Final monthly score per employee: activity and administrative rating split by role."""
    t = open_tables(spark, folder)
    return sc.role_weighted_score(
        t.staff_directory,
        regular_staff_score(spark, folder, settings),
        inventory_track_score(spark, folder, settings),
        clinical_track_score(spark, folder, settings),
        manual_evaluation_score(spark, folder, settings),
        settings,
    )


def run_scorecards(spark: SparkSession, folder: str, out: str, settings: KpiSettings = DEFAULT) -> dict[str, str]:
    """Write every scorecard table under ``out`` (Parquet, partitioned by month where it has one).

    Track scores are written first and read back, so the final score is
    computed from stored tables (lineage cut, cheap to rerun after a failure).
    Returns the table paths.
    """
    paths = {}

    def write(name: str, df: DataFrame, partition: bool = True) -> DataFrame:
        path = f"{out}/{name}"
        writer = df.write.mode("overwrite")
        if partition and "month" in df.columns:
            writer = writer.partitionBy("month")
        writer.parquet(path)
        paths[name] = path
        return spark.read.parquet(path)

    t = open_tables(spark, folder)
    regular = write("regular_staff_score", regular_staff_score(spark, folder, settings))
    inventory = write("inventory_track_score", inventory_track_score(spark, folder, settings))
    clinical = write("clinical_track_score", clinical_track_score(spark, folder, settings))
    manual = write("manual_evaluation_score", manual_evaluation_score(spark, folder, settings))
    write("invalid_evaluations", invalid_evaluations(spark, folder, settings), partition=False)
    write("role_weighted_score", sc.role_weighted_score(t.staff_directory, regular, inventory, clinical, manual, settings))
    return paths


def scorecard_refresh(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Run the scorecard job into a fresh run folder and return the stored final scores."""
    out = run_folder(spark, "scorecards")
    paths = run_scorecards(spark, folder, out, settings)
    return spark.read.parquet(paths["role_weighted_score"])
