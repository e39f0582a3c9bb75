"""Cleaned rows of a folder's reports, parsed once and shared by every result that reads them.

Each report is read, routed and cleaned when something first asks for it, and
the cleaned rows are written to the shared folder. From them comes a catalogue
of files: how many usable rows each file has for each hospital and month. The
catalogue decides which file counts where, and which months have data, without
another look at the reports.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.operators import cleaning as clean_ops
from rxpulse.operators import dispensing as disp
from rxpulse.operators import holds as hold_ops
from rxpulse.operators import prescriptions as rx_ops
from rxpulse.session import stage_once
from rxpulse.sources.tables import open_tables

G = ["site", "month"]


class LandedReports:
    """The reports of ``folder``: usable rows of all files (``*_candidates``) and those that count."""

    def __init__(self, spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT):
        self.tables = open_tables(spark, folder)
        self.settings = settings

    @cached_property
    def dispensing_candidates(self) -> DataFrame:
        """Dispensing lines in the grain of ``dispensing_grain``, apart for each file."""
        rows = clean_ops.dispensing_rows(self.tables.dispensing, self.settings)
        return stage_once(disp.dispensing_grain(rows, "source_file"), "dispensing-candidates")

    @cached_property
    def stat_candidates(self) -> DataFrame:
        return stage_once(clean_ops.stat_rows(self.tables.stat, self.settings), "stat-candidates")

    @cached_property
    def attributed_holds(self) -> DataFrame:
        """Every hold with a readable month, with its hospital or why it has none."""
        holds = clean_ops.hold_rows(self.tables.hold, self.settings)
        return stage_once(hold_ops.attribute_holds(holds, disp.staff_roster(self.dispensing)), "attributed-holds")

    @cached_property
    def rx_candidates(self) -> DataFrame:
        items = clean_ops.rx_rows(self.tables.rx, self.settings)
        return stage_once(rx_ops.attribute_rx(items, self.tables.physician_rules, self.settings), "rx-candidates")

    def _files(self, rows: DataFrame, number: str = "count(1)") -> DataFrame:
        return stage_once(rows.groupBy(*G, "source_file").agg(F.expr(number).alias("rows")), "file-catalogue")

    @cached_property
    def dispensing_files(self) -> DataFrame:
        return self._files(self.dispensing_candidates, "sum(rows)")

    @cached_property
    def stat_files(self) -> DataFrame:
        return self._files(self.stat_candidates)

    @cached_property
    def hold_files(self) -> DataFrame:
        return self._files(self.attributed_holds.where("status = 'attributed'"))

    @cached_property
    def rx_files(self) -> DataFrame:
        return self._files(self.rx_candidates)

    def files(self) -> DataFrame:
        """The catalogue: (``domain``, ``site``, ``month``, ``source_file``, ``rows``)."""
        parts = {"dispensing": self.dispensing_files, "stat": self.stat_files, "hold": self.hold_files, "rx": self.rx_files}
        return reduce(DataFrame.unionByName, [df.select(F.lit(domain).alias("domain"), *df.columns) for domain, df in parts.items()])

    @cached_property
    def dispensing(self) -> DataFrame:
        """Dispensing of the winning files, in the grain of ``dispensing_grain``."""
        return clean_ops.of_winning_files(self.dispensing_candidates, self.dispensing_files).drop("source_file")

    @cached_property
    def stat(self) -> DataFrame:
        return clean_ops.of_winning_files(self.stat_candidates, self.stat_files)

    @cached_property
    def holds(self) -> DataFrame:
        return clean_ops.of_winning_files(self.attributed_holds.where("status = 'attributed'").drop("status"), self.hold_files)

    @cached_property
    def rx(self) -> DataFrame:
        return clean_ops.of_winning_files(self.rx_candidates, self.rx_files)


class HoldReports(LandedReports):
    """The reports behind results about holds alone: of dispensing, these need only who dispensed where.

    Just the names of each hospital, month and file are gathered and written, so
    orders and patients never leave the task that reads them.
    """

    def dispensing_staff(self) -> DataFrame:
        rows = clean_ops.dispensing_rows(self.tables.dispensing, self.settings)
        return disp.dispensing_grain(rows, "source_file").select(*G, "source_file", "emp_key").distinct()

    @cached_property
    def dispensing_candidates(self) -> DataFrame:
        return stage_once(self.dispensing_staff(), "dispensing-staff")

    @cached_property
    def dispensing_files(self) -> DataFrame:
        return self._files(self.dispensing_candidates)
