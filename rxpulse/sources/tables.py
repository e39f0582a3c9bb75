"""Reading the landed report and lookup tables.

Report rows arrive as Parquet tables with every cell as text, one table per
domain, each carrying ``row_no`` (row order inside the export, which decides
first-row and last-row rules) and ``source_file`` (the workbook's name, which
decides domain, hospital and which file wins a month). Lookup tables are small
snapshots read whole.

``ReportTables`` only builds lazy DataFrames; nothing is read until an action
runs, and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Required columns per report domain; a landed report missing one is rejected.
REQUIRED_COLUMNS = {
    "dispensing": ("row_no", "source_file", "event_time", "patient_id", "status", "order_id", "employee", "store"),
    "stat": ("row_no", "source_file", "event_time", "order_id", "duration", "duration_kind", "store", "employee"),
    "hold": ("row_no", "source_file", "event_time", "employee", "reason"),
    "rx": ("row_no", "source_file", "event_time", "patient_id", "encounter_id", "physician", "medication"),
}

# Table name of each report domain.
DOMAIN_TABLES = {
    "dispensing": "dispense_rows",
    "stat": "stat_orders",
    "hold": "hold_rows",
    "rx": "rx_items",
}


class MissingColumnError(ValueError):
    """A report lacks a column the KPI jobs need."""


# Columns a report may carry and the jobs use when present.
OPTIONAL_COLUMNS = {"rx": ("medication_type",)}


def header_key(name: str) -> str:
    """A header as matched: trimmed, white-space runs collapsed, upper-cased; underscores stay."""
    return " ".join(name.split()).upper()


def conform_columns(df: DataFrame, domain: str) -> DataFrame:
    """Rename a report's headers to the names the jobs use, or fail on the first missing one.

    Headers are matched by ``header_key``, so ``' Order_ID'`` is ``order_id``
    but ``'ORDER ID'`` is not. When several headers match one name, the last
    one wins and the others are dropped. Columns the jobs do not use keep
    their names. Only the schema is read; the rename is a projection that
    Catalyst folds into the scan.
    """
    wanted = REQUIRED_COLUMNS[domain] + OPTIONAL_COLUMNS.get(domain, ())
    by_key = {header_key(name): name for name in wanted}
    chosen: dict[str, str] = {}
    for header in df.columns:
        target = by_key.get(header_key(header))
        if target is not None:
            chosen[target] = header
    for name in REQUIRED_COLUMNS[domain]:
        if name not in chosen:
            raise MissingColumnError(f"{domain} report missing column: {name}")
    others = [h for h in df.columns if header_key(h) not in by_key]
    return df.select(
        *[F.col(f"`{chosen[name]}`").alias(name) for name in wanted if name in chosen],
        *[F.col(f"`{h}`") for h in others],
    )


@dataclass
class ReportTables:
    """Lazy access to the tables of one data folder (``<folder>/<name>.parquet``)."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def report(self, domain: str) -> DataFrame:
        df = conform_columns(self.read(DOMAIN_TABLES[domain]), domain)
        if domain == "rx" and "medication_type" not in df.columns:
            df = df.withColumn("medication_type", F.lit(None).cast("string"))
        return df

    @property
    def dispensing(self) -> DataFrame:
        return self.report("dispensing")

    @property
    def stat(self) -> DataFrame:
        return self.report("stat")

    @property
    def hold(self) -> DataFrame:
        return self.report("hold")

    @property
    def rx(self) -> DataFrame:
        return self.report("rx")

    @property
    def stock_levels(self) -> DataFrame:
        return self.read("stock_levels")

    @property
    def med_map(self) -> DataFrame:
        return self.read("med_map")

    @property
    def physician_rules(self) -> DataFrame:
        return self.read("physician_rules")

    @property
    def staff_directory(self) -> DataFrame:
        return self.read("staff_directory")

    @property
    def manual_evals(self) -> DataFrame:
        return self.read("manual_evals")

    @property
    def staff_activity(self) -> DataFrame:
        return self.read("staff_activity")

    @property
    def mail_messages(self) -> DataFrame:
        return self.read("mail_messages")

    @property
    def mail_blobs(self) -> DataFrame:
        return self.read("mail_blobs")


def open_tables(spark: SparkSession, folder: str) -> ReportTables:
    return ReportTables(spark, folder)
