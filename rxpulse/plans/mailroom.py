"""Landing report workbooks from archived mail.

``land_attachments`` is the job: it picks the first occurrence of every
workbook name across all archived messages, skips names already in the
landing ledger, writes each new workbook under its name into the landing
folder, appends the ledger, and reports candidates that have no stored body.
Files are written from the executors (each task writes its own workbooks
through the Arrow file-system layer), so no attachment passes through the
driver.

``mail_refresh`` goes on from there: it reads the report rows of every landed
workbook and runs the monthly refresh on them.
"""

from __future__ import annotations

import os
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.operators import calendar
from rxpulse.plans import export, refresh
from rxpulse.session import is_missing, run_folder, stage_once
from rxpulse.sources import mail, workbooks
from rxpulse.sources.routing import route
from rxpulse.sources.tables import DOMAIN_TABLES, ReportTables, open_tables

LEDGER = "_ledger"
NO_BODY = "_no_body"
NO_ROWS = "_no_rows"
#: More than any sheet has, so that a sheet and its row number make one order within a workbook.
SHEET_ROWS = 1 << 21


def attachment_inventory(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Every named part of every archived mail, with type, size and whether a body exists."""
    t = open_tables(spark, folder)
    return mail.attachment_inventory(spark, t.mail_messages, t.mail_blobs)


def file_name(name: str) -> str:
    """A sender's file name as a plain name inside the landing folder; different names stay different."""
    if "/" not in name and "\\" not in name:
        return name
    return name.replace("%", "%25").replace("/", "%2F").replace("\\", "%5C")


def _file_writer(target: str):
    def write(batches):
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(target)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            names = batch.column("filename").to_pylist()
            blobs = batch.column("content").to_pylist()
            for name, content in zip(names, blobs):
                with filesystem.open_output_stream(f"{root}/{file_name(name)}") as out:
                    out.write(content or b"")
            yield pa.RecordBatch.from_pydict({"filename": names}, schema=pa.schema([("filename", pa.string())]))

    return write


def _uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else "file://" + os.path.abspath(path)


def write_files(landings: DataFrame, blobs: DataFrame, landing: str) -> None:
    """Write each landed workbook under its name, from the tasks that hold its content."""
    contents = mail.with_content(landings, blobs).select("filename", "content")
    contents.mapInArrow(_file_writer(_uri(landing)), "filename string").write.format("noop").mode("overwrite").save()


def land_attachments(
    spark: SparkSession, messages: DataFrame, blobs: DataFrame, landing: str, settings: KpiSettings = DEFAULT
) -> DataFrame:
    """Land new workbooks into ``landing``; returns the rows landed by this run with their content.

    The ledger holds names and where they came from, and is written after the
    files: a run that fails in between lands the same files again.
    """
    ledger_path = f"{landing}/{LEDGER}"
    candidates = mail.workbook_candidates(spark, messages, settings.report_extension)
    new = mail.first_landings(candidates, blobs)
    try:
        new = new.join(spark.read.parquet(ledger_path).select("filename"), "filename", "left_anti")
    except AnalysisException as error:
        if not is_missing(error):
            raise
    new = stage_once(new, "new-attachments")
    write_files(new, blobs, landing)
    new.write.mode("append").parquet(ledger_path)
    mail.candidates_without_body(candidates, blobs).write.mode("overwrite").parquet(f"{landing}/{NO_BODY}")
    return mail.with_content(new, blobs)


def attachment_landing(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Land every workbook of the archived mails into a fresh landing folder; one row per landed name."""
    t = open_tables(spark, folder)
    landing = run_folder(spark, "landing")
    landed = land_attachments(spark, t.mail_messages, t.mail_blobs, landing, settings)
    return landed.select("filename", "message_id", "attachment_id", "content")


def landed_rows(spark: SparkSession, folder: str, landing: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Land new report workbooks, then read the rows of all landed ones; those without rows are listed beside them.

    Rows come from every name in the ledger, so that a run which stopped after
    landing is made good by the next.
    """
    t = open_tables(spark, folder)
    blobs = t.read("workbook_blobs")
    land_attachments(spark, t.mail_messages, blobs, landing, settings)
    landed = mail.with_content(spark.read.parquet(f"{landing}/{LEDGER}"), blobs)
    rows, without = workbooks.report_rows(landed.withColumn("domain", route(F.col("filename"), settings)[0]))
    without.write.mode("overwrite").parquet(f"{landing}/{NO_ROWS}")
    return rows


def workbook_rows(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Every report row of the workbooks in archived mail, with its sheet and row number."""
    return landed_rows(spark, folder, run_folder(spark, "landing"), settings).select(
        "source_file", "sheet", "sheet_row", "domain", "event_time", "patient_id", "order_id", "status", "employee", "store",
        "duration", "duration_kind", "reason", "encounter_id", "physician", "medication", "medication_type",
    )


#: How the intake names the reasons for which a workbook gave no rows.
INTAKE_STATUS = {"no domain": "unrouted", "unreadable": "unreadable", "no header": "no_header", "no rows": "no_rows"}


def _intake(attachments: DataFrame, blobs: DataFrame, settings: KpiSettings) -> DataFrame:
    """``attachments`` with the ``status`` of their workbooks and the number of report ``rows`` in them."""
    key = F.to_json(F.struct("message_id", "attachment_id", "filename"))
    keyed = attachments.withColumn("source_file", key)
    read = mail.with_content(keyed.dropDuplicates(["source_file"]), blobs).withColumn("domain", route(F.col("filename"), settings)[0])
    rows, without = workbooks.report_rows(read.select(F.col("source_file").alias("filename"), "domain", "content"))
    names = F.create_map(*[F.lit(x) for pair in INTAKE_STATUS.items() for x in pair])
    states = rows.groupBy("source_file").agg(F.lit("read").alias("status"), F.count(F.lit(1)).alias("rows")).unionByName(
        without.select("source_file", names[F.col("reason")].alias("status"), F.lit(0).cast("long").alias("rows"))
    )
    return keyed.join(states, "source_file").drop("source_file")


def workbook_intake(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT) -> DataFrame:
    """Each landed workbook's state, its report rows, and for a useless one the next mail with a readable copy.

    Copies are unpacked only for names whose landed workbook is of no use. No
    damaged file stops the others.
    """
    t = open_tables(spark, folder)
    readable = t.read("workbook_blobs")
    others = t.mail_blobs.join(readable, ["message_id", "attachment_id"], "left_anti")
    blobs = readable.unionByName(others)
    candidates = stage_once(mail.with_bodies(mail.workbook_candidates(spark, t.mail_messages, settings.report_extension), blobs), "attachments")
    landed = stage_once(_intake(mail.earliest(candidates), blobs, settings), "intake")
    useless = landed.where(~F.col("status").isin("read", "unrouted")).select("filename", F.struct(*mail.OCCURRENCE).alias("landed"))
    later = candidates.join(useless, "filename").where(F.struct(*mail.OCCURRENCE) > F.col("landed")).drop("landed")
    copies = mail.earliest(_intake(later, blobs, settings).where("status = 'read'"))
    replacement = copies.select("filename", F.col("message_id").alias("replacement"))
    return landed.join(replacement, "filename", "left").select("filename", "message_id", "status", "rows", "replacement")


class MailedReports(ReportTables):
    """The tables of a folder, with the report rows of mailed workbooks in place of its report tables."""

    def __init__(self, spark: SparkSession, folder: str, rows: DataFrame) -> None:
        super().__init__(spark, folder)
        self.rows = rows.withColumn("row_no", F.col("sheet") * F.lit(SHEET_ROWS).cast("long") + F.col("sheet_row"))

    def read(self, name: str) -> DataFrame:
        domains = {table: domain for domain, table in DOMAIN_TABLES.items()}
        return self.rows.where(F.col("domain") == domains[name]).drop("domain") if name in domains else super().read(name)


def mail_refresh(spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT, root: str | None = None) -> DataFrame:
    """From archived mail to published months: land, read, refresh all domains and publish.

    Landed files, stored results and documents are under ``root`` (by default a
    fresh folder). Returns the headline figures of every hospital and month with data.
    """
    root = root or run_folder(spark, "mail-refresh")
    tables = MailedReports(spark, folder, landed_rows(spark, folder, f"{root}/landing", settings))
    store = refresh.run_monthly(spark, folder, f"{root}/store", settings, tables)
    export.export_json(store, f"{store.root}/documents", settings=settings)
    summaries = {domain: store.table(domain, "summary") for domain in refresh.SUMMARY_COLUMNS}
    overview = calendar.site_month_overview(refresh.store_month_axis(store), *summaries.values(), summaries["rx"], settings)
    present = [s.select(*refresh.G) for s in summaries.values()]
    return overview.join(reduce(DataFrame.union, present).distinct(), refresh.G, "left_semi")
