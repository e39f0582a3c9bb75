"""Report rows from the cells of landed .xlsx workbooks.

A task only unpacks a workbook: each spreadsheet row becomes one row with the
cells that hold something. Everything else is done on these rows by Spark: the
header of each sheet is found by the column names of the workbook's domain, and
the later rows are read by its positions. A sheet is read row by row, so one
task holds a workbook's bytes and its shared texts, but never its rows.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import normalize_key
from rxpulse.session import stage_once

#: Headers that each domain's reports must have, by the column they fill.
HEADERS = {
    "dispensing": {
        "event_time": "ORDER DATE", "patient_id": "PATIENT ID", "status": "DISPENSE", "order_id": "ORDER ID",
        "employee": "DISP BY", "store": "STORE DISP",
    },
    "stat": {"event_time": "ORDER_DATETIME", "duration": "DURATION OF DISPENSING", "store": "STORE_NAME", "employee": "DISPENSED_BY"},
    "hold": {"event_time": "HOLD DATE", "employee": "HOLD BY", "reason": "HOLDREASON"},
    "rx": {
        "event_time": "PRESCRIPTION DATE AND TIME", "patient_id": "PATIENTNUMBER", "encounter_id": "ENCOUNTERNUMBER",
        "physician": "PHYSICIAN NAME", "medication": "MEDICATION NAME",
    },
}
#: Headers that are read when a sheet has them.
OPTIONAL_HEADERS = {"rx": {"medication_type": "MEDICATION TYPE"}}
REPORT_CELLS = [
    "event_time", "patient_id", "order_id", "status", "employee", "store", "duration", "reason", "encounter_id", "physician",
    "medication", "medication_type",
]

#: Number formats that show a date or time without naming a pattern.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
#: Parts of a format pattern that are shown as they are.
LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.')
ROWS_PER_BATCH = 5000
CELL = pa.struct([("at", pa.int32()), ("kind", pa.string()), ("value", pa.string())])
ROWS = pa.schema([("source_file", pa.string()), ("sheet", pa.int32()), ("sheet_row", pa.int64()), ("cells", pa.list_(CELL))])
ROWS_DDL = "source_file string, sheet int, sheet_row long, cells array<struct<at:int,kind:string,value:string>>"


def plain_number(text: str) -> str:
    digits = f"{Decimal(text):f}"
    return digits.rstrip("0").rstrip(".") if "." in digits else digits


def date_text(serial: float, from_1904: bool) -> str:
    """A day number as ``yyyy-MM-dd HH:mm:ss``; the 1900 epoch counts a 29 February 1900 that never was."""
    start = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30 if serial >= 60 else 31)
    return (start + timedelta(seconds=round(serial * 86400))).isoformat(sep=" ")


def column_number(reference: str) -> int:
    """1 for ``A7``, 27 for ``AA7``."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number


class Workbook:
    """Reads the filled cells of a workbook's sheets, in the order of its tabs."""

    def __init__(self, content: bytes) -> None:
        self.files = zipfile.ZipFile(io.BytesIO(content))
        (main,) = [path for kind, path in self._related("").values() if kind == "officeDocument"]
        root, parts = self._parse(main), self._related(main)
        setting = root.find("{*}workbookPr")
        self.from_1904 = setting is not None and setting.get("date1904") in ("1", "true")
        ids = [value for tab in root.iterfind("{*}sheets/{*}sheet") for name, value in tab.items() if name.endswith("}id")]
        self.sheets = [parts[i] for i in ids]
        named = {kind: path for kind, path in parts.values()}
        self.texts = [self._text(x) for x in self._parse(named["sharedStrings"]).iterfind("{*}si")] if "sharedStrings" in named else []
        self.dates = self._date_styles(self._parse(named["styles"])) if "styles" in named else []

    def _parse(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.files.read(path))

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Kind and path of the parts that a part refers to, by reference id."""
        folder, name = posixpath.split(part)
        found = self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        return {
            x.get("Id"): (x.get("Type").rsplit("/", 1)[-1], posixpath.normpath(posixpath.join("/", folder, x.get("Target"))).lstrip("/"))
            for x in found
        }

    @staticmethod
    def _text(node: ElementTree.Element) -> str:
        return "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in node.iterfind(path))

    @staticmethod
    def _date_styles(styles: ElementTree.Element) -> list[bool]:
        patterns = {x.get("numFmtId"): LITERALS.sub("", x.get("formatCode")) for x in styles.iterfind("{*}numFmts/{*}numFmt")}
        used = [x.get("numFmtId", "0") for x in styles.iterfind("{*}cellXfs/{*}xf")]
        return [bool(re.search("[dmyhs]", patterns[n], re.I)) and n != "0" if n in patterns else int(n) in DATE_FORMATS for n in used]

    def _cell(self, node: ElementTree.Element) -> tuple[str, str] | None:
        """Kind and value of a cell; null when it is empty."""
        kind, value = node.get("t", "n"), node.findtext("{*}v")
        if kind == "inlineStr":
            value = self._text(node.find("{*}is"))
        if not value:
            return None
        if kind == "s":
            value = self.texts[int(value)]
        if kind != "n":
            return ("text", value) if value else None
        style = int(node.get("s", "0"))
        if style < len(self.dates) and self.dates[style]:
            return "date", date_text(float(value), self.from_1904)
        return "number", plain_number(value)

    def rows(self) -> Iterator[tuple[int, int, list[dict]]]:
        """Sheet position, row number and filled cells of every row that has any."""
        for sheet, (kind, path) in enumerate(self.sheets, 1):
            if kind != "worksheet":
                continue
            number = 0
            with self.files.open(path) as stream:
                for _, node in ElementTree.iterparse(stream):
                    if not node.tag.endswith("}row"):
                        continue
                    number, at, cells = int(node.get("r", number + 1)), 0, []
                    for cell in node.iterfind("{*}c"):
                        at = column_number(cell.get("r")) if cell.get("r") else at + 1
                        if found := self._cell(cell):
                            cells.append({"at": at, "kind": found[0], "value": found[1]})
                    node.clear()
                    if cells:
                        yield sheet, number, cells


#: What a damaged, encrypted or foreign file raises while it is unpacked: by its container, its compressed data or its content.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, ElementTree.ParseError,
    OSError, EOFError, RuntimeError, LookupError, ValueError, ArithmeticError, AttributeError, TypeError,
)


def sheet_rows(workbooks: DataFrame) -> DataFrame:
    """The filled rows of workbooks (``filename``, ``content``); a workbook that can't be read whole has one row without a sheet."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("filename").to_pylist(), batch.column("content"), strict=True):
                held: list[dict] = []
                try:
                    for sheet, number, cells in Workbook(content.as_py() or b"").rows():
                        held.append({"source_file": name, "sheet": sheet, "sheet_row": number, "cells": cells})
                        if len(held) == ROWS_PER_BATCH:
                            yield pa.RecordBatch.from_pylist(held, ROWS)
                            held = []
                except UNREADABLE:
                    held = [{"source_file": name}]
                yield pa.RecordBatch.from_pylist(held, ROWS)

    return workbooks.select("filename", "content").mapInArrow(unpack, ROWS_DDL)


def _by_domain(values: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(F.col("domain") == domain, value) for domain, value in values.items()])


def report_rows(workbooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report rows of workbooks (``filename``, ``domain``, ``content``), and the workbooks without any, with the ``reason``.

    A sheet's header is its first row that names all columns of the domain, in
    any case and spacing; where a name recurs in it, the last one counts. Sheets
    without a header, workbooks without a domain and unreadable ones give no rows.
    """
    names = workbooks.select(F.col("filename").alias("source_file"), "domain")
    cells = stage_once(sheet_rows(workbooks.where("domain is not null")), "workbook-cells")
    broken = cells.where("sheet is null").select("source_file")
    rows = cells.join(broken, "source_file", "left_anti").join(names, "source_file")

    keys = F.transform("cells", lambda c: F.struct(normalize_key(c["value"]).alias("key"), c["at"].alias("at")))
    required = _by_domain({d: F.array(*map(F.lit, titles.values())) for d, titles in HEADERS.items()})
    known = {d: {**titles, **OPTIONAL_HEADERS.get(d, {})}.items() for d, titles in HEADERS.items()}
    titles = _by_domain({d: F.array(*[F.struct(F.lit(c).alias("column"), F.lit(t).alias("title")) for c, t in pairs]) for d, pairs in known.items()})

    def place(title: Column) -> Column:
        return F.array_max(F.transform(F.filter("keys", lambda k: k["key"] == title["title"]), lambda k: k["at"]))

    places = F.transform(titles, lambda t: F.struct(t["column"].alias("column"), place(t).alias("at")))
    titled = rows.withColumn("keys", keys).where(F.size(F.array_except(required, F.col("keys.key"))) == 0)
    headers = (
        titled.select("source_file", "sheet", F.struct("sheet_row", places.alias("places")).alias("header"))
        .groupBy("source_file", "sheet")
        .agg(F.min("header").alias("header"))
        .select("source_file", "sheet", F.col("header.sheet_row").alias("header_row"), F.map_from_entries("header.places").alias("places"))
    )
    headers = stage_once(headers, "workbook-headers")

    def cell(column: str) -> Column:
        return F.get(F.filter("cells", lambda c: c["at"] == F.col("places")[column]), F.lit(0))

    filled = F.exists("cells", lambda c: F.array_contains(F.map_values("places"), c["at"]))
    kind = F.when(F.col("domain") == "stat", F.when(cell("duration")["kind"] == "number", "number").otherwise("text"))
    found = stage_once(
        rows.join(headers, ["source_file", "sheet"])
        .where((F.col("sheet_row") > F.col("header_row")) & filled)
        .select("source_file", "sheet", "sheet_row", "domain", *[cell(c)["value"].alias(c) for c in REPORT_CELLS], kind.alias("duration_kind")),
        "workbook-rows",
    )
    marks = lambda df, name: df.select("source_file").distinct().withColumn(name, F.lit(True))
    without = (
        names.join(found, "source_file", "left_anti")
        .join(marks(broken, "broken"), "source_file", "left")
        .join(marks(headers, "titled"), "source_file", "left")
        .select(
            "source_file",
            F.when(F.col("domain").isNull(), "no domain").when(F.col("broken"), "unreadable").when(F.col("titled"), "no rows")
            .otherwise("no header").alias("reason"),
        )
    )
    return found, without
