"""Reading report rows from workbooks and refreshing from mail. All workbooks, mails and rows are made up for the tests."""

from __future__ import annotations

import base64
import io
import json
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

import pytest

from helpers import empty_reports, write_table
from rxpulse.plans import export, mailroom
from rxpulse.sources.workbooks import date_text, plain_number, report_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
KINDS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(*sheets: dict[int, list], from_1904: bool = False) -> bytes:
    """A workbook from rows by number. Texts become inline or, from the second column on, shared; (number, style) is a styled number."""
    shared: list[str] = []

    def cell(at: int, row: int, value) -> str:
        name = f"{chr(65 + at)}{row}"
        if value is None:
            return f'<c r="{name}" s="1"/>'
        if isinstance(value, str) and at == 0:
            return f'<c r="{name}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        if isinstance(value, str):
            shared.append(value)
            return f'<c r="{name}" t="s"><v>{len(shared) - 1}</v></c>'
        number, style = value if isinstance(value, tuple) else (value, 0)
        return f'<c r="{name}" s="{style}"><v>{number}</v></c>'

    def link(i: int, kind: str, target: str) -> str:
        return f'<Relationship Id="rId{i}" Type="{KINDS}/{kind}" Target="{target}"/>'

    bodies = ["".join(f'<row r="{n}">{"".join(cell(i, n, v) for i, v in enumerate(row))}</row>' for n, row in sheet.items()) for sheet in sheets]
    texts = "".join(f'<si><r><t xml:space="preserve">{escape(x[:2])}</t></r><r><t xml:space="preserve">{escape(x[2:])}</t></r><rPh><t>no</t></rPh></si>' for x in shared)
    # The tabs are listed in the reverse order of their files.
    tabs = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in range(len(sheets), 0, -1))
    parts = {
        "_rels/.rels": f"<Relationships>{link(1, 'officeDocument', '/xl/workbook.xml')}</Relationships>",
        "xl/workbook.xml": f'<workbook {MAIN}><workbookPr date1904="{int(from_1904)}"/><sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>" + link(98, "styles", "styles.xml") + link(99, "sharedStrings", "sharedStrings.xml")
        + "".join(link(i, "worksheet", f"worksheets/s{i}.xml") for i in range(1, len(sheets) + 1)) + "</Relationships>",
        "xl/sharedStrings.xml": f"<sst {MAIN}>{texts}</sst>",
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/><numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        **{f"xl/worksheets/s{i}.xml": f"<worksheet {MAIN}><sheetData>{body}</sheetData></worksheet>" for i, body in enumerate(bodies, 1)},
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for name, text in parts.items():
            file.writestr(name, text)
    return out.getvalue()


STAT = ["STORE_NAME", "order_datetime ", "Duration  of dispensing", "DISPENSED_BY", "OTHER"]
ORDERS = ["ORDER DATE", "PATIENT ID", "DISPENSE", "ORDER ID", "DISP BY", "STORE DISP"]


def test_numbers_and_dates_as_text():
    assert [plain_number(x) for x in ("12.0", "1.50", "15000050003", "2.5E-3", "1E3", "100", "0.0")] == ["12", "1.5", "15000050003", "0.0025", "1000", "100", "0"]
    assert date_text(45390.049050925925, False) == "2024-04-08 01:10:38" == date_text(45390.049050925925 - 1462, True)
    assert [date_text(n, False)[:10] for n in (1, 59, 61)] == ["1900-01-01", "1900-02-28", "1900-03-01"]


def test_rows_of_every_sheet_and_workbooks_without_any(spark):
    notes = {1: ["Notes"], 2: ["nothing", "here"]}
    rows = {
        1: ["Monthly export"], 3: STAT, 4: [" A & B ", (45390.5, 2), (0.02390972, 3), "Ana", "x"], 5: [None, None, None, None, "only other"],
        7: ["Total", None, "00:23:17"], 9: STAT,
    }
    books = [
        ("nrh_stat.xlsx", "stat", workbook(rows, notes)), ("notes_hold.xlsx", "hold", workbook(notes)), ("bare_hold.xlsx", "hold", workbook({1: ["HOLD DATE", "HOLD BY", "HOLDREASON"]})),
        ("broken_hold.xlsx", "hold", b"no workbook"), ("empty_hold.xlsx", "hold", None), ("letter.xlsx", None, workbook(rows)),
    ]
    found, without = report_rows(spark.createDataFrame(books, "filename string, domain string, content binary"))
    got = {r.sheet_row: (r.source_file, r.sheet, r.store, r.event_time, r.duration, r.duration_kind, r.employee, r.order_id) for r in found.collect()}
    assert got == {
        4: ("nrh_stat.xlsx", 2, " A & B ", "2024-04-08 12:00:00", "0.02390972", "number", "Ana", None),
        7: ("nrh_stat.xlsx", 2, "Total", None, "00:23:17", "text", None, None),
        9: ("nrh_stat.xlsx", 2, "STORE_NAME", "order_datetime ", "Duration  of dispensing", "text", "DISPENSED_BY", None),
    }
    assert {r.source_file: r.reason for r in without.collect()} == {
        "notes_hold.xlsx": "no header", "bare_hold.xlsx": "no rows", "broken_hold.xlsx": "unreadable", "empty_hold.xlsx": "unreadable", "letter.xlsx": "no domain",
    }


def damaged(content: bytes) -> dict[str, bytes]:
    """The workbook compressed and then damaged in many ways, by name: cut short, with changed bytes, and marked as encrypted."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():
            new.writestr(name, old.read(name))
    packed = out.getvalue()
    found = {f"hold cut {n}.xlsx": packed[:n] for n in range(0, len(packed), 97)}
    for n in range(0, len(packed), 11):
        found[f"hold byte {n}.xlsx"] = packed[:n] + bytes([packed[n] ^ 0x5A]) + packed[n + 1 :]
    locked = bytearray(packed)
    for mark, at in ((b"PK\x03\x04", 6), (b"PK\x01\x02", 8)):
        place = packed.find(mark)
        while place >= 0:
            locked[place + at] |= 1
            place = packed.find(mark, place + 4)
    return {**found, "hold locked.xlsx": bytes(locked)}


def test_damaged_workbooks_are_listed_and_stop_nothing(spark):
    good = workbook({1: ["HOLD DATE", "HOLD BY", "HOLDREASON"], 2: ["05/01/2026", "ANA", "Dose"]})
    books = [(name, "hold", content) for name, content in damaged(good).items()]
    found, without = report_rows(spark.createDataFrame([*books, ("hold.xlsx", "hold", good)], "filename string, domain string, content binary"))
    rows, reasons = {r.source_file for r in found.collect()}, {r.source_file: r.reason for r in without.collect()}
    assert "hold.xlsx" in rows and reasons["hold locked.xlsx"] == "unreadable"
    assert all(reasons[name] == "unreadable" for name, _, _ in books if " cut " in name)
    assert rows | set(reasons) == {name for name, _, _ in books} | {"hold.xlsx"}


@pytest.fixture()
def mailbox(spark, tmp_path):
    """A function that stores a folder of mails, each (id, file name, workbook)."""

    def store(mails: list[tuple[str, str, bytes]]) -> str:
        folder = str(tmp_path / f"mail-{len(mails)}")
        empty_reports(spark, folder, skip=("dispense_rows",))
        write_table(spark, folder, "dispense_rows", [{"row_no": 1, "source_file": "nrh.xlsx", "event_time": "01/01/2020", "order_id": "not from mail"}])
        payload = lambda name: json.dumps({"parts": [{"filename": name, "body": {"attachmentId": "a"}}]})
        messages = [(i, datetime(2026, 1, 1), payload(name)) for i, name, _ in mails]
        blobs = [(i, "a", base64.urlsafe_b64encode(content).decode().rstrip("=")) for i, _, content in mails]
        spark.createDataFrame(messages, "message_id string, received_at timestamp, payload string").write.parquet(f"{folder}/mail_messages.parquet")
        spark.createDataFrame(blobs, "message_id string, attachment_id string, data string").write.parquet(f"{folder}/workbook_blobs.parquet")
        return folder

    return store


def test_mail_is_refreshed_into_published_months(spark, tmp_path, mailbox):
    first = workbook({1: ORDERS, 2: ["03/01/2026", "P1", "Not dispensed", 7, "Ana", "S"], 3: ["03/01/2026", "P1", "Dispensed", 7, "Ana", "S"], 4: ["04/01/2026", "P2", "Dispensed", 8, "Ana", "S"]})
    later = workbook({1: ORDERS, 2: ["05/02/2026", "P3", "Dispensed", 9, "Ana", "S"]})
    holds = workbook({1: ["HOLD DATE", "HOLD BY", "HOLDREASON"], 2: ["05/01/2026", "ANA", "Dose"]})
    mails = [("m1", "nrh_1.xlsx", first), ("m2", "nrh_1.xlsx", later)]
    root = str(tmp_path / "refresh")
    figures = lambda folder: {(r.site, r.month): (r.orders, r.completion, r.stat_orders, r.holds, r["items"], r.stock_matched) for r in mailroom.mail_refresh(spark, folder, root=root).collect()}
    assert figures(mailbox(mails)) == {("NRH", "2026-01"): (2, 50.0, 0, 0, 0, None)}
    after = {("NRH", "2026-01"): (2, 50.0, 0, 1, 0, None), ("NRH", "2026-02"): (1, 100.0, 0, 0, 0, None)}
    more = mailbox([*mails, ("m3", "nrh_2.xlsx", later), ("m4", "hold.xlsx", holds), ("m5", "letter.xlsx", later)])
    assert figures(more) == after == figures(more)
    assert [tuple(r) for r in spark.read.parquet(f"{root}/landing/_no_rows").collect()] == [("letter.xlsx", "no domain")]
    assert export.published_documents(spark, f"{root}/store/documents").count() == 4 * 2 * 2


def test_useless_workbooks_name_a_later_readable_copy(spark, mailbox):
    header = ["HOLD DATE", "HOLD BY", "HOLDREASON"]
    good, bare = workbook({1: header, 2: ["05/01/2026", "ANA", "Dose"]}), workbook({1: header})
    mails = [
        ("m1", "hold.xlsx", b"no workbook"), ("m2", "hold.xlsx", bare), ("m3", "hold.xlsx", good), ("m4", "hold.xlsx", good),
        ("m5", "hold_b.xlsx", good), ("m6", "hold_b.xlsx", bare), ("m7", "hold_c.xlsx", bare), ("m8", "letter.xlsx", good), ("m9", "hold_d.xlsx", workbook({1: ["x"]})),
    ]
    folder = mailbox(mails)
    spark.createDataFrame([("m1", "a", base64.urlsafe_b64encode(good).decode())], "message_id string, attachment_id string, data string").write.parquet(f"{folder}/mail_blobs.parquet")
    got = {r.filename: tuple(r)[1:] for r in mailroom.workbook_intake(spark, folder).collect()}
    assert got == {
        "hold.xlsx": ("m1", "unreadable", 0, "m3"), "hold_b.xlsx": ("m5", "read", 1, None), "hold_c.xlsx": ("m7", "no_rows", 0, None),
        "letter.xlsx": ("m8", "unrouted", 0, None), "hold_d.xlsx": ("m9", "no_header", 0, None),
    }
