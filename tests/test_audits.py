"""Audits of landed reports against values worked out by hand. Rows are made up."""

from __future__ import annotations

import pytest

from rxpulse.operators import audits

DISPENSE = "row_no long, source_file string, event_time string, status string, employee string"
JAN, COPY, FEB = "nrh_2026-01.xlsx", "nrh_2026-01 (1).xlsx", "nrh_2026-02.xlsx"


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        (1, JAN, "03/01/2026", "Dispensed", "Ana  B"), (2, JAN, "03/01/2026", "Dispensed", "Ana  B"), (3, JAN, "junk", None, None),
        (4, COPY, "03/01/2026", "Dispensed", "Ana  B"), (5, COPY, "junk", None, None), (6, COPY, "junk", None, None),
        (7, FEB, "31/01/2026", "NOT DISPENSED", "ana b"), (8, FEB, "01/02/2026", "Undispensed", " ANA B "), (9, "dispensing.xlsx", "01/02/2026", "Pending", "Ana  B"),
        (10, "nrh_2026-02 (1).xlsx", "31/01/2026", "NOT DISPENSED", "ana b"), (11, "nrh_2026-02 (1).xlsx", "01/02/2026", "Undispensed", " ANA B "),
    ]
    return {"dispensing": spark.createDataFrame(rows, DISPENSE)}


def test_statuses_that_count_as_dispensed(reports):
    got = {r.status: (r.is_dispensed, r.rows) for r in audits.dispensed_status_flags(reports["dispensing"]).collect()}
    assert got == {"Dispensed": (True, 3), None: (False, 3), "NOT DISPENSED": (False, 2), "Undispensed": (True, 2), "Pending": (False, 1)}


def test_spellings_behind_a_name(reports):
    got = {r.employee: (r.emp_key, r.rows) for r in audits.employee_name_variants([reports["dispensing"]] * 2).collect()}
    assert got == {"Ana  B": ("ANA B", 8), "ana b": ("ANA B", 4), " ANA B ": ("ANA B", 4), None: ("", 6)}


def test_rows_repeated_within_a_file(reports):
    got = {(r.first_row_no, r.source_file, r.copies) for r in audits.duplicate_report_rows(reports).collect()}
    assert got == {(1, JAN, 2), (5, COPY, 2)}


def test_copies_are_compared_with_repeats_counted(reports):
    got = {r.source_file: (r.original, r.rows, r.original_rows, r.identical) for r in audits.resent_files(reports).collect()}
    assert got == {COPY: (JAN, 3, 3, False), "nrh_2026-02 (1).xlsx": (FEB, 2, 2, True)}


def test_rows_of_another_month_than_their_file(reports):
    assert [tuple(r) for r in audits.late_month_rows(reports).collect()] == [("dispensing", "2026-02", "2026-01", 2)]


def test_unusable_rows_have_a_reason(reports):
    got = {r.row_no: r.reason for r in audits.report_row_quarantine(reports).collect()}
    assert got == {3: "bad_time", 5: "bad_time", 6: "bad_time", 9: "unrouted"}


def test_first_spelling_names_an_employee(spark):
    schema = "site string, month string, emp_key string, employee string, row_no long"
    rows = spark.createDataFrame([("NRH", "2026-01", "ANA B", "ANA B", 5), ("NRH", "2026-01", "ANA B", " Ana B ", 2), ("NRH", "2026-01", "", " ", 1)], schema)
    assert [tuple(r) for r in audits.employee_display_names({"stat": rows}).collect()] == [("stat", "NRH", "2026-01", "ANA B", "Ana B")]


def test_stock_rows_that_cannot_be_used(spark):
    rows = [(1, " C1", "1", "2"), (2, "C1", "1", "2"), (3, None, "1", "1"), (4, " ", "1", "1"), (5, "C2", "abc", "1"), (6, "C3", "-1", "1"), (7, "C4", "12.0", "0"), (8, "C5", None, "1")]
    got = {r.row_no: r.reason for r in audits.stock_quantity_issues(spark.createDataFrame(rows, "row_no long, code string, lc_qty string, mosool_qty string")).collect()}
    assert got == {1: "superseded", 3: "no_code", 4: "no_code", 5: "bad_quantity", 6: "negative_quantity", 8: "bad_quantity"}


def test_medications_and_physicians_behind_their_keys(spark):
    items = spark.createDataFrame([("Drug A", "Dr X"), ("DRUG  a", "dr x"), ("Drug B", None), ("Drug C", "Dr Y"), ("Drug D", "Dr Y")], "medication string, physician string")
    med_map = spark.createDataFrame([(1, "drug b", " "), (2, "Drug C", "C9"), (3, "Drug D", "C1")], "row_no long, medication string, code string")
    stock = spark.createDataFrame([(1, "C1", "1", "0")], "row_no long, code string, lc_qty string, mosool_qty string")
    got = {r.med_key: (r.reason, r["items"], r.spellings) for r in audits.unmapped_medications(items, med_map, stock).collect()}
    assert got == {"DRUG A": ("no_mapping", 2, 2), "DRUG B": ("empty_code", 1, 1), "DRUG C": ("code_not_in_stock", 1, 1)}
    rules = spark.createDataFrame([("DR X", "NRH", "CHRON"), ("DR Z", "NRH", None)], "physician_key string, site string, type_contains string")
    names = {r.physician: (r.physician_key, r["items"], r.rule_site, r.conditional) for r in audits.physician_name_variants(items, rules).collect()}
    assert names == {"Dr X": ("DR X", 1, "NRH", True), "dr x": ("DR X", 1, "NRH", True), None: ("", 1, None, None), "Dr Y": ("DR Y", 2, None, None)}
