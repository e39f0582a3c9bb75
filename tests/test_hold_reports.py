"""Holds need only the names of those who dispense: same hospitals as with whole dispensing rows. All rows are made up for the tests."""

from __future__ import annotations

import re

from helpers import empty_reports, rows_of, write_table
from rxpulse.operators import holds as hold_ops
from rxpulse.plans import kpis
from rxpulse.plans.landed import HoldReports, LandedReports


def test_orders_and_patients_are_not_read_for_holds(spark, tmp_path):
    folder = str(tmp_path)
    empty_reports(spark, folder)
    plan = HoldReports(spark, folder).dispensing_staff()._jdf.queryExecution().sparkPlan().toString()
    assert re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]) == ["source_file", "event_time", "employee"]
    assert kpis.hold_reasons(spark, folder).count() == 0


def test_holds_get_the_same_hospitals_as_from_whole_rows(spark, tmp_path):
    folder = str(tmp_path)
    empty_reports(spark, folder, skip=("dispense_rows", "hold_rows"))
    staff = [
        ("nrh_a.xlsx", "Replaced"), ("nrh_b.xlsx", "Ana"), ("nrh_b.xlsx", " ana "), ("nrh_b.xlsx", "Both"), ("nrh_b.xlsx", None),
        ("wvh_a.xlsx", "Ben"), ("wvh_a.xlsx", "Both"), ("wvh_b.xlsx", "Both"), ("wvh_b.xlsx", "Both"),
    ]
    only_blank = {"row_no": 99, "source_file": "wvh_c.xlsx", "event_time": "03/02/2026", "employee": " "}  # it still replaces Cy's file
    cy = {"row_no": 98, "source_file": "wvh_b.xlsx", "event_time": "03/02/2026", "employee": "Cy"}
    lines = [{"row_no": n, "source_file": file, "event_time": "03/01/2026", "employee": name} for n, (file, name) in enumerate(staff)]
    write_table(spark, folder, "dispense_rows", [*lines, cy, only_blank])
    names = ["ANA", "Ana", "ana", "Ben", "Both", "Replaced", "Cy", None]
    reasons = ["Dose", "dose ", None, "Dose", "Dose", "Dose", "Dose", "Dose"]
    write_table(spark, folder, "hold_rows", [
        {"row_no": n, "source_file": "hold.xlsx", "event_time": "04/01/2026", "employee": name, "reason": reason}
        for n, (name, reason) in enumerate(zip(names, reasons, strict=True))
    ])
    got = rows_of(kpis.hold_reasons(spark, folder))
    assert got == [("NRH", "2026-01", "Dose", 1, 1), ("NRH", "2026-01", "Unspecified", 1, 2), ("NRH", "2026-01", "dose ", 1, 3)]
    assert got == rows_of(hold_ops.hold_reasons(LandedReports(spark, folder).holds))
