"""Refreshing on top of a dashboard document. All report rows and documents are made up for the tests."""

from __future__ import annotations

import json

import pytest

from helpers import empty_reports, write_table
from rxpulse.plans import takeover
from rxpulse.plans.refresh import Store, run_monthly, stored_rows
from rxpulse.sources.tables import open_tables


def dispensed(row_no, source_file, day, order_id, employee, store="S1"):
    return {
        "row_no": row_no, "source_file": source_file, "event_time": day, "patient_id": "P1", "status": "Dispensed",
        "order_id": order_id, "employee": employee, "store": store,
    }


def hold(row_no, day, employee, reason="Döse «x»"):
    return {"row_no": row_no, "source_file": "hold.xlsx", "event_time": day, "employee": employee, "reason": reason}


OLD = {
    "dispense_rows": [
        dispensed(1, "nrh_z.xlsx", "03/01/2026", "O1", "Ána"), dispensed(2, "nrh_z.xlsx", "03/01/2026", "O2", "Bo", None),
        dispensed(3, "nrh_z.xlsx", "03/02/2026", "O3", "Ána", 'S "2"'),
    ],
    "stat_orders": [
        {"row_no": 1, "source_file": "stat_nrh.xlsx", "event_time": "01/01/2026", "order_id": "O1", "duration": "12", "duration_kind": "number",
         "store": "S1", "employee": "Ána"},
        {"row_no": 2, "source_file": "stat_nrh.xlsx", "event_time": "01/02/2026", "order_id": "O1", "duration": "40", "duration_kind": "number"},
    ],
    "hold_rows": [hold(1, "04/01/2026", "Ána"), hold(2, "04/01/2026", "Ána", None), hold(3, "04/01/2026", "Bo")],
    "rx_items": [{"row_no": 1, "source_file": "wasfaty.xlsx", "event_time": "04/01/2026", "patient_id": "P1", "encounter_id": "E1", "medication": "m"}],
}
# Ána now works at both hospitals: her new hold has no hospital, her old ones stay. February is replaced, though its file name is less.
NEW = {
    "dispense_rows": [dispensed(1, "nrh_a.xlsx", "05/02/2026", "O4", "Cy"), dispensed(2, "wvh_a.xlsx", "05/03/2026", "O5", "Ána")],
    "hold_rows": [hold(1, "06/03/2026", "Ána"), hold(2, "06/03/2026", "Bo")],
}


@pytest.fixture()
def reports(spark, tmp_path):
    def write(name: str, tables: dict):
        folder = str(tmp_path / name)
        empty_reports(spark, folder)
        for table, rows in tables.items():
            write_table(spark, folder, table, rows)
        return open_tables(spark, folder)

    return write


@pytest.fixture()
def old_store(spark, tmp_path, reports):
    tables = reports("old", OLD)
    return run_monthly(spark, tables.folder, str(tmp_path / "old-store"))


def test_a_document_read_back_gives_the_same_tables(spark, tmp_path, old_store):
    document = takeover.write_document(old_store, str(tmp_path / "document"))
    taken = Store(spark, str(tmp_path / "taken"))
    takeover.take_over(taken, document)
    before, after = (sorted(tuple(r) for r in stored_rows(s).collect()) for s in (old_store, taken))
    assert before == after
    assert any("Döse «x»" in r[-1] for r in after) and any('"store":null' in r[-1] for r in after)


def test_new_reports_replace_their_months_and_no_others(tmp_path, reports, old_store):
    document = takeover.write_document(old_store, str(tmp_path / "document"))
    merged = takeover.refresh_document(document, reports("new", NEW), str(tmp_path / "merged"))
    assert {tuple(r) for r in takeover.stored_months(merged).collect()} == {
        ("dispensing", "NRH", "2026-01", 2, 2, "document"),
        ("dispensing", "NRH", "2026-02", 1, 1, "refresh"),
        ("dispensing", "WVH", "2026-03", 1, 1, "refresh"),
        ("stat", "NRH", "2026-01", 1, 1, "document"),
        ("stat", "NRH", "2026-02", 1, 0, "document"),
        ("hold", "NRH", "2026-01", 3, 2, "document"),
        ("hold", "NRH", "2026-03", 1, 1, "refresh"),
        ("rx", "WVH", "2026-01", 1, None, "document"),
    }
    again = takeover.read_document(merged.spark, str(tmp_path / "merged/document"))
    assert {(r.site, r.month) for r in again["hold"].collect()} == {("NRH", "2026-01"), ("NRH", "2026-03")}


def test_measures_beside_the_lists_and_filled_gaps(spark, tmp_path):
    gap = {"holds": 0, "employees": [], "reasons": []}
    month = {"holds": 2, "employees": [{"key": "BO", "name": "Bo", "holds": 2}], "reasons": [{"reason": "r", "count": 2}]}
    items = {"items": 3, "prescriptions": 2, "patients": 1, "mom": 0, "per1000": 0, "despite_availability": None, "physicians": []}
    path = tmp_path / "dashboard.json"
    path.write_text(json.dumps({"months": ["2025-01"], "hold": {"NRH": {"2025-01": month, "2025-02": gap}}, "outpatient": {"WVH": {"2025-01": items}}}))
    store = Store(spark, str(tmp_path / "store"))
    takeover.take_over(store, str(path), {"rx": "outpatient"})
    assert {tuple(r) for r in takeover.stored_months(store).collect()} == {
        ("hold", "NRH", "2025-01", 2, 1, "document"), ("rx", "WVH", "2025-01", 3, None, "document"),
    }


def test_a_damaged_document_stops_the_takeover(spark, tmp_path):
    path = tmp_path / "dashboard.json"
    path.write_text('{"hold": {"NRH": {"2025-01"')  # deliberately cut off
    with pytest.raises(Exception, match="(?i)malformed"):
        takeover.take_over(Store(spark, str(tmp_path / "store")), str(path))
