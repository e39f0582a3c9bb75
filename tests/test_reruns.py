"""Reruns leave stored partitions as they were, also after a run that stopped half-way. Rows are made up."""

from __future__ import annotations

from helpers import empty_reports, write_table
from rxpulse.plans import refresh
from rxpulse.session import stage_once


def test_changes_are_counted_per_partition(spark):
    schema = "domain string, site string, month string, table string, row string"
    row = lambda month, text: ("stat", "NRH", month, "summary", text)
    before = spark.createDataFrame([row("2026-01", "a"), row("2026-01", "a"), row("2026-02", "b"), row("2026-03", "c")], schema)
    after = spark.createDataFrame([row("2026-01", "a"), row("2026-02", "x"), row("2026-03", "c"), row("2026-04", "d")], schema)
    got = {r.month: (r.stored_rows, r.changed_rows) for r in refresh.partition_changes(before, after).collect()}
    assert got == {"2026-01": (2, 1), "2026-02": (1, 2), "2026-03": (1, 0), "2026-04": (0, 1)}


def test_a_rerun_repairs_a_stopped_run(spark, tmp_path):
    folder, root = str(tmp_path / "reports"), str(tmp_path / "store")
    empty_reports(spark, folder, skip=("dispense_rows",))
    write_table(spark, folder, "dispense_rows", [
        {"row_no": i, "source_file": "nrh_2026-01.xlsx", "event_time": "03/01/2026", "patient_id": f"P{i}", "status": "Dispensed",
         "order_id": f"O{i}", "employee": f"Emp {i % 3}", "store": "S1"}
        for i in range(9)
    ])
    refresh.dispensing_refresh(spark, folder, store_root=root)
    store = refresh.Store(spark, root)
    before = stage_once(refresh.stored_rows(store), "before")
    half = stage_once(store.table("dispensing", "employees").where("emp_key = 'EMP 1'"), "half")
    store.write("dispensing", "employees", half, "stopped before its summary")
    assert refresh.partition_changes(before, refresh.stored_rows(store)).first().changed_rows == 3
    refresh.dispensing_refresh(spark, folder, store_root=root)
    assert [r.changed_rows for r in refresh.partition_changes(before, refresh.stored_rows(refresh.Store(spark, root))).collect()] == [0]
