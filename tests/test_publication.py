"""The log of published figures against a replay: for each run, the summaries' reference SQL over the files landed so far."""

from __future__ import annotations

import os

import duckdb
import pytest

from helpers import empty_reports, write_table
from rxpulse.operators import dispensing, holds, prescriptions, stat
from rxpulse.plans import reports

SUMMARIES = {
    "dispensing": ("orders", dispensing.DISPENSING_SUMMARY_SQL), "stat": ("orders", stat.STAT_SUMMARY_SQL),
    "hold": ("holds", holds.HOLD_SUMMARY_SQL), "rx": ("items", prescriptions.RX_SUMMARY_SQL),
}
LANDED = "regexp_extract(source_file, '[0-9]{4}-[0-9]{2}')"


def replay(folder: str) -> set[tuple]:
    con, path = duckdb.connect(), lambda name: f"read_parquet('{os.path.join(folder, name)}.parquet{'/*.parquet' if os.path.isdir(os.path.join(folder, name + '.parquet')) else ''}')"
    tables = ("dispense_rows", "stat_orders", "hold_rows", "rx_items")
    for name in ("physician_rules", "med_map", "stock_levels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {path(name)}")
    months = {m for name in tables for (m,) in con.execute(f"SELECT DISTINCT {LANDED} FROM {path(name)}").fetchall() if m}
    log, before = set(), {}
    for run in sorted(months):
        for name in tables:
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {path(name)} WHERE {LANDED} BETWEEN '0' AND '{run}'")
        after = {
            (domain, site, month): n
            for domain, (column, sql) in SUMMARIES.items()
            for site, month, n in con.execute(f"SELECT site, month, {column} FROM ({sql}) q").fetchall()
        }
        log |= {(run, *k, before.get(k, 0), after.get(k, 0)) for k in before.keys() | after.keys() if before.get(k, 0) != after.get(k, 0)}
        before = after
    return log


@pytest.mark.parametrize("data", ["odd", "sf0001"])
def test_log_equals_a_replay(spark, data, request):
    folder = request.getfixturevalue(data)
    got = [tuple(r) for r in reports.publication_history(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == replay(folder)


def test_holds_are_withdrawn_when_an_employee_appears_at_both_sites(spark, tmp_path):
    """Rows are made up."""
    folder = str(tmp_path)
    empty_reports(spark, folder, skip=("dispense_rows", "hold_rows"))
    order = {"event_time": "03/01/2026", "patient_id": "P", "status": "Dispensed", "employee": "Ana", "store": "S"}
    write_table(spark, folder, "dispense_rows", [
        {**order, "row_no": 1, "order_id": "O1", "source_file": "nrh_2026-01.xlsx"}, {**order, "row_no": 2, "order_id": None, "source_file": "nrh_2026-01.xlsx"},
        {**order, "row_no": 3, "order_id": "O2", "source_file": "wvh_2026-02.xlsx"}, {**order, "row_no": 4, "order_id": "O3", "source_file": "nrh_a_2026-03.xlsx"},
        {**order, "row_no": 5, "order_id": "O4", "source_file": "wvh.xlsx"},
    ])
    write_table(spark, folder, "hold_rows", [{"row_no": 1, "source_file": "hold_2026-01.xlsx", "event_time": "04/01/2026", "employee": "ANA"}])
    got = {tuple(r) for r in reports.publication_history(spark, folder).collect()}
    assert got == replay(folder) == {
        ("2026-01", "dispensing", "NRH", "2026-01", 0, 2), ("2026-01", "hold", "NRH", "2026-01", 0, 1),
        ("2026-02", "dispensing", "WVH", "2026-01", 0, 1), ("2026-02", "hold", "NRH", "2026-01", 1, 0),
        ("2026-03", "dispensing", "NRH", "2026-01", 2, 1),
    }
    empty = str(tmp_path / "none")
    empty_reports(spark, empty)
    assert reports.publication_history(spark, empty).count() == 0
