"""Hand-worked cases: small report tables whose expected KPIs were derived by hand from the rules."""

from __future__ import annotations

import pytest

from helpers import empty_reports, write_table
from rxpulse.plans import kpis, refresh, reports

NRH = "nrh_dispensing_2026-01.xlsx"


def _by(rows, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in rows}


@pytest.fixture(scope="module")
def dispensing_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dispensing"))
    empty_reports(spark, folder, skip=("dispense_rows",))
    rows = [
        (1, "05/01/2026", "P1", "Dispensed", "O1", "Emp One", "S1"),
        (2, "05/01/2026", "P1", "Not Dispensed", "O1", "EMP ONE", "S2"),
        (3, "06/01/2026", "P2", "Not Dispensed", "O2", "emp one", "S1"),
        (4, "06/01/2026", "P2", "Dispensed", "O2", "Emp Two", "S1"),
        (5, "07/01/2026", "P3", "Undispensed", "O3", "Emp One", "S1"),
        (6, "08/01/2026", "P4", "Dispensed - see note", "O4", " ", "S1"),
        (7, "junk", "P5", "Dispensed", "O5", "Emp Two", "S1"),
    ]
    cols = ("row_no", "event_time", "patient_id", "status", "order_id", "employee", "store")
    write_table(spark, folder, "dispense_rows", [dict(zip(cols, r), source_file=NRH) for r in rows])
    return folder


def test_dispensing_summary(spark, dispensing_folder):
    (row,) = kpis.dispensing_summary(spark, dispensing_folder).collect()
    assert (row.site, row.month) == ("NRH", "2026-01")
    assert (row.patients, row.orders, row.dispensed, row.not_dispensed, row.completion) == (4, 4, 2, 2, 50.0)


def test_dispensing_leaderboard(spark, dispensing_folder):
    emp = _by(kpis.dispensing_by_employee(spark, dispensing_folder).collect(), "emp_key")
    one, two = emp[("EMP ONE",)], emp[("EMP TWO",)]
    assert (one["patients"], one["orders"], one["dispensed"], one["completion"]) == (3, 3, 2, 66.7)
    assert (one["workload_index"], one["performance_index"], one["position"], one["name"]) == (100.0, 80.0, 1, "Emp One")
    assert (two["orders"], two["completion"], two["workload_index"], two["performance_index"]) == (1, 100.0, 33.3, 73.3)
    assert one["store_count"] == 2 and two["position"] == 2


def test_dispensing_store_shares(spark, dispensing_folder):
    stores = _by(kpis.dispensing_by_store(spark, dispensing_folder).collect(), "emp_key", "store")
    assert stores[("EMP ONE", "S1")]["share"] == 100.0
    assert stores[("EMP ONE", "S2")]["share"] == 33.3
    assert stores[("EMP TWO", "S1")]["share"] == 100.0


@pytest.fixture(scope="module")
def stat_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stat"))
    empty_reports(spark, folder, skip=("stat_orders",))
    rows = [
        (1, "0:30", "text", "Emp One", "S1"),
        (2, "0.03125", "number", "Emp One", "S1"),
        (3, "1", "number", "Emp One", "S2"),
        (4, "0:10:30", "text", "Emp One", "S1"),
        (5, "-5", "number", "Emp One", "S1"),
        (6, "abc", "text", "Emp One", "S1"),
        (7, "60", "number", " ", "S1"),
    ]
    cols = ("row_no", "duration", "duration_kind", "employee", "store")
    write_table(
        spark,
        folder,
        "stat_orders",
        [dict(zip(cols, r), source_file="nrh_stat_2026-01.xlsx", event_time="10/01/2026 08:00", order_id=f"U{r[0]}") for r in rows],
    )
    return folder


def test_stat_summary_and_employee(spark, stat_folder):
    (s,) = kpis.stat_summary(spark, stat_folder).collect()
    assert (s.orders, s.within, s.over, s.compliance) == (5, 3, 2, 60.0)
    (e,) = kpis.stat_by_employee(spark, stat_folder).collect()
    assert (e.orders, e.within, e.over, e.compliance, e.avg) == (4, 3, 1, 75.0, 21.6)
    assert e.median == 20.2  # half-even on 20.25; Spark's round would give 20.3
    shares = _by(kpis.stat_by_store(spark, stat_folder).collect(), "store")
    assert shares[("S1",)]["share"] == 75.0 and shares[("S2",)]["share"] == 25.0


def test_stat_minutes_forms(spark, stat_folder):
    minutes = {r.row_no: r.minutes for r in kpis.stat_minutes(spark, stat_folder).collect()}
    assert minutes == {1: 30.0, 2: 45.0, 3: 1.0, 4: 10.5, 7: 60.0}


def test_text_durations(spark):
    from pyspark.sql import functions as F

    from rxpulse.functions import duration_minutes

    cases = [("1 day 02:00:00", 1560.0), ("1:75", 135.0), ("0.5", 0.5), ("100:00", None), ("1 day, 2:00:00", None),
             ("2 days 1:30", 2970.0), ("0:01:30.5", 1.0 + 30.5 / 60), ("12d", None), ("7:5", None), ("1:00:00:00", None), ("", None)]
    df = spark.createDataFrame([(c, "text") for c, _ in cases], "d string, k string")
    got = [r.m for r in df.select(duration_minutes(F.col("d"), F.col("k")).alias("m")).collect()]
    assert got == [m for _, m in cases]


@pytest.fixture(scope="module")
def hold_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("holds"))
    empty_reports(spark, folder, skip=("dispense_rows", "hold_rows"))
    disp = [
        (1, "nrh_dispensing_2026-01.xlsx", "Emp One"),
        (2, "nrh_dispensing_2026-01.xlsx", "Emp Two"),
        (3, "wvh_dispensing_2026-01.xlsx", "EMP TWO"),
        (4, "wvh_dispensing_2026-01.xlsx", "Emp Three"),
    ]
    write_table(
        spark,
        folder,
        "dispense_rows",
        [
            {"row_no": r, "source_file": f, "event_time": "03/01/2026", "patient_id": "P", "status": "Dispensed",
             "order_id": f"O{r}", "employee": e, "store": "S1"}
            for r, f, e in disp
        ],
    )
    holds = [(1, "Emp One", "Dose"), (2, "emp one", "dose"), (3, "Emp Three", None), (4, "Emp Two", "Dose"), (5, "Emp Four", "Dose")]
    write_table(
        spark,
        folder,
        "hold_rows",
        [{"row_no": r, "source_file": "hold_report_2026-01.xlsx", "event_time": "2026-01-09", "employee": e, "reason": x}
         for r, e, x in holds],
    )
    return folder


def test_hold_attribution(spark, hold_folder):
    status = {r.row_no: (r.site, r.status) for r in kpis.hold_attribution(spark, hold_folder).collect()}
    assert status == {
        1: ("NRH", "attributed"), 2: ("NRH", "attributed"), 3: ("WVH", "attributed"),
        4: (None, "shared"), 5: (None, "unknown"),
    }
    summary = {r.site: r.holds for r in kpis.hold_summary(spark, hold_folder).collect()}
    assert summary == {"NRH": 2, "WVH": 1}
    (nrh,) = [r for r in kpis.hold_by_employee(spark, hold_folder).collect() if r.site == "NRH"]
    assert (nrh.emp_key, nrh.name, nrh.holds) == ("EMP ONE", "Emp One", 2)
    reasons = {(r.site, r.reason): r["count"] for r in kpis.hold_reasons(spark, hold_folder).collect()}
    assert reasons == {("NRH", "Dose"): 1, ("NRH", "dose"): 1, ("WVH", "Unspecified"): 1}


@pytest.fixture(scope="module")
def rx_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("rx"))
    empty_reports(spark, folder, skip=("rx_items", "physician_rules", "med_map", "stock_levels"))
    write_table(
        spark,
        folder,
        "physician_rules",
        [
            {"physician_key": "DR 0", "site": "NRH"},
            {"physician_key": "DR 3", "site": "NRH", "type_contains": "CHRON"},
        ],
    )
    write_table(
        spark,
        folder,
        "med_map",
        [
            {"row_no": 1, "medication": "Med X", "code": "C9"},
            {"row_no": 2, "medication": "MED X", "code": "C1"},
            {"row_no": 3, "medication": "Med Y", "code": "C2"},
            {"row_no": 4, "medication": "Med Z", "code": "C3"},
        ],
    )
    write_table(
        spark,
        folder,
        "stock_levels",
        [
            {"row_no": 1, "code": "C1", "lc_qty": "abc", "mosool_qty": "4"},
            {"row_no": 2, "code": "C2", "lc_qty": "9", "mosool_qty": "0"},
            {"row_no": 3, "code": "C2", "lc_qty": "0", "mosool_qty": "0"},
        ],
    )
    items = [
        (1, "P1", "E1", "Dr 0", "Med X", "Acute"),
        (2, "P1", "E1", "Dr 0", "Med Y", "Acute"),
        (3, "P2", "E2", "Dr 3", "Med Z", "Chronic"),
        (4, "P3", "E3", "Dr 3", "Med Q", "Acute"),
        (5, "P4", "E4", None, "Med Q", None),
    ]
    cols = ("row_no", "patient_id", "encounter_id", "physician", "medication", "medication_type")
    write_table(
        spark,
        folder,
        "rx_items",
        [dict(zip(cols, r), source_file="wasfaty_items_2026-01.xlsx", event_time="12/01/2026 09:30") for r in items],
    )
    return folder


def test_rx_attribution_and_stock(spark, rx_folder):
    summary = _by(kpis.rx_summary(spark, rx_folder).collect(), "site")
    assert (summary[("NRH",)]["items"], summary[("NRH",)]["prescriptions"], summary[("NRH",)]["patients"]) == (3, 2, 2)
    assert (summary[("WVH",)]["items"], summary[("WVH",)]["prescriptions"], summary[("WVH",)]["patients"]) == (2, 2, 2)
    avail = _by(kpis.rx_availability(spark, rx_folder).collect(), "site")
    nrh, wvh = avail[("NRH",)], avail[("WVH",)]
    assert (nrh["despite_availability"], nrh["due_to_unavailability"]) == (1, 1)
    assert (nrh["inventory_matched_items"], nrh["inventory_unmatched_items"]) == (2, 1)
    assert all(wvh[c] is None for c in ("despite_availability", "due_to_unavailability",
                                        "inventory_matched_items", "inventory_unmatched_items"))
    names = {(r.site, r.name): r["count"] for r in kpis.top_physicians(spark, rx_folder).collect()}
    assert names[("WVH", "Unknown")] == 1 and names[("NRH", "Dr 0")] == 2


def test_routing(spark, tmp_path):
    folder = str(tmp_path)
    empty_reports(spark, folder, skip=("dispense_rows",))
    names = ["nrh_wasfaty_hold.xlsx", "threshold_nrh.xlsx", "nrh_status.xlsx", "westvalley_jan.XLSX",
             "stat.xlsx", "dispensing.xlsx", "nrh_dispensing.pdf", "WVH and NRH.xlsx"]
    write_table(spark, folder, "dispense_rows", [{"row_no": i, "source_file": n} for i, n in enumerate(names)])
    got = {r.source_file: (r.kind, r.site) for r in reports.route_report_files(spark, folder).collect()}
    assert got == {
        "nrh_wasfaty_hold.xlsx": ("rx", None),
        "threshold_nrh.xlsx": ("hold", None),
        "nrh_status.xlsx": ("stat", "NRH"),
        "westvalley_jan.XLSX": ("dispensing", "WVH"),
        "stat.xlsx": (None, None),
        "dispensing.xlsx": (None, None),
        "nrh_dispensing.pdf": (None, "NRH"),
        "WVH and NRH.xlsx": ("dispensing", "NRH"),
    }


def _orders_file(name: str, month: str, orders: int, start: int) -> list[dict]:
    mm, yyyy = month[5:], month[:4]
    return [
        {"row_no": start + i, "source_file": name, "event_time": f"02/{mm}/{yyyy}", "patient_id": f"P{i}",
         "status": "Dispensed", "order_id": f"{name}-{month}-{i}", "employee": "Emp One", "store": "S1"}
        for i in range(orders)
    ]


def test_refresh_replaces_partitions_and_keeps_others(spark, tmp_path):
    history, update, store = str(tmp_path / "history"), str(tmp_path / "update"), str(tmp_path / "store")
    empty_reports(spark, history, skip=("dispense_rows",))
    empty_reports(spark, update, skip=("dispense_rows",))
    write_table(spark, history, "dispense_rows",
                _orders_file("nrh_0.xlsx", "2025-11", 7, 0) + _orders_file("nrh_0.xlsx", "2026-01", 9, 100))
    write_table(spark, update, "dispense_rows",
                _orders_file("nrh_1.xlsx", "2026-01", 5, 0) + _orders_file("nrh_1.xlsx", "2026-02", 3, 100)
                + _orders_file("nrh_2.xlsx", "2026-01", 2, 200))
    refresh.dispensing_refresh(spark, history, store_root=store).collect()
    result = refresh.dispensing_refresh(spark, update, store_root=store).collect()
    orders = {(r.site, r.month): r.orders for r in result}
    assert orders == {
        ("NRH", "2025-11"): 7, ("NRH", "2026-01"): 2, ("NRH", "2026-02"): 3,
        ("WVH", "2025-11"): 0, ("WVH", "2026-01"): 0, ("WVH", "2026-02"): 0,
    }
    again = refresh.dispensing_refresh(spark, update, store_root=store).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, result))
    employees = refresh.Store(spark, store).table("dispensing", "employees").collect()
    assert {(r.month, r.orders) for r in employees} == {("2025-11", 7), ("2026-01", 2), ("2026-02", 3)}
