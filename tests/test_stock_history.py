"""Hand-worked cases of stock over time and of weight settings; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from rxpulse.operators import scorecards, stock_history

HISTORY = [
    (1, "2026-01-10", "A", "1", "0"),
    (2, "2026-01-10", "B", "0", "0"),
    (3, "2026-01-20", "A", "0", None),
    (4, "2026-01-20", "A ", "5", "0"),
    (5, "2026-01-20", "B", "0", "x"),
    (6, "2026-02-05", "B", "3", "0"),
    (7, "2026-03-05", "A", "0", "0"),
    (8, "2026-03-05", "B", "0", "0"),
]


def history(spark):
    rows = [(n, datetime.fromisoformat(day + "T08:00:00"), *rest) for n, day, *rest in HISTORY]
    return spark.createDataFrame(rows, "row_no long, snapshot_at timestamp, code string, lc_qty string, mosool_qty string")


def med_map(spark):
    return spark.createDataFrame([(1, "Drug A", "A"), (2, "drug  b", "B")], "row_no long, medication string, code string")


def test_outages_and_what_was_asked_meanwhile(spark):
    items = [
        ("DRUG B", "10/01/2026", "e1", "p1"),
        ("drug b", "04/02/2026", None, "p1"),
        ("drug b", "04/02/2026", None, "p1"),
        ("drug b", "05/02/2026", "e3", "p3"),
        ("drug a", "no date", "e4", "p4"),
    ]
    rx = spark.createDataFrame(items, "medication string, event_time string, encounter_id string, patient_id string")
    got = sorted(map(tuple, stock_history.stock_outages(history(spark), rx, med_map(spark)).collect()))
    assert got == [
        ("A", date(2026, 3, 5), None, 1, 0, 0),
        ("B", date(2026, 1, 10), date(2026, 2, 5), 2, 2, 1),
        ("B", date(2026, 3, 5), None, 1, 0, 0),
    ]


def test_months_use_the_snapshot_of_their_time(spark):
    items = [("NRH", m, d) for m in ("2025-12", "2026-01", "2026-02", "2026-04") for d in ("drug a", "drug b", "other")]
    rx = spark.createDataFrame(items, "site string, month string, medication string")
    got = sorted(map(tuple, stock_history.historic_availability(rx, med_map(spark), history(spark)).collect()))
    assert got == [
        ("NRH", "2025-12", None, None, None, None, None),
        ("NRH", "2026-01", date(2026, 1, 20), 1, 1, 2, 1),
        ("NRH", "2026-02", date(2026, 2, 5), 1, 0, 1, 2),
        ("NRH", "2026-04", date(2026, 3, 5), 0, 2, 2, 1),
    ]


def test_weight_settings(spark):
    key = "site string, month string, emp_key string"
    regular = spark.createDataFrame(
        [("NRH", "2026-01", "A", 80.0, 10, 50.0), ("NRH", "2026-01", "B", 60.0, 9, 0.0)],
        f"{key}, performance_index double, stat_orders long, compliance double",
    )
    orders = spark.createDataFrame([("NRH", "2026-01", "A", 10), ("NRH", "2026-01", "B", 4)], f"{key}, orders long")
    holds = spark.createDataFrame([("NRH", "2026-01", "A", 5)], f"{key}, holds long")
    weights = {"plain": (70, 0, 30), "mixed": (50, 20, 30), "urgent": (0, 0, 100), "over": (60, 30, 20), "negative": (110, -10, 0)}
    assert scorecards.weight_faults(weights) == {"over": 110, "negative": 100}
    got = {(r.setting, r.emp_key): (r.hold_score, r.score) for r in scorecards.weighted_staff_scores(regular, orders, holds, weights).collect()}
    assert got == {
        ("plain", "A"): (50.0, 71.0), ("plain", "B"): (100.0, 60.0),
        ("mixed", "A"): (50.0, 65.0), ("mixed", "B"): (100.0, 5000.0 / 70),
        ("urgent", "A"): (50.0, 50.0), ("urgent", "B"): (100.0, None),
    }
