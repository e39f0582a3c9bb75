"""Month grids, comparisons over months and nested lists against values worked out by hand. Rows are made up."""

from __future__ import annotations

import pytest

from rxpulse.operators import calendar, lists

SITE_MONTH = "site string, month string"


@pytest.fixture(scope="module")
def summaries(spark):
    make = lambda rows, columns: spark.createDataFrame(rows, f"{SITE_MONTH}, {columns}")
    return {
        "dispensing": make([("NRH", "2025-12", 7, 5, 71.4), ("WVH", "2026-03", 2, 0, 0.0)], "orders long, patients long, completion double"),
        "stat": make([("NRH", "2025-12", 4, 50.0)], "orders long, compliance double"),
        "hold": make([], "holds long"),
        "rx": make([("NRH", "2025-12", 8, 6), ("NRH", "2026-01", 10, 9), ("NRH", "2026-03", 5, 5), ("WVH", "2026-03", 3, 2)], "items long, prescriptions long"),
    }


@pytest.fixture(scope="module")
def availability(spark):
    return spark.createDataFrame([("NRH", "2025-12", 3), ("WVH", "2026-03", None)], f"{SITE_MONTH}, inventory_matched_items long")


def test_axis_numbers_the_months_that_have_data(summaries):
    assert {r.month: r.position for r in calendar.month_axis(list(summaries.values())).collect()} == {"2025-12": 1, "2026-01": 2, "2026-03": 3}


def test_every_domain_gets_every_site_and_month(summaries, availability):
    axis = calendar.month_axis(list(summaries.values()))
    first = {"dispensing": "orders", "stat": "orders", "hold": "holds", "rx": "items"}
    stock = availability.withColumnRenamed("inventory_matched_items", "stock_matched")
    rows = calendar.densify_months(axis, summaries, first, stock).collect()
    assert len(rows) == 4 * 2 * 3
    assert {(r.domain, r.site, r.month): (r.primary, r.stock_matched) for r in rows if r.has_data} == {
        ("dispensing", "NRH", "2025-12"): (7, None), ("dispensing", "WVH", "2026-03"): (2, None), ("stat", "NRH", "2025-12"): (4, None),
        ("rx", "NRH", "2025-12"): (8, 3), ("rx", "NRH", "2026-01"): (10, None), ("rx", "NRH", "2026-03"): (5, None), ("rx", "WVH", "2026-03"): (3, None),
    }
    assert {(r.primary, r.stock_matched) for r in rows if not r.has_data} == {(0, None)}


def test_overview_lines_up_all_domains(summaries, availability):
    axis = calendar.month_axis(list(summaries.values()))
    got = {(r.site, r.month): tuple(r)[2:] for r in calendar.site_month_overview(axis, *summaries.values(), availability).collect()}
    assert len(got) == 6
    assert got["NRH", "2025-12"] == (7, 71.4, 4, 50.0, 0, 8, 6, 3)
    assert got["WVH", "2026-03"] == (2, 0.0, 0, 0.0, 0, 3, 2, None)
    assert got["WVH", "2026-01"] == (0, 0.0, 0, 0.0, 0, 0, 0, None)


def test_changes_compare_neighbouring_calendar_months(summaries):
    got = {(r.site, r.month): (r.prev_items, r.mom) for r in calendar.rx_month_over_month(summaries["rx"]).collect()}
    assert got == {("NRH", "2025-12"): (None, None), ("NRH", "2026-01"): (8, 25.0), ("NRH", "2026-03"): (None, None), ("WVH", "2026-03"): (None, None)}


def test_prescriptions_per_thousand_patients(summaries):
    got = {(r.site, r.month): (r.patients_dispensing, r.per1000) for r in calendar.rx_per_thousand(summaries["rx"], summaries["dispensing"]).collect()}
    assert got == {("NRH", "2025-12"): (5, 1200.0), ("NRH", "2026-01"): (None, None), ("NRH", "2026-03"): (None, None), ("WVH", "2026-03"): (0, None)}


def test_activity_of_an_employee_over_domains(spark):
    key = f"{SITE_MONTH}, emp_key string"
    orders = lambda rows: spark.createDataFrame(rows, f"{key}, orders long")
    holds = spark.createDataFrame([("NRH", "2026-01", "CAM", 3), ("NRH", "2026-01", "ANA", 1)], f"{key}, holds long")
    got = calendar.employee_cross_domain_activity(orders([("NRH", "2026-01", "ANA", 9)]), orders([("NRH", "2026-01", "ANA", 2), ("WVH", "2026-01", "ANA", 4)]), holds)
    assert {tuple(r) for r in got.collect()} == {("NRH", "2026-01", "ANA", 9, 2, 1), ("WVH", "2026-01", "ANA", 0, 4, 0), ("NRH", "2026-01", "CAM", 0, 0, 3)}


def test_stores_are_listed_by_orders_then_name_with_unnamed_last(spark):
    key = f"{SITE_MONTH}, emp_key string"
    place = ("NRH", "2026-01", "ANA")
    employees = spark.createDataFrame([place, ("NRH", "2026-01", "BEN")], key)
    stores = spark.createDataFrame(
        [(*place, "b", 2, 1, 20.0), (*place, None, 2, 2, 20.0), (*place, "Z", 2, 2, 20.0), (*place, "c", 4, 3, 40.0)],
        f"{key}, store string, orders long, patients long, share double",
    )
    got = {(r.domain, r.emp_key): r for r in lists.ordered_store_lists(employees, stores, employees.limit(1), stores.drop("patients").limit(0)).collect()}
    assert [tuple(s) for s in got["dispensing", "ANA"].stores] == [("c", 4, 3, 40.0), ("Z", 2, 2, 20.0), ("b", 2, 1, 20.0), (None, 2, 2, 20.0)]
    assert got["dispensing", "ANA"].store_count == 4 and got["dispensing", "BEN"].stores == [] and len(got) == 3


def test_breakdowns_list_their_keys_in_order(spark):
    make = lambda rows, columns: spark.createDataFrame([("NRH", "2026-01", *r) for r in rows], f"{SITE_MONTH}, {columns}")
    got = lists.ordered_breakdown_lists(
        make([("b",), ("a",), ("C",)], "emp_key string"),
        make([("b", 2), ("a", 2), ("z", 5)], "emp_key string, holds long"),
        make([("dose", 1), ("Dose", 1), ("stock", 3)], "reason string, count long"),
    )
    assert {r.list: (r["items"], r.entries) for r in got.collect()} == {
        "stat_employees": (["C", "a", "b"], 3), "hold_employees": (["z", "a", "b"], 3), "hold_reasons": (["stock", "Dose", "dose"], 3),
    }
