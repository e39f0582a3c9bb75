"""Track scores, supervisor ratings and final scores against values worked out by hand. Staff and rows are made up."""

from __future__ import annotations

from datetime import datetime

import pytest

from rxpulse.operators import scorecards

JAN = "2026-01"


@pytest.fixture(scope="module")
def staff(spark):
    rows = [
        (1, "ANA", "Staff", "Regular Staff"), (2, "BEN", "Staff", "Inventory"), (3, "CAM", "Supervisor", "Inventory"),
        (4, "DEE", "Staff", "Clinical"), (5, "ELI", "Manager", "Clinical"), (6, "FAY", "Manager", "Management"), (7, "GUS", "Supervisor", "Regular Staff"),
    ]
    return spark.createDataFrame(rows, "employee_id long, emp_key string, role string, track string")


@pytest.fixture(scope="module")
def activity(spark):
    day = datetime(2026, 1, 31, 23, 59)
    rows = [("NRH", day, 2, " Movement", None)] * 3 + [("NRH", day, 3, "movement", None)] * 8 + [("WVH", day, 2, "movement", None)]
    rows += [("NRH", day, 1, "movement", None)] * 20  # not on the inventory track
    rows += [("NRH", day, 4, "intervention", x) for x in (True, True, False, None)] + [("NRH", day, 5, "Intervention", True), ("NRH", day, 5, "review", True)]
    rows += [("NRH", datetime(2026, 2, 1), 4, "review", None), ("NRH", None, 2, "review", None)]
    return spark.createDataFrame(rows, "site string, event_time timestamp, employee_id long, activity string, accepted boolean")


def test_activity_counts(activity):
    got = {(r.site, r.month, r.employee_id, r.activity): (r.events, r.accepted) for r in scorecards.staff_activity_monthly(activity).collect()}
    assert got["NRH", JAN, 2, "movement"] == (3, 0) and got["NRH", JAN, 4, "intervention"] == (4, 2)
    assert got["NRH", "2026-02", 4, "review"] == (1, 0) and len(got) == 9


def test_inventory_scores_compare_peers_of_a_site_and_month(activity, staff):
    got = {(r.site, r.employee_id): (r.month, r.requests, r.score) for r in scorecards.inventory_track_score(activity, staff).collect()}
    assert got == {("NRH", 3): (JAN, 8, 100.0), ("NRH", 2): (JAN, 3, 37.5), ("WVH", 2): (JAN, 1, 100.0)}


def test_clinical_scores_weigh_only_the_parts_that_exist(activity, staff):
    got = {(r.month, r.employee_id): tuple(r)[3:] for r in scorecards.clinical_track_score(activity, staff).collect()}
    assert got == {
        (JAN, 4): (4, 2, 0, 100.0, 50.0, 0.0, (4000 + 1750 + 0) / 100),
        (JAN, 5): (1, 1, 1, 25.0, 100.0, 100.0, (1000 + 3500 + 2500) / 100),
        ("2026-02", 4): (0, 0, 1, None, None, 100.0, 100.0),
    }


def test_regular_staff_need_ten_urgent_orders_for_their_compliance_to_count(spark, staff):
    performance = spark.createDataFrame([("NRH", JAN, "ANA", 80.0), ("WVH", JAN, "ANA", 60.0), ("NRH", JAN, "GUS", 50.0), ("NRH", JAN, "BEN", 90.0)], "site string, month string, emp_key string, performance_index double")
    stat = spark.createDataFrame([("NRH", JAN, "ANA", 10, 50.0), ("WVH", JAN, "ANA", 9, 10.0)], "site string, month string, emp_key string, orders long, compliance double")
    got = {(r.site, r.emp_key): (r.stat_orders, r.compliance, r.score) for r in scorecards.regular_staff_score(performance, stat, staff).collect()}
    assert got == {("NRH", "ANA"): (10, 50.0, 71.0), ("WVH", "ANA"): (9, 10.0, 60.0), ("NRH", "GUS"): (0, None, 50.0)}


def test_ratings_use_valid_rows_and_explain_the_others(spark):
    rows = [
        (1, 1, "2026-1", "Operational", 1.0, 5), (2, 1, "01/2026", "operational ", 3.0, 1), (3, 1, JAN, "Administrative", 2.0, 4),
        (4, 1, JAN, "Clinical", 1.0, 5), (5, 1, JAN, None, 1.0, 5), (6, 1, JAN, "Operational", 0.0, 5), (7, 1, JAN, "Operational", None, 5),
        (8, 1, JAN, "Operational", 1.0, 6), (9, 1, JAN, "Operational", 1.0, None), (10, 1, "2026-13", "Operational", 1.0, 5), (11, 1, None, "Operational", 1.0, 5),
    ]
    evals = spark.createDataFrame(rows, "eval_id long, employee_id long, month string, category string, weight double, score_1_to_5 int")
    got = {(r.month, r.category): (r.criteria, r.score) for r in scorecards.manual_evaluation_score(evals).collect()}
    assert got == {(JAN, "Operational"): (2, 40.0), (JAN, "Administrative"): (1, 80.0)}
    reasons = {r.eval_id: r.reason for r in scorecards.invalid_evaluations(evals).collect()}
    assert reasons == {4: "bad_category", 5: "bad_category", 6: "bad_weight", 7: "bad_weight", 8: "bad_score", 9: "bad_score", 10: "bad_month", 11: "bad_month"}


def test_final_scores_split_by_role(spark, staff):
    track = lambda rows, key: spark.createDataFrame(rows, f"site string, month string, {key}, score double")
    regular = track([("NRH", JAN, "ANA", 80.0), ("WVH", JAN, "ANA", 60.0), ("NRH", JAN, "GUS", 50.0), ("NRH", JAN, "FAY", 90.0)], "emp_key string")
    inventory = track([("NRH", JAN, 2, 40.0), ("NRH", JAN, 3, 100.0), ("NRH", JAN, 6, 30.0)], "employee_id long")
    clinical = track([("NRH", JAN, 5, 70.0)], "employee_id long")
    ratings = [(3, JAN, "Administrative", 60.0), (5, JAN, "Administrative", 20.0), (6, JAN, "Administrative", 50.0), (7, "2026-02", "Administrative", 10.0), (4, JAN, "Operational", 10.0)]
    manual = spark.createDataFrame(ratings, "employee_id long, month string, category string, score double")
    got = {(r.employee_id, r.month): (r.activity, r.admin, r.final) for r in scorecards.role_weighted_score(staff, regular, inventory, clinical, manual).collect()}
    assert {k: tuple(x if x is None else round(x, 9) for x in v) for k, v in got.items()} == {
        (1, JAN): (70.0, None, 70.0), (2, JAN): (40.0, None, 40.0), (3, JAN): (100.0, 60.0, 80.0), (5, JAN): (70.0, 20.0, 50.0),
        (6, JAN): (60.0, 50.0, 56.0), (7, JAN): (50.0, None, None), (7, "2026-02"): (None, 10.0, None),
    }
