"""Each KPI query against its reference SQL, run by DuckDB over the same sf0.01 tables.

The SQL states the rules independently (DuckDB's own date parsing, window
ranking and rounding), so agreement on every row is a strong check.
"""

from __future__ import annotations

import pytest

from helpers import assert_same
from rxpulse.operators import audits, dispensing, holds, prescriptions, stat, stock_history, workload
from rxpulse.plans import kpis, reports

CASES = [
    ("dispensing_summary", kpis.dispensing_summary, dispensing.DISPENSING_SUMMARY_SQL),
    ("dispensing_by_employee", kpis.dispensing_by_employee, dispensing.DISPENSING_BY_EMPLOYEE_SQL),
    ("dispensing_by_store", kpis.dispensing_by_store, dispensing.DISPENSING_BY_STORE_SQL),
    ("staff_roster", kpis.staff_roster, dispensing.STAFF_ROSTER_SQL),
    ("roster_overlap", kpis.roster_overlap, dispensing.ROSTER_OVERLAP_SQL),
    ("order_first_status", kpis.order_first_status, dispensing.ORDER_FIRST_STATUS_SQL),
    ("stat_summary", kpis.stat_summary, stat.STAT_SUMMARY_SQL),
    ("stat_by_employee", kpis.stat_by_employee, stat.STAT_BY_EMPLOYEE_SQL),
    ("stat_by_store", kpis.stat_by_store, stat.STAT_BY_STORE_SQL),
    ("stat_breaches", kpis.stat_breaches, stat.STAT_BREACHES_SQL),
    ("stat_minutes", kpis.stat_minutes, stat.STAT_MINUTES_SQL),
    ("hold_attribution", kpis.hold_attribution, holds.HOLD_ATTRIBUTION_SQL),
    ("hold_summary", kpis.hold_summary, holds.HOLD_SUMMARY_SQL),
    ("hold_by_employee", kpis.hold_by_employee, holds.HOLD_BY_EMPLOYEE_SQL),
    ("hold_reasons", kpis.hold_reasons, holds.HOLD_REASONS_SQL),
    ("rx_summary", kpis.rx_summary, prescriptions.RX_SUMMARY_SQL),
    ("rx_availability", kpis.rx_availability, prescriptions.RX_AVAILABILITY_SQL),
    ("top_physicians", kpis.top_physicians, prescriptions.TOP_PHYSICIANS_SQL),
    ("top_medications", kpis.top_medications, prescriptions.TOP_MEDICATIONS_SQL),
    ("rx_site_attribution", kpis.rx_site_attribution, prescriptions.RX_SITE_ATTRIBUTION_SQL),
    ("rx_inventory_match", kpis.rx_inventory_match, prescriptions.RX_INVENTORY_MATCH_SQL),
    ("current_stock", kpis.current_stock, prescriptions.CURRENT_STOCK_SQL),
    ("late_file_losses", reports.late_file_losses, audits.LATE_FILE_LOSSES_SQL),
    ("stock_cover", reports.stock_cover, stock_history.STOCK_COVER_SQL),
    ("shared_hold_recovery", reports.shared_hold_recovery, workload.SHARED_HOLD_RECOVERY_SQL),
    ("stat_queue_load", reports.stat_queue_load, workload.STAT_QUEUE_LOAD_SQL),
    ("current_med_map", kpis.current_med_map, prescriptions.CURRENT_MED_MAP_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same(query(spark, odd), odd, sql)
