"""Stored rows of the dispensing stream: few files, and neither lost nor doubled rows. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from helpers import REPORT_COLUMNS, rows_of, write_table
from rxpulse.config import DEFAULT
from rxpulse.plans import kpis
from rxpulse.streaming import dispensing as stream

SCHEMA = "site string, month string, row_no long"


@pytest.fixture()
def large_rows(spark):
    """Spark treats every table as too large to send to all tasks unless it is told to."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def files(folder: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(folder) for name in names)


def test_files_stay_few_and_rows_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream, "SLOTS", 2)
    path, work = str(tmp_path / "rows"), str(tmp_path / "work")
    stored = lambda: sorted(tuple(r) for r in spark.read.parquet(path).select("site", "month", "row_no").collect())
    expected = []
    for batch_id in range(7):
        months = ["2026-01", "2026-02"] if batch_id == 3 else ["2026-01"]
        rows = [("NRH", month, 10 * batch_id + k) for month in months for k in range(3)]
        expected += rows
        touched = stream.add_rows(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), batch_id, path, work)
        assert {r.month for r in touched.collect()} == set(months)
    assert stored() == sorted(expected) and files(f"{path}/site=NRH/month=2026-01") == 2

    rows = spark.createDataFrame([("NRH", "2026-01", 70)], SCHEMA)
    stream.add_rows(spark, rows, 7, path, work)
    stream.add_rows(spark, rows, 7, path, work)  # replayed
    assert stored() == sorted([*expected, ("NRH", "2026-01", 70)])


def test_a_batch_that_stopped_while_replacing_its_slot_is_made_good(spark, tmp_path):
    path, work = str(tmp_path / "rows"), str(tmp_path / "work")
    rows = lambda n: spark.createDataFrame([("NRH", "2026-01", n)], SCHEMA)
    stream.add_rows(spark, rows(1), 0, path, work)
    stream.add_rows(spark, rows(2), stream.SLOTS, path, work)
    emptied = spark.createDataFrame([("NRH", "2026-01", -1, 0)], SCHEMA + ", slot int")  # the old contents are gone, the new ones not there
    emptied.write.mode("overwrite").partitionBy("site", "month", "slot").parquet(path)
    stream.add_rows(spark, rows(2), stream.SLOTS, path, work)
    assert sorted(r.row_no for r in spark.read.parquet(path).collect()) == [1, 2]


def test_only_the_months_asked_for_are_opened(spark, tmp_path):
    path = str(tmp_path / "rows")
    rows = spark.createDataFrame([("NRH", "2026-01", 1), ("NRH", "2026-02", 2), ("WVH", "2026-01", 3)], SCHEMA)
    rows.write.partitionBy("site", "month").parquet(path)
    for other in ("site=NRH/month=2026-02", "site=WVH/month=2026-01"):  # damaged on purpose: reading it would fail
        with open(f"{path}/{other}/part-damaged.parquet", "w") as file:
            file.write("no table")
    months = spark.createDataFrame([("NRH", "2026-01")], "site string, month string")
    stored = spark.read.schema(rows.schema).parquet(path)
    assert [r.row_no for r in stream.of_months(stored, months).collect()] == [1]
    assert stream.of_months(stored, months.limit(0)).count() == 0


def test_rows_of_replaced_files_are_not_kept_and_months_stay_right(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream, "SLOTS", 2)
    folder, root = str(tmp_path), str(tmp_path / "store")
    line = {"event_time": "03/01/2026", "patient_id": "P1", "status": "Dispensed", "order_id": "O1", "employee": "Ana", "store": "S"}
    late = {**line, "event_time": "2026-02-01", "order_id": "O2"}
    batches = [
        [{**line, "row_no": 1, "source_file": "nrh_a.xlsx"}, {**line, "row_no": 2, "source_file": "nrh_b.xlsx", "employee": None}, {**late, "row_no": 3, "source_file": "nrh_a.xlsx"}],
        [{**line, "row_no": 4, "source_file": "nrh_a.xlsx", "order_id": "O9"}, {**line, "row_no": 5, "source_file": None}],
        [],
        [{**line, "row_no": 6, "source_file": "nrh_b.xlsx", "order_id": None, "patient_id": None}, {**line, "row_no": 7, "source_file": "nrh_b.xlsx", "status": "Not dispensed"}],
    ]
    handle = stream._process_batch(spark, root, DEFAULT)
    for batch_id, rows in enumerate(batches):
        data = [tuple(r.get(c) for c in REPORT_COLUMNS["dispense_rows"]) for r in rows]
        schema = ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in REPORT_COLUMNS["dispense_rows"])
        handle(spark.createDataFrame(data, schema), batch_id)
    assert sorted(r.row_no for r in spark.read.parquet(f"{root}/_rows").collect()) == [2, 3, 6, 7]
    write_table(spark, folder, "dispense_rows", [r for rows in batches for r in rows])
    assert rows_of(stream.stored_summary(spark, root)) == rows_of(kpis.dispensing_summary(spark, folder))
