"""The whole refresh where reports of a kind have not arrived: zeros are stored and published. Rows are made up."""

from __future__ import annotations

import json

import pytest

from helpers import empty_reports, write_table
from rxpulse.plans import export
from rxpulse.plans.refresh import Store

ROWS = {
    "dispense_rows": {"source_file": "nrh_2026-01.xlsx", "event_time": "03/01/2026", "patient_id": "P", "status": "Dispensed",
                      "order_id": "O1", "employee": "Emp One", "store": "S1"},
    "rx_items": {"source_file": "wasfaty_2026-01.xlsx", "event_time": "03/01/2026", "patient_id": "P", "encounter_id": "E1",
                 "physician": "Dr One", "medication": "Drug A"},
}


@pytest.mark.parametrize("present", [(), ("dispense_rows",), ("rx_items",), ("dispense_rows", "rx_items")], ids=str)
def test_months_without_some_reports_are_published_as_zeros(spark, tmp_path, present):
    folder, store = str(tmp_path / "reports"), str(tmp_path / "store")
    empty_reports(spark, folder, skip=present)
    for name in present:
        write_table(spark, folder, name, [{"row_no": 1, **ROWS[name]}])
    headline = {(r.domain, r.site): r.primary for r in export.monthly_refresh(spark, folder, store_root=store).collect()}
    expected = {(d, s): 0 for d in ("dispensing", "stat", "hold", "rx") for s in ("NRH", "WVH")} if present else {}
    if "dispense_rows" in present:
        expected["dispensing", "NRH"] = 1
    if "rx_items" in present:
        expected["rx", "WVH"] = 1
    assert headline == expected
    documents = [json.loads(r.json) for r in export.published_documents(spark, f"{store}/documents").collect()]
    assert {(d["domain"], d["site"]) for d in documents} == set(expected)
    for d in documents:
        names = [e["name"] for e in d["document"].get("physicians", [])]
        assert names == (["Dr One"] if (d["domain"], d["site"]) == ("rx", "WVH") and "rx_items" in present else [])


def test_readers_see_whole_publications_only(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "documents")
    store = Store(spark, str(tmp_path / "store"))
    lines = lambda *texts: lambda *_: spark.createDataFrame([(t,) for t in texts], "json string")
    read = lambda: sorted(r.json for r in export.published_documents(spark, out).collect())
    assert read() == []
    monkeypatch.setattr(export, "document_lines", lines("old a", "old b"))
    export.export_json(store, out)
    spark.createDataFrame([("new a",)], "json string").write.text(f"{out}/stopped-half-way")
    assert read() == ["old a", "old b"]
    monkeypatch.setattr(export, "document_lines", lines("new a", "new b"))
    export.export_json(store, out)
    assert read() == ["new a", "new b"]
