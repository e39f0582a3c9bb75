"""Header matching of landed reports: normalised names, last colliding header wins, missing fails."""

from __future__ import annotations

import pytest

from rxpulse.sources.tables import MissingColumnError, conform_columns, header_key


def test_header_key_keeps_underscores():
    assert header_key("  Order_ID ") == "ORDER_ID"
    assert header_key("order  id") == "ORDER ID"
    assert header_key("ORDER ID") != header_key("order_id")


def test_conform_renames_and_last_colliding_header_wins(spark):
    headers = ["Row_No", " source_file", "EVENT_TIME", "Patient_ID", "status", "order_id",
               "ORDER_ID ", "Employee", "store", "Item Description"]
    df = spark.createDataFrame([(1, "f.xlsx", "01/02/2024", "P1", "Dispensed", "old", "new", "A", "S", "x")], headers)
    out = conform_columns(df, "dispensing")
    assert out.columns == ["row_no", "source_file", "event_time", "patient_id", "status", "order_id",
                           "employee", "store", "Item Description"]
    row = out.first()
    assert row["order_id"] == "new"
    assert row["Item Description"] == "x"


def test_conform_fails_on_missing_required_column(spark):
    df = spark.createDataFrame([(1, "f.xlsx", "01/02/2024", "E")], ["row_no", "source_file", "event_time", "employee"])
    with pytest.raises(MissingColumnError, match="reason"):
        conform_columns(df, "hold")


def test_conform_keeps_optional_column_when_present(spark):
    cols = ["row_no", "source_file", "event_time", "patient_id", "encounter_id", "physician", "medication",
            " Medication_Type"]
    df = spark.createDataFrame([(1, "f.xlsx", "t", "p", "e", "d", "m", "tablet")], cols)
    assert "medication_type" in conform_columns(df, "rx").columns
