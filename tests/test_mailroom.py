"""Landing workbooks from mail: part walk, first occurrences, reruns and streaming. All mails are made up for the tests."""

from __future__ import annotations

import base64
import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from rxpulse.plans.mailroom import file_name, land_attachments
from rxpulse.sources import mail
from rxpulse.streaming.attachments import landed_state, start_attachment_stream

MESSAGES = "message_id string, received_at string, payload string"
BLOBS = "message_id string, attachment_id string, data string"


def part(name: str, attachment: str, parts: list | None = None) -> dict:
    return {"filename": name, "body": {"attachmentId": attachment, "size": 3}, "parts": parts or []}


def body(text: str) -> str:
    return base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")


@pytest.fixture()
def archive(spark):
    deep = part("deep.XLSX", "d")
    for _ in range(7):
        deep = {"parts": [deep]}
    rows = [
        ("m2", "2026-01-02", json.dumps({"parts": [part("a.xlsx", "1", [part("a.xlsx", "2")]), part("x/b.xlsx", "3")]})),
        ("m1", "2026-01-03", json.dumps({"parts": [part("a.xlsx", "1"), part("y/b.xlsx", "2"), part("gone.xlsx", "9")]})),
        ("m3", "2026-01-04", json.dumps({"filename": "root.xlsx", "parts": [deep, part("note.txt", "t")]})),
        ("m4", "2026-01-01", None),
        ("m5", "2026-01-01", "not json"),
    ]
    bodies = [("m2", "1", "first>?"), ("m2", "1", "first>?"), ("m2", "2", "inner"), ("m2", "3", "xb"), ("m1", "1", "late"), ("m1", "2", "yb"), ("m3", "d", "deep")]
    return spark.createDataFrame(rows, MESSAGES), spark.createDataFrame([(m, a, body(t)) for m, a, t in bodies], BLOBS)


LANDED = {"a.xlsx": b"first>?", "x/b.xlsx": b"xb", "y/b.xlsx": b"yb", "deep.XLSX": b"deep"}


def contents(df) -> dict:
    rows = df.collect()
    assert len({r.filename for r in rows}) == len(rows)
    return {r.filename: bytes(r.content) for r in rows}


def files(folder: str) -> dict:
    return {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder) if name.lower().endswith(".xlsx")}


def test_parts_are_walked_to_any_depth(spark, archive):
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "2")
    try:
        parts = {(r.message_id, tuple(r.path)): r.filename for r in mail.message_parts(spark, archive[0]).collect()}
    finally:
        spark.conf.unset("spark.sql.cteRecursionLevelLimit")
    assert parts[("m2", (0, 0))] == "a.xlsx" and parts[("m3", (0,) * 8)] == "deep.XLSX"
    assert len(parts) == 3 + 3 + 9


def test_each_name_lands_once_and_reruns_add_nothing(spark, archive, scratch_dir):
    assert contents(land_attachments(spark, *archive, scratch_dir)) == LANDED
    assert files(scratch_dir) == {file_name(n): c for n, c in LANDED.items()}
    assert land_attachments(spark, *archive, scratch_dir).count() == 0
    assert [r.filename for r in spark.read.parquet(f"{scratch_dir}/_no_body").collect()] == ["gone.xlsx"]


def test_stream_lands_the_same_in_any_order(spark, archive, scratch_dir):
    messages, blobs = archive
    for arrived in ("m4", "m1", "m2", "m3"):
        messages.where(f"message_id = '{arrived}'").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        start_attachment_stream(
            spark, f"{scratch_dir}/in", messages.schema, blobs, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
        ).awaitTermination()
    assert contents(landed_state(spark, f"{scratch_dir}/out", blobs)) == LANDED
    assert files(f"{scratch_dir}/out") == {file_name(n): c for n, c in LANDED.items()}


def test_damaged_state_stops_the_stream(spark, archive, scratch_dir):
    messages, blobs = archive
    os.makedirs(f"{scratch_dir}/out/_found")
    with open(f"{scratch_dir}/out/_found/part-0.parquet", "w") as damaged:
        damaged.write("deliberately damaged")
    messages.write.parquet(f"{scratch_dir}/in")
    with pytest.raises(StreamingQueryException, match="part-0.parquet"):
        start_attachment_stream(
            spark, f"{scratch_dir}/in", messages.schema, blobs, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
        ).awaitTermination()
    assert files(f"{scratch_dir}/out") == {}
