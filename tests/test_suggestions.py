"""Alike medication names against a comparison of all pairs; the names are made up for the test."""

from __future__ import annotations

import random

from rxpulse.operators.suggestions import med_map_suggestions


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_all_pairs(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("AB5", k=rng.randint(1, 9))) for _ in range(120)]
    stock = [(i, f"C{i % 50}", name.lower() if i % 3 else None) for i, name in enumerate(names)]
    wanted = sorted(set(names[60:] + ["ABBA 5", ""]))
    last = {code: name for _, code, name in stock}
    digits = lambda s: [c for c in s if c.isdigit()]
    expected = {
        (m, code, name.upper(), edits(m, name.upper()), 3)
        for m in wanted if m
        for code, name in last.items()
        if name and digits(m) == digits(name) and edits(m, name.upper()) <= 2
    }
    unmapped = spark.createDataFrame([(m, 3) for m in wanted], "med_key string, items long")
    got = med_map_suggestions(unmapped, spark.createDataFrame(stock, "row_no long, code string, medication_name string"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and expected
