"""Ranks and medians of groups that are spread over several tasks, against brute force."""

from __future__ import annotations

import random
from statistics import median

from pyspark.sql import functions as F

from rxpulse.operators import ranking


def test_running_totals_of_a_group_in_many_ranges(spark):
    rows = [("hot", i * 7 % 1000, i % 5) for i in range(1000)] + [("small", 3, 2), ("small", 1, 4), ("one", 0, 0)]
    df = spark.createDataFrame(rows, "g string, v int, w int").repartition(6)
    placed = ranking.running_total(df, ["g"], [F.col("v").desc()], F.col("w"), "total").collect()
    assert {tuple(r)[:3] for r in placed} == set(rows) and len(placed) == len(rows)
    for r in placed:
        assert r.total == sum(w for g, v, w in rows if g == r.g and v >= r.v)
    assert ranking.running_total(df.limit(0), ["g"], [F.col("v")], F.lit(1), "total").count() == 0


def test_medians_of_repeated_even_and_odd_values(spark):
    draw = random.Random(4)
    values = {"hot": [draw.randrange(400) / 7 for _ in range(3000)], "odd": [1.5, 0.0, 9.0], "even": [0.1, 0.2], "same": [3.0] * 4, "one": [2.5]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double").repartition(6)
    assert {r.g: r.m for r in ranking.exact_median(df, ["g"], "v", "m").collect()} == {g: median(vs) for g, vs in values.items()}
