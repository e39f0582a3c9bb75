"""The CSV snapshot reader: exact round trip, file order across splits, and the emptying rules."""

from __future__ import annotations

import os

from helpers import rows_of
from rxpulse.operators import prescriptions as rx
from rxpulse.sources.lookups import read_lookup_csv


def _single_csv(df, folder: str) -> str:
    writer = df.coalesce(1).write.option("header", True)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder)
    return next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv"))


def test_round_trip_gives_the_same_current_lookups(spark, sf001, scratch_dir):
    stock = spark.read.parquet(f"{sf001}/stock_levels.parquet")
    med_map = spark.read.parquet(f"{sf001}/med_map.parquet")
    stock_csv = _single_csv(stock.orderBy("row_no").drop("row_no"), f"{scratch_dir}/stock")
    map_csv = _single_csv(med_map.orderBy("row_no").drop("row_no"), f"{scratch_dir}/map")
    got_stock, got_map = read_lookup_csv(spark, stock_csv, map_csv)
    assert rows_of(rx.current_stock(got_stock)) == rows_of(rx.current_stock(stock))
    assert rows_of(rx.current_med_map(got_map)) == rows_of(rx.current_med_map(med_map))


def test_row_numbers_follow_file_order_across_splits(spark, scratch_dir):
    path = f"{scratch_dir}/stock.csv"
    codes = [f"{i:06d}" for i in range(3000)]
    with open(path, "w") as f:
        f.write("Code ,lc_qty\n")
        f.writelines(f"{c},{i % 7}\n" for i, c in enumerate(codes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        stock, _ = read_lookup_csv(spark, path, f"{scratch_dir}/no-map.csv")
        assert stock.rdd.getNumPartitions() > 1
        ordered = [r["code"] for r in stock.orderBy("row_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ordered == codes


def test_stock_file_without_rows_empties_both_lookups(spark, scratch_dir):
    stock_path = f"{scratch_dir}/stock.csv"
    map_path = f"{scratch_dir}/map.csv"
    with open(stock_path, "w") as f:
        f.write("code,lc_qty\n")
    with open(map_path, "w") as f:
        f.write("medication,code\nParacetamol 500mg,0012\n")
    stock, med_map = read_lookup_csv(spark, stock_path, map_path)
    assert stock.count() == 0 and med_map.count() == 0


def test_short_stock_file_is_read(spark, scratch_dir):
    path = f"{scratch_dir}/stock.csv"
    with open(path, "w") as f:
        f.write("code\n0012\n")
    stock, _ = read_lookup_csv(spark, path, f"{scratch_dir}/absent.csv")
    assert [r.code for r in stock.collect()] == ["0012"]


def test_missing_map_empties_only_the_map(spark, scratch_dir):
    stock_path = f"{scratch_dir}/stock.csv"
    with open(stock_path, "w") as f:
        f.write("code,lc_qty,mosool_qty\n0012,3,\n")
    stock, med_map = read_lookup_csv(spark, stock_path, f"{scratch_dir}/absent.csv")
    assert med_map.count() == 0
    row = stock.first()
    assert row["code"] == "0012" and row["lc_qty"] == "3"
    assert row["mosool_qty"] == "" and row["medication_name"] is None


def test_missing_stock_empties_both(spark, scratch_dir):
    stock, med_map = read_lookup_csv(spark, f"{scratch_dir}/absent.csv", f"{scratch_dir}/absent-map.csv")
    assert stock.count() == 0 and med_map.count() == 0
    assert "row_no" in stock.columns and "code" in med_map.columns
