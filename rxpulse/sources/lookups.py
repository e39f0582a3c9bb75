"""Reading the downloaded stock and medication-map snapshots (CSV files).

Each snapshot is one CSV file with a header row. Every cell is read as text
(no type inference, so codes keep leading zeros and quantities are parsed by
the stock rules later); an empty cell is empty text, since CSV has no null,
and a column the file lacks is null. Headers are matched like report headers, and
``row_no`` numbers the rows in file order, which the last-listed-row rule of
``current_stock`` and ``current_med_map`` needs.

A missing, empty or header-only stock file empties both lookups: without stock
nothing can be matched. A missing map empties the map only.

Row numbers come from the byte offset of each split and the row's position
inside it (``monotonically_increasing_id`` keeps the position in its lower 33
bits), so numbering needs no sort and no single task: rows of later splits
always number higher. Positions are packed into 26 bits, which holds for
splits up to ``spark.sql.files.maxPartitionBytes`` of 256 MiB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rxpulse.sources.tables import MissingColumnError, header_key

STOCK_REQUIRED = ("code",)
STOCK_OPTIONAL = ("medication_name", "lc_qty", "mosool_qty", "updated_at")
MAP_REQUIRED = ("medication", "code")

_POSITION_BITS = 26


def _schema(columns: tuple[str, ...]) -> StructType:
    return StructType(
        [StructField("row_no", LongType(), False)] + [StructField(c, StringType(), True) for c in columns]
    )


def _file_size(spark: SparkSession, path: str) -> int | None:
    """Size in bytes of one file, or None when it does not exist (reads metadata, not content)."""
    try:
        row = spark.read.format("binaryFile").load(path).select("length").first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else int(row["length"])


def _row_numbers() -> F.Column:
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.shiftleft(F.input_file_block_start(), _POSITION_BITS) + position


def _read(spark: SparkSession, path: str, required: tuple[str, ...], optional: tuple[str, ...]) -> DataFrame:
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    by_key = {header_key(h): h for h in raw.columns}
    for name in required:
        if header_key(name) not in by_key:
            raise MissingColumnError(f"lookup {path} missing column: {name}")
    cells = [
        (
            F.coalesce(F.col(f"`{by_key[header_key(c)]}`"), F.lit(""))
            if header_key(c) in by_key
            else F.lit(None).cast("string")
        ).alias(c)
        for c in required + optional
    ]
    return raw.select(_row_numbers().alias("row_no"), *cells)


def read_lookup_csv(spark: SparkSession, stock_path: str, map_path: str) -> tuple[DataFrame, DataFrame]:
    """(stock_levels, med_map) from the two snapshot files, empty where the rules say so."""
    stock_columns = STOCK_REQUIRED + STOCK_OPTIONAL
    empty_stock = spark.createDataFrame([], _schema(stock_columns))
    empty_map = spark.createDataFrame([], _schema(MAP_REQUIRED))
    if not _file_size(spark, stock_path):
        return empty_stock, empty_map
    stock = _read(spark, stock_path, STOCK_REQUIRED, STOCK_OPTIONAL)
    if stock.isEmpty():
        return empty_stock, empty_map
    if not _file_size(spark, map_path):
        return stock, empty_map
    return stock, _read(spark, map_path, MAP_REQUIRED, ())
