"""Continuous dispensing refresh over landed report rows.

Landed rows are read with Structured Streaming (file source, any batching).
Each micro-batch:

1. cleans and routes its rows and adds them to the stored row table. Each
   month has a fixed number of slots there, which batches take in turn. A batch
   is written together with what its slot held, in files of a good size, so
   that a month's files don't grow in number with the batches;
2. recomputes every (site, month) the batch touched from *all* stored rows of
   those partitions (the winner-file rule and first-row order status need the
   whole month), reading only those partitions;
3. replaces those partitions of the summary, employee and store tables.

The new contents of a slot are staged before they replace the old ones, with
the number of their batch. A replayed batch takes them from there, so a restart
neither loses rows nor counts them twice.

No state store or watermark is needed: any month can be restated by a late
row or a later file, and restating means recomputing that month whole. The
checkpoint keeps the file source's progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.operators import cleaning as clean_ops
from rxpulse.operators import dispensing as disp
from rxpulse.plans.refresh import Store, _merge
from rxpulse.session import is_missing

G = ["site", "month"]
#: How many slots the rows of a month are stored in: more make a batch cheaper to add, fewer make fewer files.
SLOTS = 8


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


def of_months(rows: DataFrame, months: DataFrame) -> DataFrame:
    """The rows of the (site, month) pairs ``months``.

    These few are named in the filter, so that of stored rows only the folders
    of these months are read, and no task gathers a month's rows.
    """
    named = [F.struct(*[F.lit(pair[c]).alias(c) for c in G]) for pair in months.select(*G).collect()]
    return rows.where(F.struct(*G).isin(named))


def that_may_count(rows: DataFrame) -> DataFrame:
    """The rows of the greatest file of each (site, month): it replaces lesser ones whole, so their rows never count again."""
    return clean_ops.of_winning_files(rows, clean_ops.file_candidates(rows))


def add_rows(
    spark: SparkSession, rows: DataFrame, batch_id: int, path: str, work: str, kept: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Add a batch's ``rows`` to those stored under ``path``; returns the (site, month) pairs that it touched.

    ``kept`` picks which rows of a slot are worth storing, at least one for each of their months.
    """
    slot, staged, marker = batch_id % SLOTS, f"{work}/slot", f"{work}/staged"
    ready = _stored(spark, marker)
    if ready is None or ready.where(F.col("batch_id") == batch_id).isEmpty():
        rows.write.mode("overwrite").parquet(f"{work}/new")
        merged = new = spark.read.schema(rows.schema).parquet(f"{work}/new")
        stored = _stored(spark, path)
        if stored is not None:
            held = of_months(stored.where(F.col("slot") == slot), new.select(*G).distinct())
            merged = new.unionByName(held.drop("slot"))
        # A staged file holds few months, so its rows go to their folders without another shuffle.
        kept(merged).hint("rebalance", *G).write.mode("overwrite").parquet(staged)
        spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("overwrite").parquet(marker)
    merged = spark.read.schema(rows.schema).parquet(staged)
    (
        merged.withColumn("slot", F.lit(slot))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*G, "slot").parquet(path)
    )
    return merged.select(*G).distinct()


def _process_batch(spark: SparkSession, store_root: str, settings: KpiSettings):
    store = Store(spark, store_root)
    rows_path = f"{store_root}/_rows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = clean_ops.dispensing_rows(batch, settings)
        touched = add_rows(spark, lines, batch_id, rows_path, f"{store_root}/_work/rows", that_may_count)
        stored = _stored(spark, rows_path)
        if stored is None:  # no batch has had a usable row yet
            return
        grain = disp.dispensing_grain(that_may_count(of_months(stored, touched).drop("slot")))
        work = f"{store_root}/_work/grain"
        grain.write.mode("overwrite").parquet(work)
        grain = spark.read.parquet(work)
        _merge(store, "dispensing", grain, f"batch-{batch_id}", settings=settings)

    return handle


def start_dispensing_stream(
    spark: SparkSession,
    landing: str,
    schema,
    store_root: str,
    checkpoint: str,
    settings: KpiSettings = DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files landing in ``landing``; results go to ``store_root``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(landing)
        .writeStream.foreachBatch(_process_batch(spark, store_root, settings))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_summary(spark: SparkSession, store_root: str) -> DataFrame:
    summary = Store(spark, store_root).table("dispensing", "summary")
    return summary.select(*G, *[c for c in summary.columns if c not in G])
