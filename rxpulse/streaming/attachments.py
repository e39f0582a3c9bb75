"""Continuous landing of workbook attachments as report mails are archived.

Two streams follow each other. The first reads archived messages, walks their
parts and notes every workbook that has a stored body (the attachment table
already holds all bodies). The second keeps, in Spark's state store, the first
occurrence of every workbook name (by received_at, then message_id, then walk
order) and writes the files of those names that a batch brought. So a batch
costs what arrived, however much has landed before, and the final state equals
the batch landing over all messages, whatever the batching. A replayed batch
notes the same occurrences and writes the same files again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rxpulse.config import DEFAULT, KpiSettings
from rxpulse.plans.mailroom import write_files
from rxpulse.session import is_missing
from rxpulse.sources import mail

FOUND = "_found"
LANDED = "_landed"


def _note_workbooks(spark: SparkSession, blobs: DataFrame, found: str, settings: KpiSettings):
    def handle(batch: DataFrame, batch_id: int) -> None:
        mail.first_landings(mail.workbook_candidates(spark, batch, settings.report_extension), blobs).write.mode("append").parquet(found)

    return handle


def _write_landed(spark: SparkSession, blobs: DataFrame, landing: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        recorded = f"{landing}/{LANDED}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(recorded)
        write_files(spark.read.schema(batch.schema).parquet(recorded), blobs, landing)

    return handle


def _found_workbooks(spark: SparkSession, found: str, messages: StructType) -> DataFrame:
    """The noted occurrences as a stream; their folder is made if no message has arrived yet."""
    schema = f"filename string, received_at {messages['received_at'].dataType.simpleString()}, message_id string, path array<int>, attachment_id string"
    try:
        spark.read.schema(schema).parquet(found)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        spark.createDataFrame([], schema).write.parquet(found)
    return spark.readStream.schema(schema).parquet(found)


def start_attachment_stream(
    spark: SparkSession,
    messages_landing: str,
    schema: StructType,
    blobs: DataFrame,
    landing: str,
    checkpoint: str,
    settings: KpiSettings = DEFAULT,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Note the workbooks of all messages that have arrived, then start landing them; returns the stream that lands."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = f"{landing}/{FOUND}"

    def start(stream: DataFrame, handle, name: str) -> StreamingQuery:
        writer = stream.writeStream.outputMode("update").foreachBatch(handle)
        return writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()

    start(reader.parquet(messages_landing), _note_workbooks(spark, blobs, found, settings), "messages").awaitTermination()
    return start(mail.earliest(_found_workbooks(spark, found, schema)), _write_landed(spark, blobs, landing), "workbooks")


def landed_state(spark: SparkSession, landing: str, blobs: DataFrame) -> DataFrame:
    """Every landed workbook with its content."""
    landed = mail.earliest(spark.read.parquet(f"{landing}/{LANDED}"))
    return mail.with_content(landed, blobs).select("filename", "message_id", "attachment_id", "content")
