"""Report attachments in archived mail: walking part trees and decoding bodies.

Each archived message carries its MIME part tree as JSON. The trees of all
messages are walked together, one level at a time: a level's parts are written
to the shared folder and their children are the next level, until no part has
any. The number of parts and the depth have no limit, and a lost executor
costs at most the level being written. The root part is never a candidate.
``path`` is the list of child positions from the root; ordering paths
lexicographically gives a depth-first walk that visits a part before its
children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpulse.session import run_folder


def _children(node: Column) -> Column:
    return F.expr("try_cast(variant_get({}, '$.parts') AS array<variant>)".format(node))


def message_parts(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Every non-root part of every message: (message_id, received_at, path, depth, filename, ...)."""
    root = run_folder(spark, "mail-parts")
    parents = messages.select(
        "message_id", "received_at", F.array().cast("array<int>").alias("path"), _children("try_parse_json(payload)").alias("children")
    )
    depth = 0
    while True:
        depth += 1
        nodes = parents.select("message_id", "received_at", "path", F.posexplode("children").alias("pos", "node"))
        level = nodes.select(
            "message_id",
            "received_at",
            F.concat("path", F.array("pos")).alias("path"),
            F.try_variant_get("node", "$.filename", "string").alias("filename"),
            F.try_variant_get("node", "$.mimeType", "string").alias("mime_type"),
            F.try_variant_get("node", "$.body.attachmentId", "string").alias("attachment_id"),
            F.try_variant_get("node", "$.body.size", "bigint").alias("size"),
            _children("node").alias("children"),
        )
        level.write.parquet(f"{root}/depth={depth}")
        parents = spark.read.schema(level.schema).parquet(f"{root}/depth={depth}").where(F.size("children") > 0)
        if parents.isEmpty():
            break
    parts = spark.read.schema(level.drop("children").schema.add("depth", "integer")).parquet(root)
    return parts.select("message_id", "received_at", "path", "depth", "filename", "mime_type", "attachment_id", "size")


def blob_keys(blobs: DataFrame) -> DataFrame:
    """Distinct (message_id, attachment_id) of stored bodies (a body stored twice counts once)."""
    return blobs.select("message_id", "attachment_id").distinct()


def decode_url_safe_base64(data: F.Column) -> F.Column:
    """URL-safe base64 (padding optional) to bytes."""
    return F.unbase64(F.translate(data, "-_", "+/"))


def attachment_inventory(spark: SparkSession, messages: DataFrame, blobs: DataFrame) -> DataFrame:
    parts = message_parts(spark, messages).where(F.col("filename").isNotNull() & (F.col("filename") != ""))
    bodies = blob_keys(blobs).withColumn("has_body", F.lit(True))
    ext = F.when(
        F.col("filename").contains("."), F.lower(F.substring_index(F.col("filename"), ".", -1))
    )
    return parts.join(bodies, ["message_id", "attachment_id"], "left").select(
        "message_id",
        F.array_join(F.col("path").cast("array<string>"), ".").alias("path"),
        F.col("depth").cast("int").alias("depth"),
        "filename",
        ext.alias("extension"),
        "attachment_id",
        "size",
        F.coalesce(F.col("has_body"), F.lit(False)).alias("has_body"),
    )


def workbook_candidates(spark: SparkSession, messages: DataFrame, extension: str = ".xlsx") -> DataFrame:
    """Parts whose file name ends with the workbook extension (any case) and that name an attachment."""
    return message_parts(spark, messages).where(
        F.lower(F.col("filename")).endswith(extension)
        & F.col("attachment_id").isNotNull()
        & (F.col("attachment_id") != "")
    )


def first_landings(candidates: DataFrame, blobs: DataFrame) -> DataFrame:
    """Per file name, the first candidate with a body: least received_at, then message_id, then walk order.

    Only keys are read and ranked; ``with_content`` adds the bodies of those that are to land.
    """
    return earliest(with_bodies(candidates, blobs))


def with_bodies(candidates: DataFrame, blobs: DataFrame) -> DataFrame:
    """Name and place of the candidates that have a stored body."""
    return candidates.join(blob_keys(blobs), ["message_id", "attachment_id"], "left_semi").select("filename", *OCCURRENCE)


OCCURRENCE = ("received_at", "message_id", "path", "attachment_id")


def earliest(occurrences: DataFrame) -> DataFrame:
    """The first occurrence of every file name."""
    return occurrences.groupBy("filename").agg(F.min(F.struct(*OCCURRENCE)).alias("w")).select("filename", "w.*")


def with_content(landings: DataFrame, blobs: DataFrame) -> DataFrame:
    """Landings with their decoded ``content``; of the bodies, only theirs are read past the join."""
    keys = ["message_id", "attachment_id"]
    bodies = blobs.join(landings.select(*keys).distinct(), keys, "left_semi").groupBy(*keys).agg(F.min("data").alias("data"))
    return landings.join(bodies, keys).withColumn("content", decode_url_safe_base64(F.col("data"))).drop("data")


def candidates_without_body(candidates: DataFrame, blobs: DataFrame) -> DataFrame:
    """Workbook parts that name an attachment with no stored body (reported, never landed)."""
    return candidates.join(blob_keys(blobs), ["message_id", "attachment_id"], "left_anti").select(
        "message_id", "attachment_id", "filename", F.array_join(F.col("path").cast("array<string>"), ".").alias("path")
    )
