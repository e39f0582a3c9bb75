"""Session settings and the shared work folder of the jobs.

``build_session`` is for command-line runs; jobs take whatever session they
are given. Event times are text and are read as written; timestamp columns are
read in the session's time zone, which ``build_session`` sets to UTC.

Jobs that cut lineage or keep streaming progress write under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never a machine-local
temporary folder. Callers may pass another shared folder explicitly.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rxpulse", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (spark.checkpoint.dir).

    Only a local-mode session without one gets a fresh temporary folder (a
    single machine has no shared storage to name); a cluster session must name
    its shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job state and staging."
            )
        root = tempfile.mkdtemp(prefix="rxpulse-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def stage_together(frames: dict[str, DataFrame], purpose: str) -> dict[str, DataFrame]:
    """Write several small results as one table in the shared folder and read each back.

    For intermediate results (one row per hospital and month) that a plan
    reads several times. The write is one job, so the plans run side by side
    and each is computed exactly once; later branches read the written files
    instead of recomputing from the raw reports, and the table cuts lineage,
    so a lost executor costs only the files it was writing. Each result is
    read back by partition (only its own files) with its own column types.
    """
    first = next(iter(frames.values()))
    spark = first.sparkSession
    path = run_folder(spark, purpose)
    tagged = [df.withColumn("_part", F.lit(name)) for name, df in frames.items()]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    combined.write.partitionBy("_part").parquet(path)
    stored = spark.read.parquet(path)
    return {
        name: stored.where(F.col("_part") == name).select(
            *[F.col(field.name).cast(field.dataType).alias(field.name) for field in df.schema.fields]
        )
        for name, df in frames.items()
    }


def stage_once(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows read back from a table in the shared folder: computed once, and of a size Spark knows when it plans."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been stored yet; any other error is a fault."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def run_folder(spark: SparkSession, purpose: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job, under ``base`` or the checkpoint folder."""
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/{purpose}/{uuid.uuid4().hex}"
