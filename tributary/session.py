"""Session settings and shared work folders.

Every job runs in UTC: windows are aligned to the epoch in UTC and zone names
only change labels. Durable output (stream checkpoints, landed tables) goes to
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Time text is read with whole-string patterns; the legacy parser would accept trailing text.
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and strict time parsing, and keep adaptive execution on."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and landed tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh private temporary folder;
    a cluster session without one is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tributary-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a new, unique folder for one run of one job under the work folder; Spark's writers make it."""
    base = work_dir(spark)
    return f"{base}/tributary/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet to the shared checkpoint folder and continue from there.

    Used where an expensive frame (decoded JSON, say) feeds two branches of a
    plan, or where the planner should know how small a frame is: it is computed
    once, later steps read only the columns they use, and a lost executor
    re-reads the written files instead of recomputing the lineage.
    """
    path = f"{run_folder(df.sparkSession, 'steps')}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
