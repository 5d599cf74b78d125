"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a frame as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written files, so a lost executor costs only
    the tasks it was running, and values that depend on how rows were dealt
    out stay as they are.
    """
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
