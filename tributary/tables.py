"""Access to the named input tables of a source folder.

A table named ``t`` lives at ``{source_dir}/t.parquet``, either as one Parquet
file or as a folder of Parquet files. Batch reads go through ``read_table`` so
column pruning and filters reach the scan; streaming reads go through
``stream_table``, which treats the table as a growing folder of files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.session import use_utc


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    use_utc(spark)
    return spark.read.parquet(table_path(source_dir, name))


def table_schema(spark: SparkSession, source_dir: str, name: str):
    return read_table(spark, source_dir, name).schema


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table: new files are picked up as they land.

    A table stored as a single file is streamed from its folder with a glob
    filter on its file name, since file streams list folders.
    """
    use_utc(spark)
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(table_schema(spark, source_dir, name))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.replace("file:", "")
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)
