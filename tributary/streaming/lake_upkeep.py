"""Compaction of a lake that a stream appends small files to.

A compaction writes the rows of all files that the lake has at that moment into
few large ones, beside a list of the files they came from. Both count from the
moment the last of them is complete, so readers see the old files or the new
ones; files that the ingest adds meanwhile are not on the list and are read as
before. The small files themselves stay for readers that began earlier and for
the ingest's own log, which names them; ``covered_files`` tells which ones
nobody needs any more.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.streaming.runner import finished_folders, folder_ids

#: What a file of a compacted partition holds, about.
FILE_BYTES = 128 << 20


def _lake_files(spark: SparkSession, lake: str, schema: StructType) -> list[str]:
    return [unquote(f) for f in spark.read.schema(schema).parquet(lake).inputFiles()]


def covered_files(spark: SparkSession, compacted: str) -> list[str]:
    """Files of the lake whose rows the newest compaction holds."""
    done = finished_folders(spark, f"{compacted}/rows", "run")
    return [r.file for r in spark.read.parquet(f"{compacted}/files/run={max(done)}").collect()] if done else []


def compact(spark: SparkSession, lake: str, compacted: str, schema: StructType, partitions: Sequence[str]) -> None:
    """Write all rows of the lake to ``compacted`` in few files per partition; does nothing when no file was added since.

    A partition gets one file for every ``FILE_BYTES`` it holds, and never more
    than it had. Small partitions share a task, a large one is split over several.
    """
    files = _lake_files(spark, lake, schema)
    if not set(files) - set(covered_files(spark, compacted)):
        return
    run = max(folder_ids(spark, f"{compacted}/files", "run"), default=-1) + 1
    spark.createDataFrame([(f,) for f in files], "file string").write.parquet(f"{compacted}/files/run={run}")
    rows = spark.read.schema(schema).option("basePath", lake).parquet(*files)
    sizes = rows.select(*[F.col(c).alias(f"_of_{c}") for c in partitions], "_metadata.file_path", "_metadata.file_size").distinct()
    pieces = F.least(F.count("*"), F.ceil(F.sum("file_size") / FILE_BYTES)).alias("_pieces")
    sizes = sizes.groupBy(*[f"_of_{c}" for c in partitions]).agg(pieces)
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in partitions]
    piece = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in partitions]), "_pieces")
    (rows.join(F.broadcast(sizes), same).repartition(*partitions, piece).select(*rows.columns)
     .write.partitionBy(*partitions).parquet(f"{compacted}/rows/run={run}"))


def read_compacted(spark: SparkSession, lake: str, compacted: str, schema: StructType) -> DataFrame:
    """All rows of the lake: the newest compaction and the files added since."""
    done = finished_folders(spark, f"{compacted}/rows", "run")
    if not done:
        return spark.read.schema(schema).parquet(lake)
    rows = spark.read.schema(schema).parquet(f"{compacted}/rows/run={max(done)}")
    added = sorted(set(_lake_files(spark, lake, schema)) - set(covered_files(spark, compacted)))
    return rows.unionByName(spark.read.schema(schema).option("basePath", lake).parquet(*added)) if added else rows
