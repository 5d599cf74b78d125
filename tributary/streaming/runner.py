"""Running Structured Streaming jobs with durable, restartable output.

Every job writes through a checkpoint so that a stop, a lost executor or a
replayed micro-batch neither loses nor repeats output:

* append output goes to the Parquet file sink, which commits each batch
  exactly once through its own log;
* update and complete output goes through ``foreachBatch`` into one folder
  per batch id, written with overwrite, so a replayed batch rewrites the same
  folder; readers take the newest complete batch (complete mode) or reduce
  the changes to the latest row per key (update mode).

``until_done=True`` runs with an ``availableNow`` trigger: everything present
is read (in bounded steps where the source is capped) and the query stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.session import run_folder


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def state_in_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed with the query) unless the session chose.

    Complete-mode tables, long retention windows and de-duplication keep
    state that outgrows executor memory at scale; RocksDB keeps it off heap.
    The choice is recorded in each query's checkpoint, so it stays fixed
    across restarts.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_STATE)


def _trigger(df: DataFrame, writer, until_done: bool, processing_time: str | None):
    state_in_rocksdb(df.sparkSession)
    if until_done:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time) if processing_time else writer


def dedupe_stream(df: DataFrame, keys: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Drop at-least-once copies in a stream: of rows with equal keys the first one counts.

    Slices of an archive may land in any order and at any time, so no key is
    ever forgotten: an original record is never taken for a late copy. The
    state is the key alone, in RocksDB; call this after narrowing the rows, as
    they are shuffled by key.
    """
    return df.dropDuplicates(list(keys))


def append_to_files(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
                    until_done: bool = True, processing_time: str | None = None,
                    fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to a file table (exactly once through the sink's log)."""
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(df, writer, until_done, processing_time).start()


def run_batches(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, until_done: bool = True,
                processing_time: str | None = None, mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch of a stream to ``write`` with its number; a batch that is replayed keeps its number."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(df, writer, until_done, processing_time).start()


def write_batches(df: DataFrame, path: str, checkpoint: str, mode: str, until_done: bool = True,
                  processing_time: str | None = None,
                  transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Write every micro-batch of an update or complete stream to ``path/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(df, writer, until_done, processing_time).start()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder was written to its end, by the marker that Spark's writers leave last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` (none when the path does not exist yet)."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def folder_ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Ids of all ``prefix=N`` folders under ``path``."""
    return [int(name.split("=", 1)[1]) for name in subfolders(spark, path) if name.startswith(f"{prefix}=")]


def finished_folders(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Ids of the ``prefix=N`` folders under ``path`` whose write has finished."""
    return [n for n in folder_ids(spark, path, prefix) if is_complete(spark, f"{path}/{prefix}={n}")]


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All finished batch folders written by ``write_batches``, with their ``batch_id``.

    Before any batch is written the result is empty, with ``schema`` (the
    stream's columns) when given.
    """
    ids = finished_folders(spark, path, "batch_id")
    if not ids and schema is not None:
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.option("basePath", path).parquet(*[f"{path}/batch_id={n}" for n in sorted(ids)])


def latest_batch(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest batch written by ``write_batches`` (the current result of a complete-mode job)."""
    ids = finished_folders(spark, path, "batch_id")
    if not ids:
        if schema is not None:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no batch written under {path}")
    return spark.read.parquet(f"{path}/batch_id={max(ids)}")


def latest_rows(changes: DataFrame, keys: Sequence[str], order: str = "batch_id") -> DataFrame:
    """Reduce a changelog (update-mode batches) to the current row per key.

    The newest version of each key wins; it is an aggregate of a struct, so it
    combines before the shuffle.
    """
    rest = [c for c in changes.columns if c not in keys and c != order]
    newest = F.max_by(F.struct(*[F.col(f"`{c}`") for c in rest]), F.col(order))
    picked = changes.groupBy(*keys).agg(newest.alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest])


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def new_run(spark: SparkSession, job: str) -> tuple[str, str]:
    """Fresh (output folder, checkpoint folder) for one run of a job."""
    base = run_folder(spark, job)
    return f"{base}/out", f"{base}/checkpoint"


def write_split_batches(df: DataFrame, flag: str, good_path: str, bad_path: str, checkpoint: str,
                        until_done: bool = True, processing_time: str | None = None,
                        good_cols: Sequence[str] | None = None, bad_cols: Sequence[str] | None = None) -> StreamingQuery:
    """Append each micro-batch's rows to two tables by a boolean column (kept rows, quarantine).

    Every batch lands in ``batch_id=N`` folders written with overwrite, so a
    replayed batch replaces its own output and nothing is repeated.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col(flag)).drop(flag)
        bad = batch.where(~F.col(flag)).drop(flag)
        (good.select(*good_cols) if good_cols else good).write.mode("overwrite").parquet(
            f"{good_path}/batch_id={batch_id}")
        (bad.select(*bad_cols) if bad_cols else bad).write.mode("overwrite").parquet(
            f"{bad_path}/batch_id={batch_id}")
        batch.unpersist()

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(df, writer, until_done, processing_time).start()


def merge_batches(df: DataFrame, path: str, checkpoint: str,
                  merge: Callable[[DataFrame | None, DataFrame], DataFrame], until_done: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Maintain a keyed table from a stream of changes, one version folder per batch.

    Version N is ``merge(version N-1, batch N)``, written to ``version=N``; a
    replayed batch recomputes the same version, so the merge is idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = None
        if batch_id > 0:
            previous = spark.read.parquet(f"{path}/version={batch_id - 1}")
        merge(previous, batch).write.mode("overwrite").parquet(f"{path}/version={batch_id}")

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(df, writer, until_done, processing_time).start()


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version written by ``merge_batches``."""
    ids = finished_folders(spark, path, "version")
    if not ids:
        raise FileNotFoundError(f"no version written under {path}")
    return spark.read.parquet(f"{path}/version={max(ids)}")
