"""Streaming edit-feed jobs: the partitioned lake, a live row count, and windowed tables over the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tributary.plans.edits import LAKE_COLUMNS, LAKE_PARTITIONS, WINDOW, audience_summary, decode_edits, per_user_windows, window_summary
from tributary.streaming.lake_upkeep import compact, read_compacted
from tributary.streaming.runner import (append_to_files, dedupe_stream, latest_batch, latest_rows, new_run,
                                        read_batches, run_batches, run_until_done, write_batches)
from tributary.streaming.stored_table import StoredTable
from tributary.tables import stream_table


EXACT_SERVER = "exact_server_name"
#: The most files that one batch adds to a partition of the lake, and so the most tasks that share a large partition.
FILES_PER_BATCH = 4


def _stored(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(EXACT_SERVER, StringType())])


def _lake_columns(lake: DataFrame) -> DataFrame:
    return lake.withColumn("server_name", F.col(EXACT_SERVER)).select(*LAKE_COLUMNS)


def start_edit_lake(spark: SparkSession, source_dir: str, lake: str, checkpoint: str, until_done: bool = True):
    """Append decoded changes to Parquet partitioned by change date and server (exactly once).

    Rows of one partition are brought together first; otherwise every task
    would write a small file to every partition.
    """
    records = dedupe_stream(stream_table(spark, source_dir, "edit_events"))
    rows = decode_edits(records, collapse_copies=False)[0]
    # A folder name can't tell an empty name from a missing one, so the exact text is a data column, too.
    rows = rows.withColumn(EXACT_SERVER, F.col("server_name"))
    share = F.pmod(F.xxhash64("event_timestamp", "id", "meta_id", "title", "user"), F.lit(FILES_PER_BATCH))
    rows = rows.repartition("change_timestamp_date", F.nullif("server_name", F.lit("")), share)
    return append_to_files(rows, lake, checkpoint, partition_by=LAKE_PARTITIONS, until_done=until_done)


def read_lake(spark: SparkSession, lake: str, schema) -> DataFrame:
    """The lake as a batch table, with partition columns typed by the schema."""
    return _lake_columns(spark.read.schema(_stored(schema)).parquet(lake))


def stream_lake(spark: SparkSession, lake: str, schema) -> DataFrame:
    return _lake_columns(spark.readStream.schema(_stored(schema)).parquet(lake))


def live_row_count(spark: SparkSession, lake: str, schema, out: str, checkpoint: str, until_done: bool = True):
    """A live row count of the lake read as a stream (complete mode)."""
    count = stream_lake(spark, lake, schema).agg(F.count(F.lit(1)).alias("rows"))
    return write_batches(count, out, checkpoint, "complete", until_done=until_done)


def _lake_schema(spark: SparkSession, source_dir: str):
    from tributary.tables import read_table

    return decode_edits(read_table(spark, source_dir, "edit_events"))[0].schema


def land_lake(spark: SparkSession, source_dir: str) -> tuple[str, object]:
    """Land the edit lake for this run; returns its folder and schema."""
    lake, checkpoint = new_run(spark, "edit_lake")
    run_until_done(start_edit_lake(spark, source_dir, lake, checkpoint))
    return lake, _lake_schema(spark, source_dir)


def run_live_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, schema = land_lake(spark, source_dir)
    out, checkpoint = new_run(spark, "edit_lake_row_count")
    run_until_done(live_row_count(spark, lake, schema, out, checkpoint))
    return latest_batch(spark, out, "rows bigint").agg(F.coalesce(F.max("rows"), F.lit(0)).alias("qty"))


def start_edits_per_user_window(spark: SparkSession, lake: str, schema, out: str, checkpoint: str,
                                until_done: bool = True, delay: str = WINDOW):
    """Changes per user and window, watermarked on change time, emitted as updates."""
    stream = stream_lake(spark, lake, schema).where(F.col("change_timestamp").isNotNull()).withWatermark(
        "change_timestamp", delay)
    return write_batches(per_user_windows(stream), out, checkpoint, "update", until_done=until_done)


def run_edits_per_user_window(spark: SparkSession, source_dir: str) -> DataFrame:
    lake, schema = land_lake(spark, source_dir)
    out, checkpoint = new_run(spark, "edits_per_user_window")
    run_until_done(start_edits_per_user_window(spark, lake, schema, out, checkpoint))
    changes = read_batches(spark, out, "start timestamp, end timestamp, user string, count bigint")
    return latest_rows(changes, ["start", "user"]).select("start", "end", "user", "count")


def start_window_summary_approx(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                                until_done: bool = True):
    """Window summary over the change stream with estimated distinct users (complete mode)."""
    records = dedupe_stream(stream_table(spark, source_dir, "edit_events"))
    rows = decode_edits(records, collapse_copies=False)[0]
    return write_batches(window_summary(rows, exact=False), out, checkpoint, "complete", until_done=until_done)


def run_window_summary_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    out, checkpoint = new_run(spark, "edit_window_summary_approx")
    run_until_done(start_window_summary_approx(spark, source_dir, out, checkpoint))
    return latest_batch(spark, out).select("start", "end", "qty_lines", "qty_users")


def start_edit_quarantine(spark: SparkSession, source_dir: str, out: str, checkpoint: str, until_done: bool = True):
    """Append the edit records that are not JSON objects (address, record time, raw value) to a quarantine table.

    It runs beside the lake stream with its own checkpoint, so each output is
    written exactly once.
    """
    records = dedupe_stream(stream_table(spark, source_dir, "edit_events"))
    return append_to_files(decode_edits(records, collapse_copies=False)[1], out, checkpoint, until_done=until_done)


def run_edit_lake_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the edit lake, compact it and return its rows as readers see them afterwards."""
    lake, schema = land_lake(spark, source_dir)
    compact(spark, lake, f"{lake}_compacted", _stored(schema), LAKE_PARTITIONS)
    return _lake_columns(read_compacted(spark, lake, f"{lake}_compacted", _stored(schema)))


def start_audience_summary(spark: SparkSession, source_dir: str, table: StoredTable, checkpoint: str, until_done: bool = True,
                           max_files_per_trigger: int | None = None):
    """Keep the stored ten-minute summaries of changes and editors current while changes stream in."""
    records = dedupe_stream(stream_table(spark, source_dir, "edit_events", max_files_per_trigger))
    return run_batches(audience_summary(decode_edits(records, collapse_copies=False)[0]), table.add, checkpoint, until_done, mode="update")


def run_audience_summary(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Summarize everything present and return the stored summaries."""
    out, checkpoint = new_run(spark, "edit_audience")
    table = StoredTable(spark, out, ["start", "server_name"], "start timestamp, server_name string, changes long, users binary")
    run_until_done(start_audience_summary(spark, source_dir, table, checkpoint, max_files_per_trigger=max_files_per_trigger))
    return table.rows()
