"""Streaming order jobs: the orders stream from changes, and maintained windowed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import format_in_zone
from tributary.plans.orders import (DATE_TIME, ORDER_FIELDS, ORDERS_TABLE, high_value, orders_topic,
                                    windowed_by_make)
from tributary.sources.cdc import unwrap
from tributary.streaming.runner import (append_to_files, dedupe_stream, latest_rows, new_run, read_batches, run_batches,
                                        run_until_done, write_batches)
from tributary.streaming.stored_table import StoredTable
from tributary.tables import stream_table


def order_event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                       keep_deletes: bool = False) -> DataFrame:
    """Order events as a stream: ORDERS creates, reads and updates, copies dropped whenever they land.

    With ``keep_deletes`` deletes come along with the old row image.
    """
    changes = stream_table(spark, source_dir, "order_changes", max_files_per_trigger)
    columns = ["source_table", "op", "after", "partition", "offset", "timestamp"] + ["before"] * keep_deletes
    return dedupe_stream(unwrap(changes.select(*columns), [ORDERS_TABLE], keep_deletes, address=()))


def start_orders_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str, until_done: bool = True,
                        keep_deletes: bool = False):
    """Write the orders stream (new row images under the orders topic) to its archive."""
    flat = order_event_stream(spark, source_dir, keep_deletes=keep_deletes)
    records = flat.select(F.col("id").cast("string").cast("binary").alias("key"),
                          F.to_json(F.struct(*ORDER_FIELDS)).cast("binary").alias("value"),
                          orders_topic(F.col("source_table")).alias("topic"), "partition", "offset", "timestamp")
    return append_to_files(records, out, checkpoint, until_done=until_done)


def start_high_value_stream(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                            until_done: bool = True):
    """Write the derived high-value order stream for later jobs to read."""
    return append_to_files(high_value(order_event_stream(spark, source_dir)), out, checkpoint,
                           until_done=until_done)


def start_derived_orders(spark: SparkSession, source_dir: str, out: str, checkpoint: str, transform,
                         until_done: bool = True):
    """Write a stateless derivation of the orders stream (high-value, localized, ...) for later jobs to read."""
    return append_to_files(transform(order_event_stream(spark, source_dir)), out, checkpoint, until_done=until_done)


def start_orders_windowed(spark: SparkSession, source_dir: str, out: str, checkpoint: str, size: str = "24 hours",
                          zone: str = "GMT", until_done: bool = True, retention: str | None = None,
                          max_files_per_trigger: int | None = None):
    """Count and total per make and window of any size, maintained in update mode (a daily table by default)."""
    events = order_event_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    if retention is not None:
        events = events.withWatermark("timestamp", retention)
    agg = windowed_by_make(events, size)
    table = agg.select(format_in_zone("window_start", DATE_TIME, zone).alias("window_start_ts"), "make",
                       "order_count", "total_value_usd", "window_start")
    return write_batches(table, out, checkpoint, "update", until_done=until_done)


def start_orders_by_hour(spark: SparkSession, source_dir: str, out: str | StoredTable, checkpoint: str, zone: str = "GMT",
                         until_done: bool = True, retention: str | None = None,
                         max_files_per_trigger: int | None = None):
    """The hourly table per make, maintained in update mode; every batch of changes lands in its folder.

    Without ``retention`` every window stays open, as a maintained table
    does; with it, windows older than the retention behind the newest record
    time are closed and their state dropped (later records for them are
    left out).
    """
    events = order_event_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    if retention is not None:
        events = events.withWatermark("timestamp", retention)
    agg = windowed_by_make(events, "1 hour")
    table = agg.select(format_in_zone("window_start", DATE_TIME, zone).alias("window_start_ts"), "make",
                       "order_count", "total_value_usd", "window_start")
    if isinstance(out, StoredTable):
        return run_batches(table, out.add, checkpoint, until_done, mode="update")
    return write_batches(table, out, checkpoint, "update", until_done=until_done)


def run_orders_by_hour(spark: SparkSession, source_dir: str, zone: str = "GMT") -> DataFrame:
    """Run the hourly table over everything present and return its current state."""
    out, checkpoint = new_run(spark, "orders_by_hour")
    run_until_done(start_orders_by_hour(spark, source_dir, out, checkpoint, zone))
    changes = read_batches(spark, out).drop("window_start")
    return latest_rows(changes, ["window_start_ts", "make"]).select(
        "window_start_ts", "make", "order_count", "total_value_usd")


#: Rows of the stored hourly table are sorted by make, so that a lookup of one make reads few of them.
HOURLY_KEYS = ["make", "window_start_ts"]


def run_orders_by_hour_compact(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the stored hourly table over everything present and fold it; returns its current rows."""
    out, checkpoint = new_run(spark, "orders_by_hour_compact")
    table = StoredTable(spark, out, HOURLY_KEYS, HOURLY_SCHEMA)
    run_until_done(start_orders_by_hour(spark, source_dir, table, checkpoint, max_files_per_trigger=max_files_per_trigger))
    table.fold()
    return table.rows()


def run_orders_by_hour_push(spark: SparkSession, source_dir: str, make: str = "Ford") -> DataFrame:
    """Every change emitted for one make's hourly rows, with the batch that emitted it."""
    out, checkpoint = new_run(spark, "orders_by_hour_push")
    run_until_done(start_orders_by_hour(spark, source_dir, out, checkpoint))
    changes = read_batches(spark, out)
    return changes.where(F.col("make") == F.lit(make)).select(
        "batch_id", "window_start", "window_start_ts", "make", "order_count", "total_value_usd")


def start_order_current_state(spark: SparkSession, source_dir: str, path: str, checkpoint: str,
                              until_done: bool = True):
    """Merge every batch of ORDERS changes into the current table (insert, update, delete), one version per batch.

    ``current_orders`` reads it.
    """
    from tributary.sources.cdc import merge_changes
    from tributary.streaming.runner import merge_batches

    changes = stream_table(spark, source_dir, "order_changes").where(F.col("source_table") == F.lit(ORDERS_TABLE))
    changes = changes.select("order_id", "op", "after", "offset")

    def merge(current, batch):
        return merge_changes(current, batch, "order_id", ORDER_FIELDS)

    return merge_batches(changes, path, checkpoint, merge, until_done=until_done)


def current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a maintained orders table, without those deleted."""
    from tributary.sources.cdc import live_rows
    from tributary.streaming.runner import latest_version

    return live_rows(latest_version(spark, path))


def hourly_document_changes(changes: DataFrame) -> DataFrame:
    """Documents for changed hourly rows; the newest version of each document id wins."""
    from tributary.plans.orders import DATE_TIME as PATTERN

    doc = F.to_json(F.struct(F.col("window_start_ts_gmt").alias("WINDOW_START_TS"), F.col("make").alias("MAKE"),
                             F.col("order_count").alias("ORDER_COUNT"),
                             F.col("total_value_usd").alias("TOTAL_VALUE_USD")))
    doc_id = F.to_json(F.struct(F.col("make"), F.date_format("window_start", PATTERN).alias("start")))
    return changes.select("make", "window_start", doc_id.alias("doc_id"), doc.alias("doc"), "batch_id")


def run_orders_by_hour_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert one document per make and hour from the hourly table's changes (last write wins)."""
    out, checkpoint = new_run(spark, "orders_by_hour_documents")
    run_until_done(start_orders_by_hour(spark, source_dir, out, checkpoint, "GMT"))
    changes = read_batches(spark, out).withColumnRenamed("window_start_ts", "window_start_ts_gmt")
    return latest_rows(hourly_document_changes(changes), ["doc_id"]).select("make", "window_start", "doc_id", "doc")


HOURLY_SCHEMA = "window_start_ts string, make string, order_count bigint, total_value_usd double, window_start timestamp"


def current_hourly(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a stored hourly table (its changelog reduced to the newest row per key)."""
    changes = read_batches(spark, path, HOURLY_SCHEMA)
    return latest_rows(changes, ["window_start_ts", "make"])


def lookup_hourly(spark: SparkSession, path: str, make: str) -> DataFrame:
    """One make's current rows of a stored hourly table (a pull query: the key filter runs first)."""
    changes = read_batches(spark, path, HOURLY_SCHEMA).where(F.col("make") == F.lit(make))
    return latest_rows(changes, ["window_start_ts", "make"])


def follow_hourly(spark: SparkSession, path: str, make: str) -> DataFrame:
    """A stream of the changes to one make's hourly rows as batches are emitted (a push query)."""
    schema = f"{HOURLY_SCHEMA}, batch_id int"
    return spark.readStream.schema(schema).parquet(path).where(F.col("make") == F.lit(make))


def start_orders_table(spark: SparkSession, source_dir: str, out: str, checkpoint: str, aggregate,
                       until_done: bool = True):
    """Maintain any aggregate of the orders stream in update mode (totals per make, mean value per make, ...)."""
    return write_batches(aggregate(order_event_stream(spark, source_dir)), out, checkpoint, "update",
                         until_done=until_done)
