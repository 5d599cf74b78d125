"""Streaming card jobs: the typed transaction stream with quarantine, and the burst table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import parse_timestamp
from tributary.plans.cards import (BURST_MIN_COUNT, BURST_WINDOW, EVENT_TIME_FORMAT, anomalies,
                                   anomalies_as_records)
from tributary.streaming.runner import (dedupe_stream, latest_rows, new_run, read_batches, run_batches, run_until_done, write_batches,
                                        write_split_batches)
from tributary.streaming.stored_table import StoredTable
from tributary.tables import read_table, stream_table

TRANSACTION_COLUMNS = ["tx_id", "email_address", "card_number", "amount", "event_time", "partition", "offset"]


def transaction_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Card transactions as a stream with their event time read from the text column."""
    records = stream_table(spark, source_dir, "card_transactions", max_files_per_trigger)
    return records.withColumn("event_time", parse_timestamp("timestamp", EVENT_TIME_FORMAT))


def start_transaction_ingest(spark: SparkSession, source_dir: str, out: str, quarantine: str, checkpoint: str,
                             until_done: bool = True):
    """Write the typed stream, one row per record; records whose time cannot be read go to quarantine, once, too."""
    typed = dedupe_stream(transaction_stream(spark, source_dir)).withColumn("_ok", F.col("event_time").isNotNull())
    return write_split_batches(typed, "_ok", out, quarantine, checkpoint, until_done=until_done,
                               good_cols=TRANSACTION_COLUMNS)


def start_card_anomalies(spark: SparkSession, source_dir: str, out: str | StoredTable, checkpoint: str,
                         retention: str = "1000 days", until_done: bool = True, as_records: bool = False,
                         max_files_per_trigger: int | None = None):
    """Maintain the burst table per card and window in update mode.

    Windows are kept for ``retention`` of event time (the watermark), which
    also bounds the state; each emitted change lands in its batch folder,
    the anomalies archive (as key and JSON value records with ``as_records``).
    A transaction dated more than a day ahead of the clock is left out, as it
    would close the windows of all others.
    """
    ahead = F.current_timestamp() + F.expr("INTERVAL 1 DAY")
    typed = dedupe_stream(transaction_stream(spark, source_dir, max_files_per_trigger).where(F.col("event_time") <= ahead))
    typed = typed.withWatermark("event_time", retention)
    if isinstance(out, StoredTable):
        return run_batches(anomalies(typed, BURST_WINDOW, BURST_MIN_COUNT), out.add, checkpoint, until_done, mode="update")
    return write_batches(anomalies(typed, BURST_WINDOW, BURST_MIN_COUNT), out, checkpoint, "update",
                         until_done=until_done, transform=anomalies_as_records if as_records else None)


def run_card_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the burst table over everything present and return its current rows."""
    out, checkpoint = new_run(spark, "card_anomalies")
    run_until_done(start_card_anomalies(spark, source_dir, out, checkpoint))
    return latest_rows(read_batches(spark, out), ["card_number_key", "start_boundary"]).select(
        "card_number_key", "card_number", "email_address", "n_attempts", "total_amount", "tx_ids", "start_boundary",
        "end_boundary")


ANOMALY_KEYS = ["card_number_key", "start_boundary"]
ANOMALY_SCHEMA = ("card_number_key string, card_number string, email_address string, n_attempts long, total_amount decimal(22,2), "
                  "tx_ids array<string>, start_boundary timestamp, end_boundary timestamp")


def expire_anomalies(table: StoredTable, transactions: DataFrame, retention: str = "1000 days") -> list[str]:
    """Delete stored bursts whose window ended ``retention`` or longer before the newest transaction on a card.

    ``transactions`` is the whole archive with its ``event_time``, so that time
    never goes back; the stream leaves out transactions that are later than
    ``retention``, so an expired window does not come back either.
    """
    newest = transactions.where(F.col("card_number").isNotNull()).agg(F.max("event_time")).first()[0]
    return table.fold(None if newest is None else F.col("end_boundary") > F.lit(newest) - F.expr(f"INTERVAL {retention}"))


def run_card_anomaly_retention(spark: SparkSession, source_dir: str, retention: str = "1000 days") -> DataFrame:
    """Maintain the stored bursts over everything present, expire old windows and return what stays."""
    out, checkpoint = new_run(spark, "card_anomaly_retention")
    table = StoredTable(spark, out, ANOMALY_KEYS, ANOMALY_SCHEMA)
    run_until_done(start_card_anomalies(spark, source_dir, table, checkpoint))
    archive = read_table(spark, source_dir, "card_transactions")
    expire_anomalies(table, archive.withColumn("event_time", parse_timestamp("timestamp", EVENT_TIME_FORMAT)), retention)
    return table.rows().select("card_number_key", "card_number", "email_address", "n_attempts", "total_amount", "tx_ids", "start_boundary",
                               "end_boundary")
