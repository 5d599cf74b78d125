"""Card transactions: the typed stream, de-duplication and burst (fraud) detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.text import email_local_part
from tributary.functions.time import parse_timestamp
from tributary.operators.aggregates import collect_ordered, latest_by_order
from tributary.operators.relational import split_valid
from tributary.operators.windows import first_per_group
from tributary.sources.records import collapse_copies
from tributary.tables import read_table

EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
BURST_WINDOW = "30 seconds"
BURST_MIN_COUNT = 3


def card_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "card_transactions")


def typed_transactions(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(transactions, quarantine): event time read from the text column; unreadable times quarantined.

    One row per record address; records repeating a tx_id at other offsets
    stay separate rows.
    """
    timed = records.withColumn("event_time", parse_timestamp("timestamp", EVENT_TIME_FORMAT))
    good, bad = split_valid(timed, F.col("event_time").isNotNull())
    good = good.select("tx_id", "email_address", "card_number", "amount", "event_time", "partition", "offset")
    return collapse_copies(good), collapse_copies(bad.drop("event_time"))


def card_transactions_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared card transaction stream: typed, event-timed, one row per record."""
    return typed_transactions(card_records(spark, source_dir))[0]


def anomalies(transactions: DataFrame, size: str = BURST_WINDOW, min_count: int = BURST_MIN_COUNT) -> DataFrame:
    """Cards with at least ``min_count`` transactions in one tumbling window.

    Arrival order is (offset, partition); the e-mail is the last non-null one
    to arrive and the ids are listed in arrival order, repeats kept. Grouping
    is per (card, window), so a hot card spreads over its windows.
    """
    arrival = F.struct(F.col("offset"), F.col("partition"))
    cards = transactions.where(F.col("card_number").isNotNull())
    agg = cards.groupBy(F.window("event_time", size).alias("w"), "card_number").agg(
        latest_by_order("email_address", arrival).alias("email_address"),
        F.count(F.lit(1)).alias("n_attempts"), F.sum("amount").alias("total_amount"),
        collect_ordered("tx_id", arrival).alias("tx_ids"))
    return agg.where(F.col("n_attempts") >= min_count).select(
        F.col("card_number").alias("card_number_key"), "card_number", "email_address", "n_attempts",
        "total_amount", "tx_ids", F.col("w.start").alias("start_boundary"), F.col("w.end").alias("end_boundary"))


def bursts(transactions: DataFrame, size: str = BURST_WINDOW, min_count: int = BURST_MIN_COUNT) -> DataFrame:
    """Batch form of ``anomalies`` that builds id lists only for groups that reach ``min_count``.

    Rows are shuffled once by (card, window start): a count over that
    partition drops the many single-transaction groups, and the final
    aggregation reuses the same partitioning, so no further shuffle occurs.
    A group is one card's transactions in one window, bounded by the window.
    """
    keyed = transactions.where(F.col("card_number").isNotNull()).withColumn(
        "_w", F.window("event_time", size).start)
    group = Window.partitionBy("card_number", "_w")
    candidates = keyed.withColumn("_n", F.count(F.lit(1)).over(group)).where(F.col("_n") >= min_count)
    arrival = F.struct(F.col("offset"), F.col("partition"))
    agg = candidates.groupBy("card_number", "_w").agg(
        latest_by_order("email_address", arrival).alias("email_address"),
        F.count(F.lit(1)).alias("n_attempts"), F.sum("amount").alias("total_amount"),
        collect_ordered("tx_id", arrival).alias("tx_ids"))
    return agg.select(F.col("card_number").alias("card_number_key"), "card_number", "email_address", "n_attempts",
                      "total_amount", "tx_ids", F.col("_w").alias("start_boundary"),
                      (F.col("_w") + F.expr(f"INTERVAL {size}")).alias("end_boundary"))


def card_anomalies(spark: SparkSession, source_dir: str, size: str = BURST_WINDOW,
                   min_count: int = BURST_MIN_COUNT) -> DataFrame:
    """Cards with three or more transactions inside one 30-second window."""
    return bursts(card_transactions_ingest(spark, source_dir), size, min_count)


def card_anomaly_retention(spark: SparkSession, source_dir: str, retention: str = "1000 days") -> DataFrame:
    """The stored burst table after windows that ended ``retention`` before the newest transaction were deleted from it."""
    from tributary.streaming.cards import run_card_anomaly_retention

    return run_card_anomaly_retention(spark, source_dir, retention)


def transaction_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per tx_id: the first delivery (smallest offset, then partition); later ones dropped."""
    records = card_records(spark, source_dir).where(F.col("tx_id").isNotNull())
    return first_per_group(records, ["tx_id"], [F.col("offset"), F.col("partition")]).select(
        "tx_id", "email_address", "card_number", "timestamp", "amount", "partition", "offset")


def email_user_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """A user name for every distinct e-mail address: its local part."""
    emails = card_records(spark, source_dir).select("email_address").where(
        F.col("email_address").isNotNull()).distinct()
    return emails.select("email_address", email_local_part("email_address").alias("user_name"))


def anomalies_as_records(anomaly_rows: DataFrame, topic: str = "anomalies") -> DataFrame:
    """Burst rows as records for the anomalies topic: key card number, JSON value of the row."""
    from tributary.functions.json import encode_json

    return anomaly_rows.select(F.col("card_number_key").cast("binary").alias("key"),
                               encode_json(*anomaly_rows.columns).cast("binary").alias("value"),
                               F.lit(topic).alias("topic"))
