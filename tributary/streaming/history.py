"""The version history of every order, kept from the change feed as it streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.numbering import numbered
from tributary.plans.orders import ORDER_FIELDS, ORDERS_TABLE
from tributary.session import materialize
from tributary.sources.cdc import DELETE_OP
from tributary.streaming.runner import dedupe_stream, latest_version, new_run, read_batches, run_batches, run_until_done
from tributary.tables import stream_table

IMAGE = [f for f in ORDER_FIELDS if f != "id"]
HISTORY_COLUMNS = ["order_id", "version", "offset", "changed_at", "replaced_at", "deleted", *IMAGE]


def order_versions(changes: DataFrame) -> DataFrame:
    """Every change as a version of its order, not numbered yet; one without a new image marks the order as deleted."""
    deleted = (F.col("op") == F.lit(DELETE_OP)) | F.col("after").isNull()
    return changes.select("order_id", "offset", F.timestamp_millis("ts_ms").alias("changed_at"), deleted.alias("deleted"),
                          *[F.when(~deleted, F.col("after").getField(f)).alias(f) for f in IMAGE])


def start_order_history(spark: SparkSession, source_dir: str, closed: str, newest: str, checkpoint: str, until_done: bool = True,
                        max_files_per_trigger: int | None = None):
    """Number the versions of each order and close one when the next arrives.

    A micro-batch reads its own changes and the newest version of every order,
    never the feed so far. Versions that were replaced are appended to
    ``closed``, the others stand in ``newest``, one copy of that table per
    batch. A batch that is run again replaces its own output. Versions count in
    the order of offsets, so changes have to land in that order, as a log
    delivers them; one that lands after newer ones is numbered after them.
    """
    feed = stream_table(spark, source_dir, "order_changes", max_files_per_trigger)
    changes = dedupe_stream(feed.where(F.col("source_table") == F.lit(ORDERS_TABLE)).select("partition", "offset", "order_id", "op", "ts_ms", "after"))

    def extend(batch: DataFrame, batch_id: int) -> None:
        # The newest version so far comes first and gives the next ones their numbers.
        found = order_versions(batch).withColumns({"version": F.lit(None).cast("long"), "_new": F.lit(1)})
        if batch_id:
            found = found.unionByName(spark.read.parquet(f"{newest}/version={batch_id - 1}").withColumn("_new", F.lit(0)))
        placed = materialize(numbered(found, ["order_id"], ["_new", "offset"], "_n"))
        first = placed.where("_new = 0").select("order_id", F.col("version").alias("_before"))
        following = placed.where("_n > 0").select("order_id", (F.col("_n") - 1).alias("_n"), F.col("changed_at").alias("replaced_at"), F.lit(True).alias("_closed"))
        versions = materialize(placed.join(first, "order_id", "left").join(following, ["order_id", "_n"], "left")
                               .withColumn("version", F.col("_n") + F.coalesce("_before", F.lit(1))))
        versions.where("_closed").select(*HISTORY_COLUMNS).write.mode("overwrite").parquet(f"{closed}/batch_id={batch_id}")
        (versions.where("_closed is null").select(*[c for c in HISTORY_COLUMNS if c != "replaced_at"])
         .write.mode("overwrite").parquet(f"{newest}/version={batch_id}"))

    return run_batches(changes, extend, checkpoint, until_done)


def read_history(spark: SparkSession, closed: str, newest: str) -> DataFrame:
    """All versions of all orders with the time each was replaced, null for the newest."""
    return read_batches(spark, closed).select(*HISTORY_COLUMNS).unionByName(
        latest_version(spark, newest).withColumn("replaced_at", F.lit(None).cast("timestamp")))


def run_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the history over everything present and return it."""
    out, checkpoint = new_run(spark, "order_history")
    run_until_done(start_order_history(spark, source_dir, out, f"{out}_newest", checkpoint))
    return read_history(spark, out, f"{out}_newest")
