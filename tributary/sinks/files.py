"""Live topics and file outputs: CSV, ORC, JSON documents, text lines and previews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Batch publish of key and value to a live topic; without ``topic`` each row names its own."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema, sep: str = ",") -> None:
    """Convert CSV to Parquet; fails when the target exists."""
    spark.read.csv(src, schema=schema, sep=sep, header=True).write.mode("errorifexists").parquet(dst)


def csv_export(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
               mode: str = "errorifexists") -> None:
    """CSV output; one file only on request, since it funnels all rows through one task.

    An existing target is refused unless the caller passes another mode.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).csv(path, header=header)


def orc_roundtrip(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ORC and read it back."""
    df.write.mode(mode).orc(path)
    return df.sparkSession.read.orc(path)


def write_documents(documents: DataFrame, path: str) -> None:
    """Append one JSON document per row under ``path/index=<index>/written=<time of this write>``.

    Nothing written earlier is touched; ``read_documents`` keeps the newest
    version of each document id, so a re-run replaces documents by id.
    """
    import time

    written = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}"
    (documents.withColumn("written", F.lit(written)).write.mode("append")
     .partitionBy("index", "written").json(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The current documents: the newest written version of each (index, doc_id)."""
    docs = spark.read.json(path)
    newest = F.max_by(F.struct(*[F.col(c) for c in docs.columns if c not in ("index", "doc_id", "written")]),
                      F.col("written"))
    latest = docs.groupBy("index", "doc_id").agg(newest.alias("_d"))
    return latest.select("index", "doc_id", "_d.*")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Text lines, one per row."""
    lines.select("line").write.mode(mode).text(path)


def preview(df: DataFrame, kind: str = "console", name: str | None = None, rows: int = 25,
            checkpoint: str | None = None, mode: str = "append") -> StreamingQuery | None:
    """Show a small result: console rows (untruncated) or a named in-memory table.

    For a stream this starts a query; a batch frame is printed (console) or
    registered as a view (memory). Small results only.
    """
    if df.isStreaming:
        writer = df.writeStream.outputMode(mode)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        if kind == "memory":
            return writer.format("memory").queryName(name or "preview").start()
        return writer.format("console").option("numRows", rows).option("truncate", "false").start()
    if kind == "memory":
        df.createOrReplaceTempView(name or "preview")
        return None
    df.show(rows, truncate=False)
    return None


def for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "append") -> StreamingQuery:
    """Run a function on every micro-batch (it receives the batch as a DataFrame and its id)."""
    return df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn).start()


def write_topic_stream(records: DataFrame, bootstrap_servers: str, checkpoint: str,
                       topic: str | None = None) -> StreamingQuery:
    """Streaming publish of key and value to a live topic (at least once, resumable from the checkpoint)."""
    writer = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    if topic is not None:
        writer = writer.option("topic", topic)
    return writer.start()


def append_rows(spark: SparkSession, rows, schema, path: str) -> DataFrame:
    """Append literal rows (tuples, Rows or a pandas frame) to a table, as an INSERT ... VALUES does."""
    df = spark.createDataFrame(rows, schema)
    df.write.mode("append").parquet(path)
    return df
