"""Record frames: topic archives as DataFrames.

A record frame has the columns of a message-log record: ``key binary, value
binary, topic string, partition int, offset bigint, timestamp timestamp``.
(topic, partition, offset) addresses a record; offsets rise with record time
within a partition. In production the frame comes from the Kafka source
(``kafka_options`` builds its options); here it comes from a Parquet archive
with the same columns. Archives may hold whole copies of a record (a slice
landed twice), which every reader below collapses by address.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import decode_text
from tributary.tables import read_table

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
ADDRESS = ["topic", "partition", "offset"]
EARLIEST = -2
LATEST = -1


def kafka_options(topics: Sequence[str] | None = None, pattern: str | None = None,
                  bootstrap_servers: str = "localhost:9092", starting: str | Mapping | None = None,
                  ending: str | Mapping | None = None, sasl_username: str | None = None,
                  sasl_password: str | None = None) -> dict[str, str]:
    """Options for ``spark.read.format("kafka")`` / ``readStream.format("kafka")``.

    Topics by list or by pattern; offsets as 'earliest', 'latest' or a
    per-partition JSON map where -2 is earliest and -1 is latest; SASL/SCRAM
    credentials when given.
    """
    import json

    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if pattern is not None:
        opts["subscribePattern"] = pattern
    else:
        opts["subscribe"] = ",".join(topics or [])
    for name, value in (("startingOffsets", starting), ("endingOffsets", ending)):
        if value is not None:
            opts[name] = value if isinstance(value, str) else json.dumps(value)
    if sasl_username is not None:
        opts.update({
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-512",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.scram.ScramLoginModule required "
                f'username="{sasl_username}" password="{sasl_password}";'),
        })
    return opts


def read_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Bounded read of a live topic, earliest to latest unless the options say otherwise."""
    return spark.read.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def distinct_records(records: DataFrame, address: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per record address; rows with an equal address are copies of one record."""
    return records.dropDuplicates(list(address))


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per record, for narrow rows derived from archive records that carry their address.

    Copies of a record are whole and equal, so once the address is part of
    each row, equal rows and equal addresses coincide, and a ``distinct`` (a
    hash aggregation on the row) collapses them. Select the columns a job
    uses first: every column of the row is hashed and shuffled.
    """
    return rows.distinct()


def select_topics(records: DataFrame, topics: Iterable[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Records of the named topics, or of topics whose whole name matches the pattern (case-sensitive)."""
    if topics is not None:
        return records.where(F.col("topic").isin(list(topics)))
    if pattern is not None:
        return records.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return records


def offset_range(records: DataFrame, starts: Mapping[int, int] | None = None,
                 ends: Mapping[int, int] | None = None) -> DataFrame:
    """Records with start <= offset < end in their partition.

    ``starts`` maps partitions to start offsets (-2: earliest); partitions it
    leaves out are not read; None reads every partition. ``ends`` maps to end
    offsets (-1 or missing: past the latest). The bounds become a plain
    filter, so they reach the scan.
    """
    ends = dict(ends or {})
    if starts is None:
        cond = F.lit(True)
        for p, e in ends.items():
            if e != LATEST:
                cond = cond & ((F.col("partition") != F.lit(p)) | (F.col("offset") < F.lit(e)))
        return records.where(cond)
    cond = F.lit(False)
    for p, s in starts.items():
        part = F.col("partition") == F.lit(p)
        if s != EARLIEST:
            part = part & (F.col("offset") >= F.lit(s))
        e = ends.get(p, LATEST)
        if e != LATEST:
            part = part & (F.col("offset") < F.lit(e))
        cond = cond | part
    return records.where(cond)


def tail(records: DataFrame, n: int = 10, by: Sequence[str] = ("topic", "partition")) -> DataFrame:
    """The records among the n greatest offsets of each partition.

    A dense rank over offsets with a rank limit lets Spark cut every task's
    rows to n per partition before the shuffle; copies share an offset, so
    they are collapsed only after that cut.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*by).orderBy(F.col("offset").desc())
    ranked = records.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n).drop("_rank")
    return ranked.dropDuplicates([*by, "offset"])


def text_view(records: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Key and value as text with the record's address and time."""
    return records.select(decode_text("key", charset).alias("key"), decode_text("value", charset).alias("value"),
                          "topic", "partition", "offset", "timestamp")


def headers_view(records: DataFrame) -> DataFrame:
    """Records with their headers as stored and the key as text, one row per address, to trace a message."""
    return records.dropDuplicates(["partition", "offset"]).select(
        decode_text("key").alias("key"), "value", "headers", "topic", "partition", "offset", "timestamp")


def record_headers_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registry topic's records with their headers."""
    return headers_view(read_table(spark, source_dir, "registry_records"))


def first_copies(records: DataFrame, order: Sequence[str] = ("timestamp", "partition", "offset")) -> DataFrame:
    """One record per distinct (key, value): the first delivery by ``order``.

    Null keys (and values) group with each other. The choice is a minimum of
    a struct, so it combines before the shuffle and a hot group of copies
    costs one partial row per task.
    """
    rest = [c for c in records.columns if c not in ("key", "value")]
    first = F.min(F.struct(*[F.col(c).alias(f"_o_{c}") for c in order], *[F.col(c) for c in rest]))
    picked = records.groupBy("key", "value").agg(first.alias("_first"))
    return picked.select("key", "value", *[F.col("_first").getField(c).alias(c) for c in rest]).select(
        *records.columns)


def to_record_frame(df: DataFrame, key: Column | None, value: Column, topic: Column | str | None = None,
                    timestamp: Column | None = None) -> DataFrame:
    """Shape rows as records to publish: key and value (text or bytes), topic, timestamp."""
    cols = [key.alias("key") if key is not None else F.lit(None).cast("binary").alias("key"), value.alias("value")]
    if topic is not None:
        cols.append((F.lit(topic) if isinstance(topic, str) else topic).alias("topic"))
    if timestamp is not None:
        cols.append(timestamp.alias("timestamp"))
    return df.select(*cols)


def stream_topic(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Unbounded read of a live topic; ``startingOffsets`` defaults to the latest offsets."""
    return spark.readStream.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def typed_stream(records: DataFrame, schema, key_col: str | None = None, ts_col: str | None = None,
                 ts_format: str | None = None, charset: str = "UTF-8") -> DataFrame:
    """Declare a typed stream over records: JSON value columns, the key column from the record key,
    and ``event_time`` from a named value column (read with ``ts_format``) or else the record time.

    The record's partition and offset are kept for arrival order.
    """
    from tributary.functions.json import decode_json

    value = decode_json(decode_text("value", charset), schema)
    cols = [value.alias("_v"), "partition", "offset", "timestamp"]
    if key_col is not None:
        cols.append(decode_text("key", charset).alias("_key"))
    staged = records.select(*cols)
    fields = [f.name for f in staged.schema["_v"].dataType.fields]
    out = [F.col("_v").getField(f).alias(f) for f in fields if f != key_col]
    if key_col is not None:
        out.insert(0, F.col("_key").alias(key_col))
    if ts_col is not None:
        ts = F.col("_v").getField(ts_col)
        event_time = F.try_to_timestamp(ts, F.lit(ts_format)) if ts_format else ts.cast("timestamp")
    else:
        event_time = F.col("timestamp")
    return staged.select(*out, event_time.alias("event_time"), "partition", "offset")


def assign_key(df: DataFrame, key: str | Column | None = None, constant: str | None = None,
               random: bool = False) -> DataFrame:
    """Add a record key: a column as text, a constant, or a random UUID per row."""
    if random:
        value = F.expr("uuid()")
    elif constant is not None:
        value = F.lit(constant)
    else:
        value = (F.col(key) if isinstance(key, str) else key).cast("string")
    return df.withColumn("key", value.cast("binary"))
