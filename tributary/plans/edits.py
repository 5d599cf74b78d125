"""Wiki-style change feed: decode to a flat, partitioned lake table, then
windowed counts per user, top editors and window summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType)

from tributary.functions.json import decode_json_object, read_members, value_text
from tributary.functions.time import epoch_seconds_to_timestamp
from tributary.operators.relational import flatten, split_valid
from tributary.operators.windows import first_per_group, latest_window, tumbling
from tributary.sources.feed import feed_changes
from tributary.sources.records import distinct_records, offset_range, select_topics, text_view
from tributary.session import materialize
from tributary.tables import read_table

_S, _I, _L, _B = StringType(), IntegerType(), LongType(), BooleanType()
# Declared schema of a change event; 'timestamp' is epoch seconds (a number or digit text).
EDIT_SCHEMA = StructType([
    StructField("$schema", _S), StructField("bot", _B), StructField("comment", _S), StructField("id", _S),
    StructField("length", StructType([StructField("new", _I), StructField("old", _I)])),
    StructField("meta", StructType([StructField(n, t) for n, t in [
        ("domain", _S), ("dt", _S), ("id", _S), ("offset", _L), ("partition", _L), ("request_id", _S),
        ("stream", _S), ("topic", _S), ("uri", _S)]])),
    StructField("minor", _B), StructField("namespace", _I), StructField("parsedcomment", _S),
    StructField("patrolled", _B),
    StructField("revision", StructType([StructField("new", _I), StructField("old", _I)])),
    StructField("server_name", _S), StructField("server_script_path", _S), StructField("server_url", _S),
    StructField("timestamp", _S), StructField("title", _S), StructField("type", _S), StructField("user", _S),
    StructField("wiki", _S),
])
LAKE_COLUMNS = ["event_key", "event_topic", "event_timestamp", "schema", "bot", "comment", "id", "length_new",
                "length_old", "minor", "namespace", "parsedcomment", "patrolled", "revision_new", "revision_old",
                "server_name", "server_script_path", "server_url", "change_timestamp", "change_timestamp_date",
                "title", "type", "user", "wiki", "meta_domain", "meta_dt", "meta_id", "meta_offset",
                "meta_partition", "meta_request_id", "meta_stream", "meta_topic", "meta_uri"]
LAKE_PARTITIONS = ["change_timestamp_date", "server_name"]
WINDOW = "10 minutes"
TOP_EDITORS = 10


def edit_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "edit_events")


def lake_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return edit_records(spark, source_dir)


def decode_edits(records: DataFrame, collapse_copies: bool = True,
                 columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(lake rows, quarantine): change events flattened to 33 columns; non-objects quarantined."""
    if collapse_copies or columns is not None:
        parsed, ok = decode_json_object(value_text("value"), EDIT_SCHEMA, numbers_as_text=True)
    else:
        # The object test filters these rows directly. As a generated column the parse is not repeated in the filter.
        members = F.struct(read_members("_text", EDIT_SCHEMA).alias("_members"))
        records = records.withColumn("_text", value_text("value")).select("*", F.inline(F.array(members)))
        parsed, ok = decode_json_object("_text", EDIT_SCHEMA, numbers_as_text=True, members=F.col("_members"))
    staged = records.select(F.col("partition").alias("_partition"), F.col("offset").alias("_offset"),
                            F.col("key").alias("event_key"), F.col("topic").alias("event_topic"),
                            F.col("timestamp").alias("event_timestamp"), F.col("value").alias("_raw"),
                            parsed.alias("j"), ok.alias("_ok"))
    flat = flatten(staged, "j")
    change_ts = epoch_seconds_to_timestamp(F.col("timestamp"))
    rows = flat.withColumnRenamed("$schema", "schema").withColumn("change_timestamp", change_ts).withColumn(
        "change_timestamp_date", F.to_date(change_ts))
    if columns is not None:
        # Narrow: hash-collapse the address and the kept columns; the object test is an aggregate,
        # so it is not pushed into the scan to parse each value again.
        narrow = rows.groupBy("_partition", "_offset", *columns).agg(F.max("_ok").alias("_ok"))
        return narrow.where(F.col("_ok")).select(*columns), None
    rows = rows.select(*LAKE_COLUMNS, "_partition", "_offset", "_raw", "_ok")
    # Copies are collapsed before the object test so each value is parsed once.
    if collapse_copies:
        rows = rows.dropDuplicates(["_partition", "_offset"])
    good, bad = split_valid(rows, F.col("_ok"))
    quarantine = bad.select(F.col("_partition").alias("partition"), F.col("_offset").alias("offset"),
                            F.col("event_timestamp").alias("record_time"), F.col("_raw").alias("raw_value"))
    return good.select(*LAKE_COLUMNS), quarantine


def lake_rows(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded changes, one per record; with ``columns``, only those columns."""
    return decode_edits(lake_source(spark, source_dir), columns=columns)[0]


def edit_lake_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The edit feed decoded into 33 flat columns, one row per record (lake layout in
    ``tributary.streaming.edits``)."""
    return lake_rows(spark, source_dir)


def event_feed_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change events from landed server-sent events: messages whose data is a JSON object, without excluded members."""
    schema = StructType([*EDIT_SCHEMA.fields, StructField("log_params", StringType())])
    return feed_changes(read_table(spark, source_dir, "feed_events"), schema)[0]


def edit_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of the edit feed that are not one JSON object, with their bytes, to inspect and replay."""
    return decode_edits(edit_records(spark, source_dir))[1].withColumnRenamed("raw_value", "value")


def edit_lake_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of rows in the edit lake, counted by a stream over the lake that goes on as it grows."""
    from tributary.streaming.edits import run_live_row_count

    return run_live_row_count(spark, source_dir)


def edit_lake_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each partition of the edit lake after its small files were rewritten into few."""
    from tributary.streaming.edits import run_edit_lake_compact

    return run_edit_lake_compact(spark, source_dir).groupBy(*LAKE_PARTITIONS).agg(F.count("*").alias("row_count"))


def changes(lake: DataFrame) -> DataFrame:
    return lake.where(F.col("change_timestamp").isNotNull())


def per_user_windows(lake: DataFrame) -> DataFrame:
    agg = changes(lake).groupBy(F.window("change_timestamp", WINDOW).alias("w"), "user").agg(
        F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "user", "count")


def edits_per_user_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes per user and 10-minute window with a 10-minute watermark, as an updated table's final state.

    Lands the lake, streams it, and reduces the emitted updates to the current
    row per key (see ``tributary.streaming.edits``).
    """
    from tributary.streaming.edits import run_edits_per_user_window

    return run_edits_per_user_window(spark, source_dir)


def top_editors_of(lake: DataFrame, k: int = TOP_EDITORS) -> DataFrame:
    """The k users with most changes in the newest window (ties by user, nulls last).

    Changes are counted per window and user in one pass; that table, far
    smaller than the feed, is written once, and the newest window is taken
    from it (a scalar maximum) without decoding the feed a second time.
    """
    counts = materialize(per_user_windows(lake))
    return latest_window(counts).orderBy(F.col("count").desc(), F.col("user").asc_nulls_last()).limit(k)


def top_editors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten users with most changes in the newest 10-minute window."""
    return top_editors_of(lake_rows(spark, source_dir, ["user", "change_timestamp"]))


def window_summary(lake: DataFrame, exact: bool = True) -> DataFrame:
    """Changes and distinct users per window (distinct users estimated when not exact)."""
    users = F.count_distinct("user") if exact else F.approx_count_distinct("user", 0.01)
    agg = changes(lake).groupBy(F.window("change_timestamp", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("qty_lines"), users.alias("qty_users"))
    return agg.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "qty_lines", "qty_users")


def edit_window_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes and distinct users per 10-minute window, newest first."""
    return window_summary(lake_rows(spark, source_dir, ["user", "change_timestamp"])).orderBy(F.col("start").desc())


def edit_window_summary_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The window summary as a continuous stream with estimated distinct users (bounded memory)."""
    from tributary.streaming.edits import run_window_summary_approx

    return run_window_summary_approx(spark, source_dir)


def audience_summary(rows: DataFrame) -> DataFrame:
    """Changes per ten minutes and server, with a sketch of who made them that merges into longer periods.

    The sketch holds hashes, as an empty name would not count by itself.
    """
    who = F.when(F.col("user").isNotNull(), F.xxhash64("user"))
    return tumbling(changes(rows), "change_timestamp", WINDOW, ["server_name"],
                    [F.count("*").alias("changes"), F.hll_sketch_agg(who).alias("users")]).select(
        F.col("window.start").alias("start"), "server_name", "changes", "users")


def audience_rollup(summaries: DataFrame) -> DataFrame:
    """Hours and days per server, and for all servers together, from stored ten-minute summaries alone."""
    scopes = F.array(F.struct(F.lit(False).alias("all_servers"), F.col("server_name")),
                     F.struct(F.lit(True).alias("all_servers"), F.lit(None).cast("string").alias("server_name")))
    placed = summaries.select("start", "changes", "users", F.inline(scopes))
    grains = [tumbling(placed, "start", length, ["all_servers", "server_name"],
                       [F.sum("changes").alias("changes"), F.round(F.hll_sketch_estimate(F.hll_union_agg("users"))).cast("long").alias("users")])
              .select(F.lit(grain).alias("grain"), "window.start", "window.end", "all_servers", "server_name", "changes", "users")
              for grain, length in (("hour", "1 hour"), ("day", "1 day"))]
    return grains[0].unionByName(grains[1])


def edit_audience_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly and daily changes and distinct editors per wiki server, without reading the changes again."""
    from tributary.streaming.edits import run_audience_summary

    return audience_rollup(run_audience_summary(spark, source_dir))


def edit_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per change event id: the first delivery (record time, partition, offset)."""
    records = edit_records(spark, source_dir).select("partition", "offset", "timestamp", "value")
    parsed, ok = decode_json_object(value_text("value"), StructType([
        StructField("meta", StructType([StructField("id", StringType())]))]))
    ids = records.select(parsed["meta"]["id"].alias("meta_id"), "partition", "offset", "timestamp").where(
        ok & F.col("meta_id").isNotNull())
    return first_per_group(ids, ["meta_id"], [F.col("timestamp"), F.col("partition"), F.col("offset")])


def record_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The edit archive's key and value as text with each record's address and time."""
    return text_view(distinct_records(edit_records(spark, source_dir)))


def offset_range_read(spark: SparkSession, source_dir: str, starts: dict | None = None,
                      ends: dict | None = None) -> DataFrame:
    """A slice of the edit archive between per-partition offsets (default: all of it)."""
    return distinct_records(offset_range(edit_records(spark, source_dir), starts, ends))


TOPIC_PATTERN = r".*\.purchases|feed\..*"


def topic_select(spark: SparkSession, source_dir: str, topics: list[str] | None = None,
                 pattern: str | None = TOPIC_PATTERN) -> DataFrame:
    """Records of several archives chosen by a list of topics or a whole-name pattern."""
    union = read_table(spark, source_dir, "purchase_records").unionByName(edit_records(spark, source_dir))
    chosen = select_topics(union, topics=topics, pattern=None if topics is not None else pattern)
    return distinct_records(chosen, ["topic", "partition", "offset"])
