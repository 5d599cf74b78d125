"""Order history over several batches, compaction of the edit lake, and sliding windows from panes."""

import collections
import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from tributary.plans import edits, orders, telemetry
from tributary.streaming import edits as edit_stream
from tributary.streaming.history import HISTORY_COLUMNS, IMAGE, read_history, start_order_history
from tributary.streaming.lake_upkeep import compact, covered_files, read_compacted
from tributary.streaming.runner import run_until_done


def expected_history(folder):
    import pyarrow.parquet as pq

    versions = collections.defaultdict(dict)
    for r in pq.read_table(f"{folder}/order_changes.parquet").to_pylist():
        if r["source_table"] == "ORDERS":
            versions[r["order_id"]][r["offset"]] = r
    out = []
    for order, changes in versions.items():
        rows = [changes[o] for o in sorted(changes)]
        times = [datetime.datetime.fromtimestamp(r["ts_ms"] / 1000) for r in rows]
        for n, r in enumerate(rows):
            deleted = r["op"] == "d" or r["after"] is None
            out.append((order, n + 1, r["offset"], times[n], times[n + 1] if n + 1 < len(rows) else None, deleted,
                        *[None if deleted else r["after"][f] for f in IMAGE]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_history(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    history = orders.order_history(spark, source)
    assert history.columns == HISTORY_COLUMNS
    same_rows(history.collect(), expected_history(source))
    current = history.where("replaced_at is null and not deleted").select(F.col("order_id").alias("id"), *IMAGE, "offset")
    newest = current.join(history.groupBy("order_id").agg(F.max("offset").alias("offset")), "offset").select(current.columns)
    same_rows(newest.collect(), orders.order_current_state(spark, source).collect())


def test_order_history_in_several_batches(spark, data_root, tmp_path):
    source, staged = f"{data_root}/sf0.001", str(tmp_path / "source")
    changes = spark.read.parquet(f"{source}/order_changes.parquet")
    middle = changes.agg(F.max("offset")).first()[0] // 2
    closed, newest, checkpoint = (str(tmp_path / name) for name in ("closed", "newest", "checkpoint"))
    for part in (F.col("offset") < middle, F.col("offset") >= middle - 20):
        changes.where(part).coalesce(1).write.mode("append").parquet(f"{staged}/order_changes.parquet")
        run_until_done(start_order_history(spark, staged, closed, newest, checkpoint))
    same_rows(read_history(spark, closed, newest).collect(), expected_history(source))


def test_compaction_beside_a_running_ingest(spark, data_root, tmp_path):
    source, staged, lake, small = f"{data_root}/sf0.001", str(tmp_path / "source"), str(tmp_path / "lake"), str(tmp_path / "compacted")
    events = spark.read.parquet(f"{source}/edit_events.parquet")
    schema = edit_stream._stored(edits.edit_lake_ingest(spark, source).schema)

    def ingest(part):
        events.where(F.col("offset") % 3 == part).coalesce(1).write.mode("append").parquet(f"{staged}/edit_events.parquet")
        run_until_done(edit_stream.start_edit_lake(spark, staged, lake, str(tmp_path / "checkpoint")))

    def rows():
        return edit_stream._lake_columns(read_compacted(spark, lake, small, schema))

    def files(frame):
        return collections.Counter(os.path.dirname(f).split("/change_timestamp_date", 1)[1] for f in frame.inputFiles())

    ingest(0)
    ingest(1)
    before, plain = files(rows()), spark.read.schema(schema).parquet(lake)
    compact(spark, lake, small, schema, edits.LAKE_PARTITIONS)
    after = files(rows())
    assert sum(after.values()) < sum(before.values()) and all(after[p] <= n for p, n in before.items())
    same_rows(rows().collect(), edit_stream._lake_columns(plain).collect())
    ingest(2)
    same_rows(rows().collect(), edits.edit_lake_ingest(spark, source).collect())
    # A compaction that was stopped before its end doesn't count, and the next one takes its place.
    compact(spark, lake, small, schema, edits.LAKE_PARTITIONS)
    os.remove(f"{small}/rows/run=1/_SUCCESS")
    same_rows(rows().collect(), edits.edit_lake_ingest(spark, source).collect())
    compact(spark, lake, small, schema, edits.LAKE_PARTITIONS)
    compact(spark, lake, small, schema, edits.LAKE_PARTITIONS)
    assert sorted(os.listdir(f"{small}/rows")) == ["run=0", "run=1", "run=2"]
    assert len(covered_files(spark, small)) == len(spark.read.schema(schema).parquet(lake).inputFiles())


def test_lake_partitions_have_few_files(spark, tmp_path):
    source, lake, small = (str(tmp_path / name) for name in ("source", "lake", "compacted"))
    # Changes made up for the test: two days, and a server that is named, empty or missing.
    server = F.element_at(F.array(F.lit("a.example"), F.lit(""), F.lit(None)), (F.col("id") % 3 + 1).cast("int"))
    change = F.struct((F.col("id") % 2 * 86400 + 1700000000).alias("timestamp"), server.alias("server_name"), F.col("id").alias("title"))
    events = spark.range(600).select(
        F.lit(None).cast("binary").alias("key"), F.to_json(change).cast("binary").alias("value"), F.lit("edits").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"))
    events.coalesce(1).write.parquet(f"{source}/edit_events.parquet")
    run_until_done(edit_stream.start_edit_lake(spark, source, lake, str(tmp_path / "checkpoint")))
    expected = edits.edit_lake_ingest(spark, source)
    schema = edit_stream._stored(expected.schema)

    def files(frame):
        return collections.Counter(os.path.dirname(f) for f in frame.inputFiles())

    landed = files(spark.read.schema(schema).parquet(lake))
    assert len(landed) == 4 and max(landed.values()) <= edit_stream.FILES_PER_BATCH
    compact(spark, lake, small, schema, edits.LAKE_PARTITIONS)
    rows = read_compacted(spark, lake, small, schema)
    assert list(files(rows).values()) == [1] * 4
    same_rows(edit_stream._lake_columns(rows).collect(), expected.collect())


def test_streamed_changes_are_parsed_once(spark):
    # Values made up for the test, some deliberately corrupted.
    values = ['{"timestamp": 1700000000, "user": "a", "title": 7}', '{"user": true, "title": "{x}", "meta": {"id": "m"}}', '{"user": "b"} x',
              '{"user": "c"', "[1]", "", None, "{}", '{"minor": "yes", "user": "d"}']
    records = spark.createDataFrame([(None, None if v is None else v.encode(), "edits", 0, n, None) for n, v in enumerate(values)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    good, bad = edits.decode_edits(records, collapse_copies=False)
    expected_good, expected_bad = edits.decode_edits(records)
    same_rows(good.collect(), expected_good.collect())
    same_rows(bad.collect(), expected_bad.collect())
    plan = good._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [line for line in plan if line.lstrip(" :+-").startswith("Filter")]
    assert filters and not any("from_json" in line for line in filters)


def test_windows_from_panes_equal_direct_windows(spark, data_root):
    readings = telemetry.machines(spark, f"{data_root}/sf0.01")
    for size, slide, keys in (("30 minutes", "5 minutes", []), ("1 hour", "30 minutes", ["machine_type"])):
        direct = readings.groupBy(F.window("timestamp", size, slide).alias("w"), *keys).agg(F.count("*").alias("count"))
        same_rows(telemetry.window_counts(readings, size, slide, keys).collect(), direct.select("w.start", "w.end", *keys, "count").collect())


def test_audience_from_stored_summaries(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01"
    got = edits.edit_audience_rollup(spark, source).collect()
    lake = edits.edit_lake_ingest(spark, source).where("change_timestamp is not null").select("change_timestamp", "server_name", "user").collect()
    exact = collections.defaultdict(list)
    for r in lake:
        day = r.change_timestamp.replace(hour=0, minute=0, second=0, microsecond=0)
        for grain, start in (("hour", r.change_timestamp.replace(minute=0, second=0, microsecond=0)), ("day", day)):
            exact[grain, start, False, r.server_name].append(r.user)
            exact[grain, start, True, None].append(r.user)
    assert {(r.grain, r.start, r.all_servers, r.server_name) for r in got} == set(exact) and len(got) == len(exact)
    for r in got:
        users = exact[r.grain, r.start, r.all_servers, r.server_name]
        assert r.changes == len(users)
        distinct = len({u for u in users if u is not None})
        assert abs(r.users - distinct) <= max(2, 0.1 * distinct)
