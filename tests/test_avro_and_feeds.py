"""Registry frames around Avro bodies; feed sources."""

import json
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tributary.sources.avro import frame, split_frame
from tributary.sources.feed import feed_changes, snapshot_explode


def test_frames_split_and_tombstones_skipped(spark):
    bodies = spark.createDataFrame([(b"ab",), (None,), (b"",)], "body binary")
    records = bodies.select(frame(F.col("body"), 70000).alias("value")).unionByName(spark.createDataFrame([(b"\x01abcdef",)], "value binary"))
    got = split_frame(records).select("schema_id", "body").collect()
    assert sorted((r.schema_id, bytes(r.body)) for r in got) == [(70000, b""), (70000, b"ab")]


def test_event_feed_keeps_messages_with_json(spark):
    # Made-up feed events for the test, one with deliberately invalid data.
    events = spark.createDataFrame([("message", '{"$schema": "s", "title": "A", "log_params": "x"}'),
                                    ("message", "not json"), ("heartbeat", '{"title": "B"}'),
                                    ("message", '{"title": "C"}')], "event string, data string")
    schema = StructType([StructField(n, StringType()) for n in ("$schema", "title", "log_params")])
    changes, rejected = feed_changes(events, schema)
    assert changes.columns == ["title"]
    assert sorted(r.title for r in changes.collect()) == ["A", "C"]
    assert [r.data for r in rejected.collect()] == ["not json"]


def test_snapshot_explode(spark):
    # Made-up snapshot documents for the test.
    docs = spark.createDataFrame([('{"data": {"stations": [{"station_id": "7", "last_reported": 60, "bikes": 3, '
                                   '"ok": true}, {"station_id": "8", "last_reported": 120, "bikes": "2"}]}}',)],
                                 "doc string")
    got = sorted((r.tags["station_id"], r.fields, r.ts.isoformat()) for r in snapshot_explode(docs).collect())
    assert got == [("7", {"bikes": 3.0}, "1970-01-01T00:01:00"), ("8", {}, "1970-01-01T00:02:00")]


def test_feeds_keep_every_message_and_station(spark, data_root):
    from tributary.functions.json import is_json_object
    from tributary.plans.devices import station_snapshot_explode
    from tributary.plans.edits import event_feed_ingest

    for folder in ("sf0.001", "odd"):
        source = os.path.join(data_root, folder)
        changes = event_feed_ingest(spark, source)
        events = spark.read.parquet(f"{source}/feed_events.parquet").where("event = 'message'")
        assert "$schema" not in changes.columns and changes.count() == events.where(is_json_object("data")).count() > 0
        documents = [r.document for r in spark.read.parquet(f"{source}/station_snapshots.parquet").collect()]
        stations = 0
        for text in documents:
            try:
                found = (json.loads(text).get("data") or {}).get("stations") or []
            except (TypeError, ValueError, AttributeError):
                continue
            stations += sum(s.get("station_id") is not None for s in found)
        assert station_snapshot_explode(spark, source).count() == stations > 0


def test_headers_are_kept_as_stored(spark, data_root):
    from tributary.sources.records import record_headers_view

    source = os.path.join(data_root, "sf0.001")
    stored = {(r.partition, r.offset): r for r in spark.read.parquet(f"{source}/registry_records.parquet").collect()}
    found = record_headers_view(spark, source).collect()
    assert len(found) == len(stored)
    for r in found:
        record = stored[r.partition, r.offset]
        assert (r.headers, r.value) == (record.headers, record.value)
        assert r.key == (None if record.key is None else bytes(record.key).decode(errors="replace"))
