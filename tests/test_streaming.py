"""Streams against batch: same final answer, also after a restart, and bounded steps."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from conftest import same_rows
from tributary.sources.cdc import current_state, live_rows, merge_changes
from tributary.plans.orders import ORDER_FIELDS
from tributary.streaming.edits import start_edit_lake, read_lake
from tributary.streaming.runner import latest_rows, read_batches, run_until_done, write_batches
from tributary.plans.edits import decode_edits
from tributary.plans.telemetry import machine_publish


def _fresh(tmp_path, name):
    path = tmp_path / f"{name}-{uuid.uuid4().hex}"
    return str(path)


def test_update_mode_changelog_and_lateness(spark, tmp_path):
    folder = _fresh(tmp_path, "events")
    batches = [["00:01", "00:02"], ["00:03"], ["02:00"], ["02:01"], ["00:04"]]
    for i, times in enumerate(batches):
        rows = [(dt.datetime(2025, 3, 1, int(t[:2]), int(t[3:])),) for t in times]
        spark.createDataFrame(rows, "ts timestamp").coalesce(1).write.parquet(f"{folder}/b{i}")
    stream = (spark.readStream.schema("ts timestamp").option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(folder))
    counts = stream.withWatermark("ts", "10 minutes").groupBy(F.window("ts", "10 minutes").alias("w")).count()
    counts = counts.select(F.col("w.start").alias("start"), "count")
    out, checkpoint = _fresh(tmp_path, "out"), _fresh(tmp_path, "ckpt")
    run_until_done(write_batches(counts, out, checkpoint, "update"))
    changes = read_batches(spark, out)
    first_window = dt.datetime(2025, 3, 1, 0, 0)
    emitted = [r["count"] for r in changes.where(F.col("start") == first_window).orderBy("batch_id").collect()]
    assert emitted == [2, 3]
    final = {r.start: r["count"] for r in latest_rows(changes, ["start"]).collect()}
    assert final[first_window] == 3


def test_change_merge_in_any_order(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    changes = spark.read.parquet(f"{source}/order_changes.parquet").where(F.col("source_table") == "ORDERS")
    changes = changes.select("order_id", "op", "after", "offset")
    cuts = changes.agg(F.percentile_approx("offset", [0.3, 0.6])).first()[0]
    parts = [changes.where(F.col("offset") < cuts[0]), changes.where((F.col("offset") >= cuts[0]) & (F.col("offset") < cuts[1])),
             changes.where(F.col("offset") >= cuts[1])]
    expected = current_state(changes, "order_id", ORDER_FIELDS).collect()
    for order in ([0, 1, 2, 0, 1], [2, 0, 1, 2]):
        table = None
        for n in order:
            table = merge_changes(table, parts[n], "order_id", ORDER_FIELDS)
        same_rows(live_rows(table).select(*ORDER_FIELDS, "last_offset").collect(), expected)


def test_replayed_create_does_not_bring_a_deleted_row_back(spark):
    schema = "order_id int, op string, after struct<id:int,make:string>, offset long"
    create = spark.createDataFrame([(1, "c", (1, "Ford"), 5), (2, "c", (2, "GMC"), 6)], schema)
    delete = spark.createDataFrame([(1, "d", None, 7)], schema)
    table = None
    for batch in (create, delete, create):
        table = merge_changes(table, batch, "order_id", ["id", "make"])
        assert table.count() == 2
    assert [r.id for r in live_rows(table).collect()] == [2]


def test_edit_lake_round_trip(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    lake, checkpoint = _fresh(tmp_path, "lake"), _fresh(tmp_path, "ckpt")
    run_until_done(start_edit_lake(spark, source, lake, checkpoint))
    batch = decode_edits(spark.read.parquet(f"{source}/edit_events.parquet"))[0]
    landed = read_lake(spark, lake, batch.schema)
    same_rows(landed.collect(), batch.collect())
    assert {p.split("=")[0] for p in os.listdir(lake) if "=" in p} == {"change_timestamp_date"}


def test_readers_pass_over_a_half_written_batch(spark, tmp_path):
    from tributary.streaming.runner import latest_batch

    path = _fresh(tmp_path, "batches")
    for n in range(3):
        spark.range(n + 1).write.parquet(f"{path}/batch_id={n}")
    os.remove(f"{path}/batch_id=2/_SUCCESS")
    assert latest_batch(spark, path).count() == 2 and read_batches(spark, path).count() == 3


def test_card_anomalies_stream_equals_batch(spark, data_root):
    from tributary.plans.cards import card_anomalies
    from tributary.streaming.cards import run_card_anomalies

    source = os.path.join(data_root, "sf0.01")
    same_rows(run_card_anomalies(spark, source).collect(), card_anomalies(spark, source).collect())


def test_current_state_stream_equals_batch(spark, data_root, tmp_path):
    from tributary.plans.orders import order_current_state
    from tributary.streaming.orders import current_orders, start_order_current_state

    for folder in ("sf0.001", "odd"):
        source = os.path.join(data_root, folder)
        path, checkpoint = _fresh(tmp_path, "table"), _fresh(tmp_path, "ckpt")
        run_until_done(start_order_current_state(spark, source, path, checkpoint))
        same_rows(current_orders(spark, path).collect(), order_current_state(spark, source).collect())


def test_hourly_documents_stream_equals_batch(spark, data_root):
    from tributary.plans.orders import orders_by_hour_documents
    from tributary.streaming.orders import run_orders_by_hour_documents

    source = os.path.join(data_root, "sf0.001")
    same_rows(run_orders_by_hour_documents(spark, source).collect(), orders_by_hour_documents(spark, source).collect())


def test_edit_lake_resumes_and_counts_live(spark, data_root, tmp_path):
    from tributary.streaming.edits import live_row_count, start_edit_lake
    from tributary.streaming.runner import latest_batch

    source = os.path.join(data_root, "sf0.001")
    staged = _fresh(tmp_path, "source")
    records = spark.read.parquet(f"{source}/edit_events.parquet")
    cut = records.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    records.where(F.col("timestamp") < cut).coalesce(1).write.parquet(f"{staged}/edit_events.parquet")
    lake, checkpoint = _fresh(tmp_path, "lake"), _fresh(tmp_path, "ckpt")
    run_until_done(start_edit_lake(spark, staged, lake, checkpoint))
    records.where(F.col("timestamp") >= cut).coalesce(1).write.mode("append").parquet(f"{staged}/edit_events.parquet")
    run_until_done(start_edit_lake(spark, staged, lake, checkpoint))
    run_until_done(start_edit_lake(spark, staged, lake, checkpoint))
    batch = decode_edits(records)[0]
    same_rows(read_lake(spark, lake, batch.schema).collect(), batch.collect())
    counts, count_ckpt = _fresh(tmp_path, "counts"), _fresh(tmp_path, "count-ckpt")
    run_until_done(live_row_count(spark, lake, batch.schema, counts, count_ckpt))
    assert latest_batch(spark, counts).first().rows == batch.count()


def _split_by_record_time(spark, source, staged, table, parts):
    records = spark.read.parquet(f"{source}/{table}.parquet")
    cuts = records.agg(F.percentile_approx("timestamp", [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = records
        if bounds[i] is not None:
            part = part.where(F.col("timestamp") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("timestamp") < bounds[i + 1])
        part.coalesce(1).write.mode("append").parquet(f"{staged}/{table}.parquet")


def test_hourly_table_pull_and_push(spark, data_root, tmp_path):
    from tributary.plans.orders import orders_by_hour_lookup
    from tributary.streaming.orders import follow_hourly, lookup_hourly, start_orders_by_hour

    source = os.path.join(data_root, "sf0.001")
    out, ckpt = _fresh(tmp_path, "hourly"), _fresh(tmp_path, "ckpt")
    run_until_done(start_orders_by_hour(spark, source, out, ckpt))
    pulled = lookup_hourly(spark, out, "Ford").select("window_start", "order_count", "total_value_usd")
    same_rows(pulled.collect(), orders_by_hour_lookup(spark, source).select(
        "window_start", "order_count", "total_value_usd").collect())
    pushed, push_ckpt = _fresh(tmp_path, "pushed"), _fresh(tmp_path, "push-ckpt")
    from tributary.streaming.runner import append_to_files

    run_until_done(append_to_files(follow_hourly(spark, out, "Ford"), pushed, push_ckpt))
    assert spark.read.parquet(pushed).where(F.col("make") != "Ford").count() == 0
    assert spark.read.parquet(pushed).count() == pulled.count()


def test_card_anomalies_published_as_records(spark, data_root, tmp_path):
    import json

    from tributary.plans.cards import card_anomalies
    from tributary.streaming.cards import start_card_anomalies

    source = os.path.join(data_root, "sf0.01")
    out, ckpt = _fresh(tmp_path, "records"), _fresh(tmp_path, "ckpt")
    run_until_done(start_card_anomalies(spark, source, out, ckpt, as_records=True))
    records = spark.read.parquet(out).collect()
    cards = {json.loads(bytes(r.value))["card_number_key"] for r in records}
    assert cards == {r.card_number_key for r in card_anomalies(spark, source).collect()}
    assert all(bytes(r.key).decode() == json.loads(bytes(r.value))["card_number_key"] for r in records)


def test_maintained_make_tables_equal_batch(spark, data_root, tmp_path):
    from tributary.plans import orders
    from tributary.streaming.orders import start_orders_table
    from tributary.streaming.runner import latest_rows

    source = os.path.join(data_root, "sf0.01")
    staged = _fresh(tmp_path, "source")
    _split_by_record_time(spark, source, staged, "order_changes", 3)
    cases = [(orders.totals_by_make, orders.order_totals_by_make),
             (lambda ev: orders.average_by(ev, "make", "order_total_usd"), orders.average_value_by_make)]
    for i, (aggregate, batch_job) in enumerate(cases):
        out, ckpt = _fresh(tmp_path, f"out{i}"), _fresh(tmp_path, f"ckpt{i}")
        query = start_orders_table(spark, staged, out, ckpt, aggregate)
        run_until_done(query)
        expected = batch_job(spark, source)
        got = latest_rows(read_batches(spark, out), ["make"]).select(*expected.columns)
        same_rows(got.collect(), expected.collect())


def test_order_and_card_streams_equal_batch(spark, data_root, tmp_path):
    import json

    from tributary.plans.cards import typed_transactions
    from tributary.plans.orders import high_value_orders, order_cdc_unwrap
    from tributary.streaming.cards import start_transaction_ingest
    from tributary.streaming.orders import start_high_value_stream, start_orders_stream

    source = os.path.join(data_root, "odd")
    out, ckpt = _fresh(tmp_path, "orders"), _fresh(tmp_path, "orders-ckpt")
    run_until_done(start_orders_stream(spark, source, out, ckpt))
    records = spark.read.parquet(out).collect()
    expected = {(r.partition, r.offset): r for r in order_cdc_unwrap(spark, source).collect()}
    assert len(records) == len(expected)
    for r in records:
        want = expected[(r.partition, r.offset)]
        assert r.topic == want.topic and json.loads(bytes(r.value)).get("make") == want.make

    out, ckpt = _fresh(tmp_path, "high"), _fresh(tmp_path, "high-ckpt")
    run_until_done(start_high_value_stream(spark, source, out, ckpt))
    expected = high_value_orders(spark, source)
    same_rows(spark.read.parquet(out).select(*expected.columns).collect(), expected.collect())

    good, bad, ckpt = _fresh(tmp_path, "tx"), _fresh(tmp_path, "tx-bad"), _fresh(tmp_path, "tx-ckpt")
    run_until_done(start_transaction_ingest(spark, source, good, bad, ckpt))
    exp_good, exp_bad = typed_transactions(spark.read.parquet(f"{source}/card_transactions.parquet"))
    same_rows(spark.read.parquet(good).drop("batch_id").select(*exp_good.columns).collect(), exp_good.collect())
    assert spark.read.parquet(bad).count() == exp_bad.count()


def test_card_bursts_across_batches(spark, data_root, tmp_path):
    from tributary.plans.cards import card_anomalies
    from tributary.streaming.cards import start_card_anomalies
    from tributary.streaming.runner import latest_rows

    source = os.path.join(data_root, "sf0.01")
    staged = _fresh(tmp_path, "source")
    records = spark.read.parquet(f"{source}/card_transactions.parquet")
    cuts = records.agg(F.percentile_approx("offset", [0.33, 0.66])).first()[0]
    bounds = [None, *cuts, None]
    for i in range(3):
        part = records
        if bounds[i] is not None:
            part = part.where(F.col("offset") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("offset") < bounds[i + 1])
        part.coalesce(1).write.mode("append").parquet(f"{staged}/card_transactions.parquet")
    out, ckpt = _fresh(tmp_path, "out"), _fresh(tmp_path, "ckpt")
    query = start_card_anomalies(spark, staged, out, ckpt, max_files_per_trigger=1)
    run_until_done(query)
    assert len(query.recentProgress) >= 3
    got = latest_rows(read_batches(spark, out), ["card_number_key", "start_boundary"])
    expected = card_anomalies(spark, source)
    same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_edit_quarantine_stream_equals_batch(spark, data_root, tmp_path):
    from tributary.streaming.edits import start_edit_quarantine

    source = os.path.join(data_root, "odd")
    out, ckpt = _fresh(tmp_path, "bad"), _fresh(tmp_path, "ckpt")
    run_until_done(start_edit_quarantine(spark, source, out, ckpt))
    expected = decode_edits(spark.read.parquet(f"{source}/edit_events.parquet"))[1]
    assert expected.count() > 0
    same_rows(spark.read.parquet(out).select(*expected.columns).collect(), expected.collect())
