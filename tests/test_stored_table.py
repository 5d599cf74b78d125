"""Stored tables: folding and expiry keep the rows, survive a stop and take storage back."""

import os

from pyspark.sql import functions as F

from conftest import same_rows
from tributary.plans import cards, orders
from tributary.streaming.stored_table import StoredTable


def versions(spark, rows):
    return spark.createDataFrame(rows, "k string, v long")


def current(table):
    return {r.k: r.v for r in table.rows().collect()}


def folders(path):
    return sorted(f for f in os.listdir(path) if f.startswith("batch_id="))


def test_folding_keeps_rows_and_removes_superseded_batches(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["k"])
    table.add(versions(spark, [("a", 1), (None, 5), ("b", 2)]), 0)
    table.add(versions(spark, [("a", 3)]), 1)
    assert current(table) == {"a": 3, "b": 2, None: 5}
    assert table.fold() == [] and folders(tmp_path) == []
    assert current(table) == {"a": 3, "b": 2, None: 5}
    base = os.listdir(tmp_path / "_bases")
    assert table.fold() == [] and os.listdir(tmp_path / "_bases") == base
    table.add(versions(spark, [("b", 7), ("c", 1)]), 2)
    assert current(table) == {"a": 3, "b": 7, "c": 1, None: 5}
    assert table.fold(F.col("v") > 3) == []
    assert current(table) == {"b": 7, None: 5} and len(os.listdir(tmp_path / "_bases")) == 1


def test_a_fold_that_stops_midway_leaves_the_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["k"])
    table.add(versions(spark, [("a", 1)]), 0)
    table.add(versions(spark, [("a", 2)]), 1)
    os.makedirs(tmp_path / "_bases" / "0-1")
    assert current(table) == {"a": 2}
    table.fold()
    assert current(table) == {"a": 2} and folders(tmp_path) == []


def test_files_of_earlier_runs_are_named_and_left(spark, tmp_path):
    StoredTable(spark, str(tmp_path), ["k"]).add(versions(spark, [("a", 1)]), 0)
    table = StoredTable(spark, str(tmp_path), ["k"])
    assert table.fold() == [f"{tmp_path}/batch_id=0"] and current(table) == {"a": 1}


def test_a_key_filter_reaches_the_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["k"])
    table.add(versions(spark, [(str(n), n) for n in range(100)]), 0)
    table.fold()
    table.add(versions(spark, [("5", 6)]), 1)
    found = table.rows().where("k = '5'")
    assert found.collect() == [("5", 6)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(k,5)") == plan.count("FileScan parquet") > 0


def test_folded_hourly_orders(spark, data_root):
    source = f"{data_root}/sf0.001"
    expected = orders.orders_by_hour(spark, source).groupBy("make").agg(
        F.count("*"), F.sum("order_count"), F.sum("total_value_usd"))
    same_rows(orders.orders_by_hour_compact(spark, source).collect(), expected.collect())


def test_expired_bursts_are_deleted(spark, data_root):
    source = f"{data_root}/sf0.001"
    bursts = cards.card_anomalies(spark, source)
    same_rows(cards.card_anomaly_retention(spark, source).collect(), bursts.collect())
    newest = cards.card_transactions_ingest(spark, source).where("card_number is not null").agg(F.max("event_time")).first()[0]
    kept = bursts.where(F.col("end_boundary") > F.lit(newest) - F.expr("INTERVAL 10 DAYS")).collect()
    assert 0 < len(kept) < bursts.count()
    same_rows(cards.card_anomaly_retention(spark, source, "10 days").collect(), kept)
