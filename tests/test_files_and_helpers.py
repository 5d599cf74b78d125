"""File and table round trips, and small helpers."""

import os

from pyspark.sql import functions as F

from conftest import same_rows
from tributary.sinks.files import csv_export, orc_roundtrip, read_documents, write_documents, write_lines
from tributary.sinks.jdbc import derby_url, read_table, write_table, DERBY_DRIVER
from tributary.sources.files import csv_scan
from tributary.sources.records import assign_key, typed_stream

FRUIT = [("red", "banana", 1, 10), ("blue", "banana", 2, 20), ("red", "carrot", 3, 30), ("blue", "grape", 4, 40),
         ("red", "carrot", 5, 50), ("black", "carrot", 6, 60), ("red", "banana", 7, 70), ("red", "grape", 8, 80)]


def test_csv_round_trip_and_orc(spark, tmp_path):
    df = spark.createDataFrame(FRUIT, "color string, fruit string, v1 long, v2 long")
    csv_export(df, str(tmp_path / "csv"), single_file=True)
    assert len([f for f in os.listdir(tmp_path / "csv") if f.endswith(".csv")]) == 1
    back = csv_scan(spark, str(tmp_path / "csv"), "color string, fruit string, v1 long, v2 long")
    same_rows(back.collect(), df.collect())
    same_rows(orc_roundtrip(df, str(tmp_path / "orc")).collect(), df.collect())


def test_documents_and_lines_written(spark, tmp_path):
    docs = spark.createDataFrame([("ix", "1", '{"a": 1}'), ("ix", "2", '{"a": 2}')], "index string, doc_id string, doc string")
    write_documents(docs, str(tmp_path / "docs"))
    write_documents(spark.createDataFrame([("ix", "2", '{"a": 3}')], "index string, doc_id string, doc string"),
                    str(tmp_path / "docs"))
    current = {r.doc_id: r.doc for r in read_documents(spark, str(tmp_path / "docs")).collect()}
    assert current == {"1": '{"a": 1}', "2": '{"a": 3}'}
    write_lines(spark.createDataFrame([("m a=1 0",)], "line string"), str(tmp_path / "lines"))
    assert [r.value for r in spark.read.text(str(tmp_path / "lines")).collect()] == ["m a=1 0"]


def test_jdbc_table_in_embedded_derby(spark, tmp_path):
    df = spark.createDataFrame(FRUIT, "color string, fruit string, v1 long, v2 long")
    url = derby_url(str(tmp_path / "derby"))
    write_table(df, url, "fruit", driver=DERBY_DRIVER)
    same_rows(read_table(spark, url, "fruit", driver=DERBY_DRIVER).collect(), df.collect())


def test_typed_stream_and_keys(spark):
    records = spark.createDataFrame([(b"k1", b'{"a": 1, "t": "2020-04-22T03:19:58"}', 0, 5, None)],
                                    "key binary, value binary, partition int, offset bigint, timestamp timestamp")
    typed = typed_stream(records, "a int, t string", key_col="k", ts_col="t", ts_format="yyyy-MM-dd'T'HH:mm:ss")
    row = typed.first()
    assert (row.k, row.a, row.event_time.isoformat(), row.offset) == ("k1", 1, "2020-04-22T03:19:58", 5)
    keyed = assign_key(spark.range(2), random=True).collect()
    assert len({r.key for r in keyed}) == 2
    assert assign_key(spark.range(1), constant="key").first().key == b"key"
    assert assign_key(spark.range(1).withColumn("u", F.lit(7)), key="u").first().key == b"7"


def test_small_helpers(spark, tmp_path):
    from tributary.functions.money import format_amount, parse_formatted_amount
    from tributary.operators.relational import prefix_class
    from tributary.plans.telemetry import publish_csv
    from tributary.sinks.files import append_rows

    df = spark.createDataFrame([("1234.5", "SF01"), ("x", "sc02"), (None, "SC03")], "a string, p string")
    assert [r.g for r in df.select(prefix_class("p", ["SF", "SC"]).alias("g")).collect()] == [1, 2, 1]
    amounts = spark.createDataFrame([(1234.5,)], "v double").select(format_amount("v").alias("t"))
    assert str(amounts.select(parse_formatted_amount("t")).first()[0]) == "1234.50"
    path = str(tmp_path / "rows")
    append_rows(spark, [(1, "a")], "id int, s string", path)
    append_rows(spark, [(2, "b")], "id int, s string", path)
    assert spark.read.parquet(path).count() == 2
    # Made-up rows for the test, not measurements of anyone.
    csv = tmp_path / "heart.csv"
    csv.write_text("idx,age,chol\n0,63,233\n1,37,\n")
    records = publish_csv(spark, str(csv), "idx int, age int, chol int", key=None, drop=["idx"]).collect()
    assert sorted(r.value for r in records) == ['{"age":37}', '{"age":63,"chol":233}']
    assert all(r.key is None for r in records)


def retail_count(spark, source):
    from tributary.plans.orders import orders_localized

    return orders_localized(spark, source).count()


def test_file_streams_and_batch_callback(spark, tmp_path):
    import pytest as _pytest

    from tributary.sinks.files import csv_to_parquet, for_each_batch
    from tributary.sources.files import csv_infer, csv_stream, parquet_stream
    from tributary.streaming.runner import run_until_done

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("udi,torque\n1,40.5\n2,\n")
    (folder / "b.csv").write_text("udi,torque\n3,41.0\n")
    assert dict(csv_infer(spark, str(folder)).dtypes) == {"udi": "int", "torque": "double"}
    seen = []
    stream = csv_stream(spark, str(folder), "udi long, torque double", max_files_per_trigger=1)
    query = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "c1")).foreachBatch(
        lambda batch, batch_id: seen.append((batch_id, batch.count()))).start()
    run_until_done(query)
    assert sorted(n for _, n in seen) == [1, 2]
    out = str(tmp_path / "parquet")
    csv_to_parquet(spark, str(folder), out, "udi long, torque double")
    with _pytest.raises(Exception):
        csv_to_parquet(spark, str(folder), out, "udi long, torque double")
    counted = []
    query = for_each_batch(parquet_stream(spark, out), lambda batch, batch_id: counted.append(batch.count()),
                           str(tmp_path / "c3"))
    query.processAllAvailable()
    query.stop()
    assert sum(counted) == 3


def test_lines_and_documents_land(spark, data_root, tmp_path):
    from tributary.plans.devices import export_lines, metric_line_export
    from tributary.plans.orders import order_documents_append, store_order_documents

    source = os.path.join(data_root, "sf0.001")
    export_lines(spark, source, str(tmp_path / "lines"))
    assert spark.read.text(str(tmp_path / "lines")).count() == metric_line_export(spark, source).count()
    store_order_documents(spark, source, str(tmp_path / "docs"))
    store_order_documents(spark, source, str(tmp_path / "docs"))
    current = read_documents(spark, str(tmp_path / "docs"))
    assert current.count() == order_documents_append(spark, source).count()
