"""Unit checks of the generic operators and helpers on small hand-built frames."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.operators.aggregates import conditional_share
from tributary.operators.relational import flatten, recode
from tributary.operators.windows import retain_windows
from tributary.session import run_folder, use_utc, work_dir
from tributary.sources.records import kafka_options

ROWS = [("a", 1, 2.5, True), ("a", None, 1.5, False), ("b", 3, None, None), (None, 4, 4.0, True)]
DDL = "k string, n int, x double, f boolean"


def test_conditional_share(spark):
    df = spark.createDataFrame(ROWS, DDL)
    shares = {r.k: r.s for r in df.groupBy("k").agg(conditional_share(F.col("f")).alias("s")).collect()}
    assert shares == {"a": 0.5, "b": 0.0, None: 1.0}


def test_recode_flatten(spark):
    df = spark.createDataFrame([(1, "GMC", ("p", (2, "q")))], "id int, make string, s struct<a:string,b:struct<c:int,d:string>>")
    recoded = df.select(recode("make", {"GMC": "General Motors", "Ford": "Ford Motor Company"}).alias("m"))
    assert recoded.first().m == "General Motors"
    assert flatten(df).columns == ["id", "make", "s_a", "s_b_c", "s_b_d"]
    assert flatten(df, "s").columns == ["id", "make", "a", "b_c", "b_d"]


def test_retention(spark):
    t = dt.datetime(2025, 3, 1)
    df = spark.createDataFrame([(t, t + dt.timedelta(minutes=5), 1), (t + dt.timedelta(days=3), t + dt.timedelta(days=3, minutes=5), 2)],
                               "start timestamp, end timestamp, v int")
    assert [r.v for r in retain_windows(df, "1 day").collect()] == [2]


def test_kafka_options():
    # The user name and password are made up for the test.
    opts = kafka_options(["a", "b"], bootstrap_servers="broker:9092", starting={"a": {"0": -2}}, ending="latest",
                         sasl_username="user", sasl_password="made-up-secret")
    assert opts["subscribe"] == "a,b" and opts["kafka.bootstrap.servers"] == "broker:9092"
    assert json.loads(opts["startingOffsets"]) == {"a": {"0": -2}} and opts["endingOffsets"] == "latest"
    assert opts["kafka.sasl.mechanism"] == "SCRAM-SHA-512" and 'username="user"' in opts["kafka.sasl.jaas.config"]
    assert kafka_options(pattern="feed\\..*")["subscribePattern"] == "feed\\..*"


def test_session_helpers(spark):
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    base = work_dir(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(base)


def test_preview_in_memory(spark):
    from tributary.sinks.files import preview

    preview(spark.range(3), kind="memory", name="preview_numbers")
    assert spark.table("preview_numbers").count() == 3


def test_graph_sets_aside_incomplete_identities(spark):
    from tributary.plans.orders import ORDER_FIELDS, graph_vertices, rejected_vertices

    schema = ", ".join(f"{c} {t}" for c, t in zip(ORDER_FIELDS, ["bigint", "bigint", "double"] + ["string"] * 7))
    rows = [(1, 7, 10.0, "Ford", "T", "Lyon", "Acme", "1 Road", None, None),
            (2, 8, 11.0, None, "T", "Lyon", "Acme", "2 Road", None, None),
            (3, None, 12.0, "Ford", "T", "Nice", "Acme", "3 Road", None, None)]
    df = spark.createDataFrame(rows, schema)
    assert sorted(r.id for r in rejected_vertices(df).collect()) == [2, 3]
    labels = sorted((r.label, r.city, r.customer_id) for r in graph_vertices(df).collect())
    assert labels == [("City", "Lyon", None), ("City", "Nice", None), ("Customer", "Lyon", 7), ("Customer", "Lyon", 8),
                      ("Vehicle", None, None)]


def test_small_text_and_frame_helpers(spark, tmp_path):
    from tributary.functions.text import joined_address, regex_find
    from tributary.operators.windows import tumbling, window_bounds
    from tributary.sources.files import parquet_scan
    from tributary.sources.records import to_record_frame

    df = spark.createDataFrame([("1 Road", None, "Lyon", "k-1"), ("2 Lane", "Flat 3", "Nice", None)],
                               "street string, unit string, city string, k string")
    got = [r.a for r in df.select(joined_address("street", "unit", "city").alias("a")).collect()]
    assert got == ["1 Road, Lyon", "2 Lane, Flat 3, Nice"]
    assert [r.m for r in df.select(regex_find("street", r"\d+ R").alias("m")).collect()] == [True, False]
    records = to_record_frame(df, F.col("k").cast("binary"), F.col("city").cast("binary"), topic="cities",
                              timestamp=F.lit(dt.datetime(2025, 3, 1)))
    assert records.columns == ["key", "value", "topic", "timestamp"]
    assert [(r.key, r.value, r.topic) for r in records.collect()] == [(b"k-1", b"Lyon", "cities"), (None, b"Nice", "cities")]

    t = dt.datetime(2025, 3, 1)
    events = spark.createDataFrame([(t, 1), (t + dt.timedelta(minutes=4), 2), (t + dt.timedelta(minutes=5), 3)],
                                   "ts timestamp, v int")
    counted = window_bounds(tumbling(events, "ts", "5 minutes", [], [F.sum("v").alias("s")]))
    assert sorted((r.start.minute, r.end.minute, r.s) for r in counted.collect()) == [(0, 5, 3), (5, 10, 3)]
    path = str(tmp_path / "p")
    events.write.parquet(path)
    assert parquet_scan(spark, path, "ts timestamp, v int").count() == 3


def test_unwrap_can_keep_deletes(spark, data_root):
    import os

    from tributary.plans.orders import order_cdc_unwrap

    source = os.path.join(data_root, "sf0.001")
    kept = order_cdc_unwrap(spark, source, keep_deletes=True)
    changes = spark.read.parquet(f"{source}/order_changes.parquet").where("source_table = 'ORDERS'")
    deletes = changes.where("op = 'd'").dropDuplicates(["partition", "offset"]).count()
    assert kept.where("op = 'd'").count() == deletes > 0
    assert kept.count() == order_cdc_unwrap(spark, source).count() + deletes


def test_json_in_a_small_character_set_keeps_every_character(spark):
    from tributary.plans.telemetry import traffic_records

    # Street names made up for the test.
    names = ["Rua José", "Łódzka", "大通り 😀 é", "a\\b \"c\"\nł", "", None]
    rows = spark.createDataFrame([(n, name) for n, name in enumerate(names)], "id int, address string")
    for charset in ("ISO-8859-1", "US-ASCII", "UTF-8"):
        got = [json.loads(bytes(r.value).decode(charset)) for r in traffic_records(rows, charset).collect()]
        assert {d["id"]: d.get("address") for d in got} == dict(enumerate(names))
    assert "José".encode("iso-8859-1") in bytes(traffic_records(rows).first().value)
