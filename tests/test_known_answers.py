"""Small hand-built inputs with known answers, including nulls, ties and window edges."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tributary.functions.money import line_total
from tributary.functions.time import format_in_zone, parse_date_multi
from tributary.operators.asof import asof_join
from tributary.operators.windows import demean, first_per_group
from tributary.plans.cards import anomalies, bursts, typed_transactions
from tributary.plans.telemetry import high_priority
from tributary.sinks.metrics import line_protocol, numeric_members
from tributary.sources.cdc import rename_topic
from tributary.sources.records import first_copies, offset_range, select_topics, tail

CARD_ROWS = [  # (tx, card, time of day, amount) in arrival order; made-up card numbers
    ("t1", "A", "03:19:58", "50.25"), ("t2", "B", "12:50:30", "18.97"), ("t3", "C", "09:45:15", "12.50"),
    ("t4", "A", "03:19:54", "103.43"), ("t5", "B", "12:50:25", "3200.80"), ("t6", "B", "12:51:55", "154.32"),
    ("t7", "A", "03:19:32", "78.73"), ("t8", "C", "09:45:35", "234.65"), ("t3", "C", "09:44:03", "150.00"),
]


def test_card_burst_found_once(spark):
    rows = [(tx, f"{tx}@example.test", card, f"2020-04-22T{t}", Decimal(a), 0, i)
            for i, (tx, card, t, a) in enumerate(CARD_ROWS)]
    df = spark.createDataFrame(rows, "tx_id string, email_address string, card_number string, timestamp string, "
                                     "amount decimal(12,2), partition int, offset bigint")
    typed = typed_transactions(df)[0]
    assert sorted(tuple(r) for r in bursts(typed).collect()) == sorted(tuple(r) for r in anomalies(typed).collect())
    out = anomalies(typed).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.card_number, r.n_attempts, r.total_amount, r.tx_ids) == ("A", 3, Decimal("232.41"), ["t1", "t4", "t7"])
    assert r.email_address == "t7@example.test"
    assert (r.start_boundary, r.end_boundary) == (dt.datetime(2020, 4, 22, 3, 19, 30), dt.datetime(2020, 4, 22, 3, 20))


def test_card_time_quarantine(spark):
    # Made-up transactions for the test, two with unreadable times.
    df = spark.createDataFrame([("x", None, "A", "2020-04-22 03:19:58", Decimal(1), 0, 0),
                                ("y", None, "A", None, Decimal(1), 0, 1),
                                ("z", None, "A", "2020-04-22T03:19:58", Decimal(1), 0, 2)],
                               "tx_id string, email_address string, card_number string, timestamp string, "
                               "amount decimal(12,2), partition int, offset bigint")
    good, bad = typed_transactions(df)
    assert [r.tx_id for r in good.collect()] == ["z"]
    assert sorted(r.tx_id for r in bad.collect()) == ["x", "y"]


def test_high_priority_readings(spark):
    data = {1: ("wheel", [45, 42]), 2: ("motor", [41]), 3: ("muffler", [42, 40]), 4: ("motor", [43, 41]),
            5: ("wheel", [41, 42]), 6: ("muffler", [43]), 7: ("muffler", [43, 41]), 8: ("wheel", [40]),
            9: ("motor", [40, 44])}
    rows, off = [], 0
    for n, (loc, values) in data.items():
        for v in values:
            rows.append((f"sensor-{n}", loc, v, 0, off))
            off += 1
    df = spark.createDataFrame(rows, "sensor string, location string, reading int, partition int, offset bigint")
    got = sorted((r.sensor, r.reading, r.location) for r in high_priority(df).collect())
    assert got == sorted([("sensor-1", 45, "WHEEL"), ("sensor-1", 42, "WHEEL"), ("sensor-3", 42, "MUFFLER"),
                          ("sensor-4", 43, "MOTOR"), ("sensor-5", 42, "WHEEL"), ("sensor-6", 43, "MUFFLER"),
                          ("sensor-7", 43, "MUFFLER"), ("sensor-9", 44, "MOTOR")])


def test_demean_by_group(spark):
    v1 = {"red": [1, 3, 5, 7, 8], "blue": [2, 4], "black": [6], None: [None, 2]}
    rows = [(c, v) for c, vs in v1.items() for v in vs]
    df = spark.createDataFrame(rows, "color string, v1 bigint")
    got = sorted(((r.color or ""), r.v1 or 0, round(r.d, 6) if r.d is not None else None)
                 for r in demean(df, ["color"], "v1", "d").collect())
    assert ("red", 1, -3.8) in got and ("blue", 4, 1.0) in got and ("black", 6, 0.0) in got
    assert ("", 2, 0.0) in got and ("", 0, None) in got


def test_asof_join_example(spark):
    left = spark.createDataFrame([(20000101, 1, 1.0), (20000101, 2, 2.0), (20000102, 1, 3.0), (20000102, 2, 4.0)],
                                 "time int, id int, v1 double")
    right = spark.createDataFrame([(20000101, 1, "x"), (20000101, 2, "y")], "rtime int, id int, v2 string")
    got = sorted((r.time, r.id, r.v2) for r in asof_join(left, right, on="time", right_on="rtime", by=["id"],
                                                        right_cols=["v2"]).collect())
    assert got == [(20000101, 1, "x"), (20000101, 2, "y"), (20000102, 1, "x"), (20000102, 2, "y")]


def test_asof_join_matches_pandas(spark):
    import pandas as pd

    rng = random.Random(7)
    base = dt.datetime(2025, 3, 1)
    left = [(base + dt.timedelta(seconds=rng.randrange(0, 5 * 3600)), rng.randrange(3), i) for i in range(400)]
    rtimes = rng.sample(range(0, 5 * 3600), 300)
    right = [(base + dt.timedelta(seconds=s), rng.randrange(3), rng.randrange(100)) for s in rtimes]
    ldf = spark.createDataFrame(left, "ts timestamp, k int, lv int")
    rdf = spark.createDataFrame(right, "rts timestamp, k int, rv int")
    got = asof_join(ldf, rdf, on="ts", right_on="rts", by=["k"], right_cols=["rts", "rv"], bucket="17 minutes")
    got = {(r.lv): (r.rts, r.rv) for r in got.collect()}
    lp = pd.DataFrame(left, columns=["ts", "k", "lv"]).sort_values("ts")
    rp = pd.DataFrame(right, columns=["rts", "k", "rv"]).sort_values("rts")
    expected = pd.merge_asof(lp, rp, left_on="ts", right_on="rts", by="k", direction="backward")
    for row in expected.itertuples():
        rts, rv = got[row.lv]
        if pd.isna(row.rv):
            assert rts is None and rv is None
        else:
            assert (rts, rv) == (row.rts.to_pydatetime(), int(row.rv))


def _sales_frame(spark, cases):
    rows = []
    base = dt.datetime(2025, 3, 1)
    for pid, (opening, qtys) in cases.items():
        t = base
        for i, q in enumerate(qtys):
            t = t + dt.timedelta(seconds=random.Random(f"{pid}-{i}").choice([0, 1, 7, 59, 61, 600]))
            rows.append((pid, t, i % 3, i, q))
    sales = spark.createDataFrame(rows, "product_id string, event_time timestamp, partition int, offset bigint, "
                                        "quantity int")
    opening = spark.createDataFrame([(p, o) for p, (o, _) in cases.items()], "product_id string, level int")
    return sales, opening


def test_date_shapes(spark):
    df = spark.createDataFrame([("01/02/2020",), ("01/02/99",), ("2020-04-22T03:19:58Z",), ("31/02/2020",),
                                ("junk",), (None,), ("x 05/06/2021 y",)], "s string")
    got = [r.d for r in df.select(parse_date_multi("s").alias("d")).collect()]
    assert got == [dt.date(2020, 2, 1), dt.date(2099, 2, 1), dt.date(2020, 4, 22), None, None, None,
                   dt.date(2021, 6, 5)]


def test_zone_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 0, 30),), (dt.datetime(2024, 3, 31, 1, 30),)], "ts timestamp")
    got = [r.s for r in df.select(format_in_zone("ts", "HH:mm:ss", "Europe/Brussels").alias("s")).collect()]
    assert got == ["01:30:00+0100", "03:30:00+0200"]


def test_zone_labels_negative_and_half_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 15, 12, 0),)], "ts timestamp")
    got = df.select(format_in_zone("ts", "HH:mm", "America/St_Johns").alias("a"),
                    format_in_zone("ts", "HH:mm", "Asia/Kolkata").alias("b")).first()
    assert (got.a, got.b) == ("08:30-0330", "17:30+0530")


def test_line_total(spark):
    df = spark.createDataFrame([(2, 4.99, 1.99, 0.10), (1, 3.25, 0.0, 0.10), (None, 1.0, 0.0, 0.0)],
                               "q int, p double, s double, d double")
    got = [r.t for r in df.select(line_total("q", "p", "s", "d").alias("t")).collect()]
    assert got == [Decimal("12.56"), Decimal("2.93"), None]


def test_topic_rename_anchored(spark):
    df = spark.createDataFrame([("a.b",)], "t string")
    assert df.select(rename_topic(F.col("t"), "(.*)", "p-$1").alias("r")).first().r == "p-a.b"


def test_numeric_members_only(spark):
    # Made-up payloads for the test, the last one deliberately cut off.
    df = spark.createDataFrame([('{"a":1,"b":"2","c":true,"d":1.5,"e":null}',), ("[1]",), ("{bad",)], "s string")
    got = [r.f for r in df.select(numeric_members(F.col("s")).alias("f")).collect()]
    assert got[0] == {"a": 1.0, "d": 1.5} and got[1] is None and got[2] is None


def test_line_protocol_escapes_tags(spark):
    df = spark.createDataFrame([("m", {"b": "x y", "a": "k=v,w"}, {"z": 1.5, "y": 2.0}, dt.datetime(1970, 1, 1, 0, 0, 1))],
                               "measurement string, tags map<string,string>, fields map<string,double>, ts timestamp")
    assert line_protocol(df).first().line == r"m,a=k\=v\,w,b=x\ y y=2.0,z=1.5 1000000000"


def test_record_frames(spark):
    rows = [(None, b"v", "t1", p, o, dt.datetime(2025, 3, 1, 0, 0, o)) for p in range(2) for o in range(5)]
    rows += [rows[3], (b"k", None, "other", 0, 1, dt.datetime(2025, 3, 1))]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp")
    sliced = offset_range(df, {0: 2, 1: -2}, {0: 4}).dropDuplicates(["topic", "partition", "offset"])
    assert sorted((r.partition, r.offset) for r in sliced.where(F.col("topic") == "t1").collect()) == [
        (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4)]
    assert select_topics(df, pattern="t").count() == 0
    assert select_topics(df, topics=["other"]).count() == 1
    last = sorted((r.topic, r.partition, r.offset) for r in tail(df, 2).collect())
    assert last == [("other", 0, 1), ("t1", 0, 3), ("t1", 0, 4), ("t1", 1, 3), ("t1", 1, 4)]
    firsts = first_copies(df).collect()
    assert len(firsts) == 2 and {(r.topic, r.offset) for r in firsts} == {("t1", 0), ("other", 1)}


def test_first_per_group_keeps_whole_row(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, "early"), ("b", 5, None)], "k string, o int, v string")
    got = sorted(tuple(r) for r in first_per_group(df, ["k"], [F.col("o")]).collect())
    assert got == [("a", 1, "early"), ("b", 5, None)]


def test_documents_parse_back(spark):
    from tributary.plans.orders import ORDER_FIELDS, documents

    row = (5, None, 1.5, "Ford", "T", "X", "Y", "Z", "2025-03-01", None, 0, 7)
    df = spark.createDataFrame([row], ", ".join(
        f"{c} {t}" for c, t in zip(ORDER_FIELDS + ["partition", "offset"],
                                   ["bigint", "bigint", "double"] + ["string"] * 7 + ["int", "bigint"])))
    d = documents(df).first()
    assert d["index"] == "mysql-debezium-demo.orders" and d.doc_id == "mysql-debezium-demo.ORDERS+0+7"
    assert json.loads(d.doc) == {"id": 5, "order_total_usd": 1.5, "make": "Ford", "model": "T",
                                 "delivery_city": "X", "delivery_company": "Y", "delivery_address": "Z",
                                 "CREATE_TS": "2025-03-01"}


def test_json_members_of_other_types_are_null(spark):
    from tributary.functions.json import decode_json_object

    schema = StructType([StructField("a", StringType()), StructField("n", StructType([StructField("b", StringType())]))])
    df = spark.createDataFrame([('{"a": "x", "n": {"b": 5}}',), ('{"a": 7, "n": {"b": true}}',), ('{"a": [1]}',), ('{"a": "7"}',)],
                               "s string")
    strict, _ = decode_json_object(F.col("s"), schema)
    digits, _ = decode_json_object(F.col("s"), schema, numbers_as_text=True)
    got = [(r.s1.a, r.s1.n.b if r.s1.n else None, r.s2.a, r.s2.n.b if r.s2.n else None)
           for r in df.select(strict.alias("s1"), digits.alias("s2")).collect()]
    assert got == [("x", None, "x", "5"), (None, None, "7", None), (None, None, None, None), ("7", None, "7", None)]


def test_current_state_of_changes(spark):
    """Made-up changes: the last one of a key decides, and one without a new image removes the key like a delete."""
    from tributary.sources.cdc import current_state, live_rows, merge_changes

    image = "struct<id:long,make:string>"
    rows = [(1, "c", (9, "a"), 0), (1, "u", (9, "b"), 1), (2, "c", (2, "a"), 2), (2, "d", None, 3), (3, "c", (3, "a"), 4), (3, "u", None, 5),
            (4, "d", None, 6), (4, "c", (None, None), 7), (5, "r", None, 8), (5, "u", (5, "z"), 9)]
    changes = spark.createDataFrame(rows, f"order_id long, op string, after {image}, offset long")
    expected = [(1, "b", 1), (4, None, 7), (5, "z", 9)]
    assert sorted(map(tuple, current_state(changes, "order_id", ["id", "make"]).collect())) == expected
    table = None
    for part in (changes.where("offset >= 5"), changes.where("offset < 6"), changes.where("offset >= 5")):
        table = merge_changes(table, part, "order_id", ["id", "make"])
    assert sorted(map(tuple, live_rows(table).select("id", "make", "last_offset").collect())) == expected


def test_device_payloads_must_be_json_objects(spark):
    """Made-up payloads, most of them deliberately broken."""
    payloads = ['{"v":1,"w":"2","x":true}', "{'v':1}", '{"v":1} x', '{"v":NaN}', '{"v":1}}', "[1]", None]
    df = spark.createDataFrame([(p,) for p in payloads], "s string")
    assert [r.f or {} for r in df.select(numeric_members(F.col("s")).alias("f")).collect()] == [{"v": 1.0}] + [{}] * 6


def test_speeding_needs_two_measured_numbers(spark):
    from tributary.plans.telemetry import speeding_by_hour

    rows = [(1, "10:00:00", " 61 ", "60"), (1, "10:00:00", " 61 ", "60"), (1, "10:59:59", "60", "60"), (1, "10:30:00", "---", "60"),
            (1, "10:31:00", "90", "60"), (1, "11:00:00", "1234567", "60"), (2, "10:00:00", None, "60"), (2, "10:00:00", "-70", "60")]
    traffic = spark.createDataFrame(rows, "equipment_id long, at string, measured_speed string, speed_limit string").select(
        "equipment_id", F.expr("to_timestamp('2025-03-01 ' || at || 'Z')").alias("recorded_at"), "measured_speed", "speed_limit")
    got = {(r.equipment_id, r.hour): tuple(r)[2:7] for r in speeding_by_hour(traffic).withColumn(
        "hour", (F.unix_seconds("hour_start") / 3600 % 24).cast("int")).collect()}
    assert got == {(1, 10): (4, 3, 2, 2 / 3, 30), (1, 11): (1, 0, 0, None, None), (2, 10): (2, 0, 0, None, None)}
