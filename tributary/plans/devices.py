"""Device messages (MQTT-style topics with JSON payloads): bridging to log
topics, time-series points and their routing, and the as-of join of engine
vibration to room readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tributary.functions.json import decode_json_object, is_json_object, value_text
from tributary.functions.time import parse_timestamp
from tributary.operators.asof import asof_join
from tributary.sinks.metrics import line_protocol, points, route, routing_rules
from tributary.sources.feed import snapshot_explode
from tributary.tables import read_table

# Device topics bridged into log topics: device topic -> log topic.
BRIDGE_ROUTES = {"sensor": "room_env_measures", "engine_measures": "engine.vibration"}
# Topic filters the metric agent subscribes to; 'a/#' matches 'a' and every topic below it.
METRIC_SUBSCRIPTIONS = ["engine_measures/#", "engine_measures", "sensors", "sensor"]
METRIC_MEASUREMENT = "mqtt_consumer"
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def device_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "device_messages")


def topic_filter_match(topic: Column, filters: Sequence[str]) -> Column:
    """True when the topic matches any filter: 'a/#' matches 'a' and below, '+' one level, else exact."""
    cond = F.lit(False)
    for f in filters:
        if f.endswith("/#"):
            base = f[:-2]
            cond = cond | (topic == F.lit(base)) | topic.startswith(base + "/")
        elif "+" in f or "#" in f:
            import re

            regex = "^" + "/".join("[^/]+" if p == "+" else re.escape(p) for p in f.split("/")) + "$"
            cond = cond | topic.rlike(regex)
        else:
            cond = cond | (topic == F.lit(f))
    return cond


def bridge(messages: DataFrame, routes: Mapping[str, str] = BRIDGE_ROUTES) -> DataFrame:
    """Records for the log topics: key is the device topic, value the payload bytes unchanged."""
    topic = None
    for src, dst in routes.items():
        topic = (F.when(F.col("mqtt_topic") == F.lit(src), F.lit(dst)) if topic is None
                 else topic.when(F.col("mqtt_topic") == F.lit(src), F.lit(dst)))
    passing = messages.where(F.col("mqtt_topic").isin(list(routes)))
    return passing.select(F.col("mqtt_topic").cast("binary").alias("key"), F.col("payload").alias("value"),
                          topic.alias("topic"), F.col("received_at").alias("timestamp"))


def device_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device messages of the two subscribed topics routed into their log topics."""
    return bridge(device_messages(spark, source_dir))


ROOM_MEASURES = StructType([StructField(n, IntegerType()) for n in ("temperature", "humidity", "pressure", "light")]
                           + [StructField("timestamp", StringType())])


def room_measures(records: DataFrame) -> DataFrame:
    """Typed room measurements from bridged records, with ``_ok``, the flag that a value is one JSON object.

    The event time is the measurement's own; where that is missing or can't be
    read it is the record's.
    """
    j, is_object = decode_json_object(value_text("value"), ROOM_MEASURES)
    own_time = parse_timestamp(j["timestamp"], "yyyy-MM-dd'T'HH:mm:ss")
    return records.select(value_text("key").alias("device"), *[j[n].alias(n) for n in ("temperature", "humidity", "pressure", "light")],
                          F.coalesce(own_time, "timestamp").alias("event_time"), F.col("timestamp").alias("record_time"),
                          F.col("value").alias("raw_value"), is_object.alias("_ok"))


def room_measures_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Room measurements as a typed stream over the bridged records, with a quarantine beside it."""
    from tributary.streaming.telemetry import run_room_measures

    return run_room_measures(spark, source_dir)


def payload_time(text: Column) -> Column:
    """The payload's 'timestamp' member read as ISO time without zone, in UTC."""
    return F.try_to_timestamp(F.get_json_object(text, "$.timestamp"), F.lit(PAYLOAD_TIME_FORMAT))


def device_points(messages: DataFrame) -> DataFrame:
    """Tagged points of subscribed device payloads, timed by the payload or by arrival."""
    subscribed = messages.where(topic_filter_match(F.col("mqtt_topic"), METRIC_SUBSCRIPTIONS))
    text = value_text("payload")
    staged = subscribed.select("mqtt_topic", "received_at", text.alias("_text"))
    return points(staged, F.col("_text"), METRIC_MEASUREMENT, {"mqtt_topic": F.col("mqtt_topic")},
                  F.coalesce(payload_time(F.col("_text")), F.col("received_at")))


def device_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device points routed to the metric output that accepts them."""
    return route(device_points(device_messages(spark, source_dir)), routing_rules(spark))


def metric_line_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every device point as one line of the time-series line protocol."""
    return line_protocol(device_points(device_messages(spark, source_dir)))


ENGINE_SCHEMA = "sensor_id string, vibration int, timestamp string"
ROOM_SCHEMA = "temperature int, humidity int, timestamp string"


def vibration_with_room(messages: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Every engine vibration message with the latest room reading at or before its time.

    The join has no key, so time buckets alone spread the work: a minute of
    messages per scan task, with the latest earlier room reading carried in
    from a table of one row per minute.
    """
    text = value_text("payload")
    topic = F.col("mqtt_topic")
    engine_msgs = messages.where(topic_filter_match(topic, ["engine_measures/#"]))
    room_msgs = messages.where(topic_filter_match(topic, ["sensor/#"]))

    engine = engine_msgs.select(F.from_json(text, ENGINE_SCHEMA).alias("j"), payload_time(text).alias("ts"),
                                is_json_object(text).alias("ok"))
    engine = engine.where(F.col("ok") & F.col("ts").isNotNull()).select(
        F.col("j.sensor_id").alias("sensor_id"), F.col("j.vibration").alias("vibration"), "ts")
    room = room_msgs.select(F.from_json(text, ROOM_SCHEMA).alias("j"), payload_time(text).alias("room_ts"),
                            is_json_object(text).alias("ok"))
    room = room.where(F.col("ok") & F.col("room_ts").isNotNull()).select(
        "room_ts", F.col("j.temperature").alias("room_temperature"), F.col("j.humidity").alias("room_humidity"))
    return asof_join(engine, room, on="ts", right_on="room_ts",
                     right_cols=["room_ts", "room_temperature", "room_humidity"],
                     prefer=[F.col("room_temperature"), F.col("room_humidity")], bucket=bucket,
                     materialize_steps=True)


def vibration_room_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every engine vibration message with the latest room reading at or before its time."""
    return vibration_with_room(device_messages(spark, source_dir))


def land_bridge(spark: SparkSession, source_dir: str, archive: str) -> None:
    """Append bridged device records, each under its own log topic's folder."""
    from tributary.sinks.archive import append_records

    append_records(device_bridge(spark, source_dir), archive, by_topic=True)


def store_metrics(spark: SparkSession, source_dir: str, path: str) -> None:
    """Store routed device points partitioned by output."""
    from tributary.sinks.metrics import write_points

    write_points(device_metrics(spark, source_dir), path)


def export_lines(spark: SparkSession, source_dir: str, path: str) -> None:
    """Write every device point as a line-protocol text line."""
    from tributary.sinks.files import write_lines

    write_lines(metric_line_export(spark, source_dir), path)


def station_snapshot_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One point per station and polled bike-share snapshot, timed by the station's last report."""
    return snapshot_explode(read_table(spark, source_dir, "station_snapshots"), "document")
