"""Time-series points from JSON payloads, routing to metric outputs, and line-protocol text.

A point is ``measurement string, tags map<string,string>, fields
map<string,double>, ts timestamp``. Fields are the payload's top-level
members that hold JSON numbers; quoted numbers, booleans, text and nulls are
not fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.json import is_json_object

# Metric outputs and the measurement names each one accepts, in output order.
# The first is the host-metrics output, the second the bike-station output,
# the third the device output.
OUTPUT_ALLOW_LISTS = {
    1: ["mem", "processes", "swap", "system", "disk", "diskio", "kernel", "net", "netstat", "nstat",
        "net_response", "net_response_listener", "net_response_listener_summary", "net_response_summary",
        "net_response_timeouts", "net_response_timeouts_summary", "net_response_timeouts_total",
        "net_response_total", "net_response_udp", "net_response_udp_summary", "net_response_udp_total",
        "nstat_udp", "nstat_udp_summary", "nstat_udp_total", "nstat_summary", "nstat_total", "netstat_summary",
        "netstat_total", "net_response_udp_listener", "net_response_udp_listener_summary",
        "net_response_udp_listener_total", "net_response_listener_total", "net_response_timeouts_listener",
        "net_response_timeouts_listener_summary", "net_response_timeouts_listener_total",
        "net_response_timeouts_udp", "net_response_timeouts_udp_summary", "net_response_timeouts_udp_total",
        "net_response_udp_timeouts", "net_response_udp_timeouts_summary", "net_response_udp_timeouts_total",
        "net_response_udp_timeouts_listener", "net_response_udp_timeouts_listener_summary",
        "net_response_udp_timeouts_listener_total", "net_response_udp_timeouts_udp",
        "net_response_udp_timeouts_udp_summary", "net_response_udp_timeouts_udp_total",
        "net_response_udp_timeouts_udp_listener", "net_response_udp_timeouts_udp_listener_summary",
        "net_response_udp_timeouts_udp_listener_total"],
    2: ["citibike"],
    3: ["mqtt_consumer"],
}
# Tags added to every point.
GLOBAL_TAGS = {"env": "dev"}
_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def numeric_members(text: Column) -> Column:
    """Top-level members of a JSON object that hold numbers, as doubles (null if not an object)."""
    members = F.when(is_json_object(text), F.from_json(text, "map<string,variant>"))
    numbers = F.map_filter(members, lambda k, v: F.schema_of_variant(v).isin(*_NUMBER_KINDS)
                           | F.schema_of_variant(v).startswith("DECIMAL"))
    return F.transform_values(numbers, lambda k, v: v.cast("double"))


def points(df: DataFrame, payload_text: Column, measurement: str, tags: Mapping[str, Column],
           ts: Column) -> DataFrame:
    """Points from JSON payloads; rows whose payload has no numeric member give none."""
    tag_pairs = []
    for k, v in {**{k: v for k, v in tags.items()}, **{k: F.lit(v) for k, v in GLOBAL_TAGS.items()}}.items():
        tag_pairs += [F.lit(k), v]
    fields = numeric_members(payload_text)
    out = df.select(F.lit(measurement).alias("measurement"), F.create_map(*tag_pairs).alias("tags"),
                    fields.alias("fields"), ts.alias("ts"))
    return out.where(F.size("fields") > 0)


def routing_rules(spark: SparkSession, allow_lists: Mapping[int, Sequence[str]] = OUTPUT_ALLOW_LISTS) -> DataFrame:
    """(output, measurement) pairs, one per distinct name an output accepts: a fixed-size configuration."""
    rows = sorted({(out, name) for out, names in allow_lists.items() for name in names})
    return spark.createDataFrame(rows, "output int, measurement string")


def route(points_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Each point once per output that accepts its measurement; points no output accepts are dropped.

    The rules are a configuration of bounded size, so they are broadcast.
    """
    return points_df.join(F.broadcast(rules), on="measurement", how="inner").select(
        "output", "measurement", "tags", "fields", "ts")


def _escape(c: Column) -> Column:
    """Backslash before commas, equals signs and spaces, as keys and tag values need."""
    return F.regexp_replace(c, r"([,= ])", r"\\$1")


def line_protocol(points_df: DataFrame) -> DataFrame:
    """One text line per point: measurement,tags fields time-in-nanoseconds; tags and fields sorted by key."""
    tags = F.array_sort(F.map_entries("tags"))
    fields = F.array_sort(F.map_entries("fields"))
    tag_text = F.array_join(F.transform(tags, lambda e: F.concat(_escape(e["key"]), F.lit("="), _escape(e["value"]))),
                            ",")
    field_text = F.array_join(F.transform(fields, lambda e: F.concat(_escape(e["key"]), F.lit("="),
                                                                     e["value"].cast("string"))), ",")
    nanos = (F.unix_micros("ts") * F.lit(1000)).cast("string")
    line = F.concat(F.col("measurement"), F.when(F.size(tags) > 0, F.concat(F.lit(","), tag_text)).otherwise(F.lit("")),
                    F.lit(" "), field_text, F.lit(" "), nanos)
    return points_df.select(line.alias("line"))


def write_points(routed: DataFrame, path: str) -> None:
    """Store routed points, one folder per metric output."""
    routed.write.mode("append").partitionBy("output").parquet(path)
