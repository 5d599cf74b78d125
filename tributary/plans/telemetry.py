"""Machine, sensor, sign-up, heat-pump and traffic data: derived streams,
window counts, grouped transforms, profiles and publishing to topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tributary.functions.json import encode_json, encode_json_text
from tributary.functions.text import strip_space, upper_case
from tributary.functions.time import format_in_zone
from tributary.operators.aggregates import profile
from tributary.operators.windows import add_panes, demean, panes, window_bounds
from tributary.sources.records import collapse_copies
from tributary.tables import read_table

READING_THRESHOLD = 41
WHOLE_NUMBER = r"\A[0-9]{1,6}\z"
MACHINE_COLUMNS = ["udi", "product_id", "machine_type", "air_temperature_k", "process_temperature_k",
                   "rotational_speed_rpm", "torque_nm", "tool_wear_min", "target", "failure_type"]


def high_priority(readings: DataFrame, threshold: int = READING_THRESHOLD) -> DataFrame:
    """Readings strictly above the threshold with the location upper-cased."""
    return readings.where(F.col("reading") > F.lit(threshold)).select(
        "sensor", "reading", upper_case("location").alias("location"), "partition", "offset")


def high_priority_readings(spark: SparkSession, source_dir: str, threshold: int = READING_THRESHOLD) -> DataFrame:
    """The derived stream of sensor readings above 41."""
    readings = read_table(spark, source_dir, "sensor_readings")
    return collapse_copies(high_priority(readings, threshold))


def users_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-up events with the platform upper-cased alongside."""
    users = collapse_copies(read_table(spark, source_dir, "signup_events"))
    return users.withColumn("platform_upper", upper_case("platform"))


def users_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-up events per platform and hour of record time (events, not distinct users)."""
    users = read_table(spark, source_dir, "signup_events").select("platform", "timestamp", "partition", "offset")
    users = collapse_copies(users.where(F.col("platform").isNotNull()))
    agg = users.groupBy(F.window("timestamp", "1 hour").alias("w"), "platform").agg(
        F.count(F.lit(1)).alias("users_amount"))
    return agg.select(format_in_zone("w.start", "yyyy-MM-dd'T'HH:mm:ss", "GMT").alias("window_start_ts"),
                      "platform", "users_amount")


def machines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "machine_readings")


def count_by_type(readings: DataFrame) -> DataFrame:
    return readings.groupBy(F.col("machine_type").alias("engine_type")).agg(F.count(F.lit(1)).alias("count"))


def machine_count_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count of machine readings per engine type (every published message counts)."""
    return count_by_type(machines(spark, source_dir))


def window_counts(readings: DataFrame, size: str, slide: str | None = None,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Rows per window of record time (and key); windows are [start, end) aligned to the epoch.

    Sliding windows are added up from counts per slide. A stream can't
    aggregate twice, so there each reading counts in every window.
    """
    if slide is not None and not readings.isStreaming:
        counted = panes(readings, "timestamp", slide, keys, [F.count(F.lit(1)).alias("count")])
        return window_bounds(add_panes(counted, size, slide, keys, ["count"]))
    w = F.window("timestamp", size) if slide is None else F.window("timestamp", size, slide)
    agg = readings.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), *keys, "count")


def machine_count_5min(spark: SparkSession, source_dir: str) -> DataFrame:
    """Machine readings per 5-minute window of record time."""
    return window_counts(machines(spark, source_dir).select("timestamp"), "5 minutes")


def machine_count_5min_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Machine readings per 5-minute window of record time and engine type."""
    return window_counts(machines(spark, source_dir).select("timestamp", "machine_type"), "5 minutes",
                         keys=["machine_type"])


def machine_count_30min_sliding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Machine readings per 30-minute window sliding every 5 minutes, in window order."""
    return window_counts(machines(spark, source_dir).select("timestamp"), "30 minutes", "5 minutes").orderBy("start")


def machine_count_1h_sliding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Machine readings per one-hour window sliding every 30 minutes, in window order."""
    return window_counts(machines(spark, source_dir).select("timestamp"), "1 hour", "30 minutes").orderBy("start")


def as_json_records(df: DataFrame, key: str | None, columns: Sequence[str]) -> DataFrame:
    """Rows as (key text, JSON value text); null members left out."""
    key_col = F.col(key).cast("string") if key is not None else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), encode_json(*[F.col(f"`{c}`") for c in columns]).alias("value"))


def machine_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Machine rows as JSON records keyed by udi, for the machine topic."""
    return as_json_records(machines(spark, source_dir), "udi", MACHINE_COLUMNS)


def machine_replay_backfill(spark: SparkSession, source_dir: str, rows_per_step: int = 100) -> DataFrame:
    """Machine rows replayed into the topic archive as a stream of bounded steps."""
    from tributary.streaming.telemetry import run_machine_backfill

    return run_machine_backfill(spark, source_dir, rows_per_step)


def machine_torque_demeaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Torque minus the mean torque of the reading's engine type."""
    readings = machines(spark, source_dir).select("udi", "machine_type", F.col("torque_nm").alias("torque"))
    return demean(readings, ["machine_type"], "torque", "demeaned")


def write_parquet_new(df: DataFrame, path: str) -> None:
    """Write a Parquet folder; fail when the target already exists."""
    df.write.mode("errorifexists").parquet(path)


def machine_csv_to_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The machine data set written as a typed Parquet folder and read back."""
    from tributary.session import run_folder

    target = f"{run_folder(spark, 'machine_csv_to_parquet')}/machines.parquet"
    write_parquet_new(machines(spark, source_dir).select(*MACHINE_COLUMNS), target)
    return spark.read.parquet(target)


def tank_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heat-pump rig rows as JSON records keyed by id, without the CSV index column."""
    tank = read_table(spark, source_dir, "tank_readings")
    cols = [c for c in tank.columns if c != "row_index"]
    return as_json_records(tank, "id", cols)


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, FloatType)]


def tank_probe_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every measurement column of the rig."""
    tank = read_table(spark, source_dir, "tank_readings")
    return profile(tank, float_columns(tank))


def tank_temperature_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heat-pump rows with the mean of probes t0 to t9 appended (null when a probe is missing)."""
    from tributary.plans.orders import row_mean

    tank = read_table(spark, source_dir, "tank_readings")
    return tank.withColumn("temperature_mean", row_mean([f"t{i}" for i in range(10)]))


def traffic_records(traffic: DataFrame, charset: str = "ISO-8859-1") -> DataFrame:
    """Traffic rows as records with a constant key and JSON values encoded in the charset, other characters as JSON escapes."""
    return traffic.select(F.lit("key").cast("binary").alias("key"),
                          encode_json_text(encode_json(*traffic.columns), charset).alias("value"))


def traffic_publish(spark: SparkSession, source_dir: str, limit: int = 500000) -> DataFrame:
    """Traffic camera rows streamed into the topic archive as ISO-8859-1 JSON, at most ``limit`` records."""
    from tributary.streaming.telemetry import run_traffic_publish

    return run_traffic_publish(spark, source_dir, limit)


def speeding_by_hour(traffic: DataFrame) -> DataFrame:
    """Vehicles, measured speeds and speeding per camera and UTC hour; rows that are equal in every column count once.

    A speed counts as measured when it and the limit are whole numbers of up to six digits.
    """
    speed, limit = strip_space("measured_speed"), strip_space("speed_limit")
    both = speed.rlike(WHOLE_NUMBER) & limit.rlike(WHOLE_NUMBER)
    excess = F.when(both, speed.try_cast("int") - limit.try_cast("int"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("recorded_at") / 3600) * 3600)
    found = traffic.distinct().select("equipment_id", hour.alias("hour_start"), excess.alias("_excess"))
    counted = found.groupBy("equipment_id", "hour_start").agg(
        F.count("*").alias("vehicles"), F.count("_excess").alias("measured"), F.count_if(F.col("_excess") > 0).alias("speeding"),
        F.max(F.when(F.col("_excess") > 0, F.col("_excess"))).alias("max_excess"))
    share = F.when(F.col("measured") > 0, F.col("speeding") / F.col("measured"))
    return counted.select("equipment_id", "hour_start", "vehicles", "measured", "speeding", share.alias("speeding_share"), "max_excess")


def traffic_speeding_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many vehicles passed each roadside camera per hour, and how many of them too fast."""
    return speeding_by_hour(read_table(spark, source_dir, "traffic_counts"))


def publish_csv(spark: SparkSession, path: str, schema, key: str | None = None,
                drop: Sequence[str] = ()) -> DataFrame:
    """CSV rows of a landed file as JSON records keyed by a chosen column (or unkeyed), columns dropped first."""
    from tributary.sources.files import csv_scan

    rows = csv_scan(spark, path, schema).drop(*drop)
    return as_json_records(rows, key, rows.columns)


def publish_machines(spark: SparkSession, source_dir: str, archive: str, topic: str = "machines") -> None:
    """Append machine rows as key and JSON value records to the machine topic archive."""
    from tributary.sinks.archive import append_records

    records = machine_publish(spark, source_dir)
    append_records(records.withColumn("topic", F.lit(topic)), archive)


def publish_tank(spark: SparkSession, source_dir: str, archive: str, topic: str = "heat_pump") -> None:
    """Append heat-pump rig rows as key and JSON value records to the heat-pump topic archive."""
    from tributary.sinks.archive import append_records

    records = tank_publish(spark, source_dir)
    append_records(records.withColumn("topic", F.lit(topic)), archive)
