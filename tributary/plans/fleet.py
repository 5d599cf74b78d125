"""Bus fleet positions: usable reports, trip segments, distance, speed,
speeding windows and a daily summary, stored in relational tables.

A segment joins two consecutive reports of one vehicle on one trip (ordered
by time, then distance); its increment is the distance difference and its
seconds the time difference. Segments are found with ``lag`` per (vehicle,
trip), so a busy vehicle is spread over its trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.money import exact_sum
from tributary.session import materialize
from tributary.tables import read_table

REPORT_COLUMNS = ["vehicle_id", "latitude", "longitude", "time_received", "distance_along_trip",
                  "inferred_direction_id", "inferred_phase", "inferred_route_id", "inferred_trip_id",
                  "next_scheduled_stop_distance", "next_scheduled_stop_id"]
SPEED_LIMIT_MPS = 20.0
EXCESS_WINDOW = "5 minutes"


def reports(raw: DataFrame) -> DataFrame:
    """Usable reports (with a position), exact repeats once, with report hour and date."""
    usable = raw.select(*REPORT_COLUMNS).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return usable.distinct().withColumn("report_hour", F.date_trunc("hour", "time_received")).withColumn(
        "report_date", F.to_date("time_received"))


def fleet_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable bus position reports with report hour and date."""
    return reports(read_table(spark, source_dir, "bus_positions"))


def with_segments(reps: DataFrame, chunk: str = "1 hour") -> DataFrame:
    """Every report, with ``increment`` and ``seconds`` of the segment that ends at it (null if none).

    The previous report of a trip is found in two levels, so that even a
    trip holding a large share of all reports is spread over many tasks:
    ``lag`` within (vehicle, trip, hour of the report); the first report of
    an hour takes its predecessor from a small table of each hour's last
    report, carried forward to the next hour present. Reports off a trip get
    a key of their own and no segment.
    """
    on_trip = F.coalesce(F.col("inferred_trip_id").isNotNull() & F.col("distance_along_trip").isNotNull(),
                         F.lit(False))
    keys = ["vehicle_id", "inferred_trip_id", "_alone"]
    keyed = reps.withColumn("_on", on_trip).withColumn(
        "_alone", F.when(~F.col("_on"), F.monotonically_increasing_id())).withColumn(
        "_chunk", F.window("time_received", chunk).start)
    keyed = materialize(keyed)
    point = F.struct(F.col("time_received").alias("t"), F.col("distance_along_trip").alias("d"))
    within = Window.partitionBy(*keys, "_chunk").orderBy("time_received", "distance_along_trip")
    rows = keyed.withColumn("_prev", F.lag(point).over(within))
    last = keyed.where(F.col("_on")).groupBy(*keys, "_chunk").agg(F.max(point).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last.select(*[F.col(k).alias(f"_c{i}") for i, k in enumerate(keys)], F.col("_chunk").alias("_cc"),
                        F.lag("_last").over(before).alias("_carry"))
    cond = [F.col(k).eqNullSafe(F.col(f"_c{i}")) for i, k in enumerate(keys)] + [F.col("_chunk") == F.col("_cc")]
    joined = rows.join(carry, on=cond, how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    increment = F.col("distance_along_trip") - prev["d"]
    seconds = (F.unix_micros("time_received") - F.unix_micros(prev["t"])) / F.lit(1e6)
    return joined.select(*reps.columns, F.when(F.col("_on"), increment).alias("increment"),
                         F.when(F.col("_on"), seconds).alias("seconds"))


def _forward(c: str = "increment"):
    return F.when(F.col(c) >= 0, F.col(c))


def _counted():
    return (F.col("increment") >= 0) & (F.col("seconds") > 0)


#: What the segments of a trip are made of.
SEGMENT_COLUMNS = ["vehicle_id", "inferred_trip_id", "time_received", "distance_along_trip"]
DAY_COLUMNS = [*SEGMENT_COLUMNS, "next_scheduled_stop_id", "report_date"]


def fleet_segments(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    """Segments of all usable reports, with only the named columns."""
    return with_segments(fleet_reports(spark, source_dir).select(*columns))


def distance(segs: DataFrame, key: str = "vehicle_id") -> DataFrame:
    return segs.groupBy(key).agg(F.coalesce(exact_sum(_forward()), F.lit(0.0)).alias("distance_m"))


def fleet_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total distance per vehicle: the sum of its non-negative segment increments."""
    return distance(fleet_segments(spark, source_dir, SEGMENT_COLUMNS))


def average_speed(segs: DataFrame, key: str = "vehicle_id") -> DataFrame:
    counted = _counted()
    return segs.groupBy(key).agg(F.try_divide(exact_sum(F.when(counted, F.col("increment"))),
                                              exact_sum(F.when(counted, F.col("seconds")))).alias("avg_speed_mps"))


def fleet_average_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average speed per vehicle: counted distance over counted time."""
    return average_speed(fleet_segments(spark, source_dir, SEGMENT_COLUMNS))


def speed_excesses(segs: DataFrame, limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    speed = F.col("increment") / F.col("seconds")
    fast = segs.where(_counted()).withColumn("speed", speed).where(F.col("speed") > F.lit(limit_mps))
    agg = fast.groupBy("vehicle_id", F.window("time_received", EXCESS_WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("excesses"), F.max("speed").alias("max_speed_mps"))
    return agg.select("vehicle_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "excesses", "max_speed_mps")


def fleet_speed_excesses(spark: SparkSession, source_dir: str, limit_mps: float = SPEED_LIMIT_MPS) -> DataFrame:
    """Speeding segments per vehicle and 5-minute window of the segment's end."""
    return speed_excesses(fleet_segments(spark, source_dir, SEGMENT_COLUMNS), limit_mps)


def day_summary(segs: DataFrame) -> DataFrame:
    counted = _counted()
    return segs.groupBy("report_date").agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.count_distinct("next_scheduled_stop_id").alias("stops"),
        F.coalesce(exact_sum(_forward()), F.lit(0.0)).alias("distance_m"),
        F.try_divide(exact_sum(F.when(counted, F.col("increment"))), exact_sum(F.when(counted, F.col("seconds")))).alias(
            "avg_speed_mps"))


def fleet_day_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: vehicles, stops, distance and average speed across the fleet."""
    return day_summary(fleet_segments(spark, source_dir, DAY_COLUMNS))


FLEET_RESULTS = {"fleet_distance": distance, "fleet_average_speed": average_speed, "fleet_speed_excesses": speed_excesses,
                 "fleet_day_summary": day_summary}


def store(spark: SparkSession, source_dir: str, url: str, driver: str | None = None,
          mode: str = "errorifexists") -> None:
    """Store the reports and every fleet result in relational tables of the same names.

    Existing tables are refused unless the caller passes another mode.
    """
    from tributary.sinks.jdbc import write_table

    write_table(fleet_reports(spark, source_dir), url, "fleet_reports", driver=driver, mode=mode)
    segments = materialize(fleet_segments(spark, source_dir, DAY_COLUMNS))
    for table, result in FLEET_RESULTS.items():
        write_table(result(segments), url, table, driver=driver, mode=mode)
