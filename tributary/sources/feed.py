"""Polled and pushed feeds landed as rows: server-sent events and snapshot documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.functions.json import decode_json_object

# Members the change-feed ingest leaves out of each event.
FEED_EXCLUDED_FIELDS = ["log_params", "$schema"]


def feed_changes(events: DataFrame, schema: StructType, exclude: Sequence[str] = FEED_EXCLUDED_FIELDS,
                      event_col: str = "event", data_col: str = "data") -> tuple[DataFrame, DataFrame]:
    """(changes, rejected): message events whose data is a JSON object, decoded, excluded members dropped.

    Other event types are skipped; message events with data that is not a
    JSON object are set aside as rejected.
    """
    messages = events.where(F.col(event_col) == F.lit("message"))
    parsed, ok = decode_json_object(F.col(data_col), schema, numbers_as_text=True)
    staged = messages.select("*", parsed.alias("_j"), ok.alias("_ok"))
    good = staged.where(F.col("_ok"))
    kept = [f.name for f in schema.fields if f.name not in set(exclude)]
    changes = good.select(*[F.col("_j").getField(n).alias(n) for n in kept])
    rejected = staged.where(~F.col("_ok")).drop("_j", "_ok")
    return changes, rejected


SNAPSHOT_SCHEMA = "data struct<stations: array<map<string, variant>>>"


def snapshot_explode(docs: DataFrame, doc_col: str = "doc", measurement: str = "citibike",
                     tag_key: str = "station_id", time_key: str = "last_reported") -> DataFrame:
    """One time-series point per station of each snapshot document.

    Tagged by the station id, timed by its last report (epoch seconds);
    numeric members become fields. The url and host tags of the poller are
    not carried.
    """
    parsed = docs.select(F.from_json(F.col(doc_col), SNAPSHOT_SCHEMA).alias("d"))
    stations = parsed.select(F.explode("d.data.stations").alias("s"))
    kind = F.schema_of_variant
    numbers = F.map_filter("s", lambda k, v: (kind(v).isin("BIGINT", "INT", "DOUBLE", "SMALLINT", "TINYINT")
                                             | kind(v).startswith("DECIMAL")) & (k != F.lit(time_key))
                           & (k != F.lit(tag_key)))
    tag = F.variant_get(F.col("s")[tag_key], "$", "string")
    seconds = F.try_variant_get(F.col("s")[time_key], "$", "long")
    return stations.select(F.lit(measurement).alias("measurement"), F.create_map(F.lit(tag_key), tag).alias("tags"),
                           F.transform_values(numbers, lambda k, v: v.cast("double")).alias("fields"),
                           F.timestamp_seconds(seconds).alias("ts")).where(tag.isNotNull())
