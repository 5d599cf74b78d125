"""Registry-framed Avro records: publish a table as Avro, read Avro back to typed rows.

A framed record is a zero magic byte, the writer schema's id as 4 bytes
big-endian, then the Avro body. The frame is built and split with column
expressions; ``to_avro`` and ``from_avro`` do the body, so a session needs
Spark's Avro module (``org.apache.spark:spark-avro``) on its classpath.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro

MAGIC = b"\x00"


def frame(body: F.Column, schema_id: int) -> F.Column:
    """An Avro body with its header."""
    return F.concat(F.lit(MAGIC), F.unhex(F.lpad(F.hex(F.lit(schema_id)), 8, "0")), body)


def split_frame(records: DataFrame) -> DataFrame:
    """Add ``schema_id`` and ``body`` to framed records; null values (tombstones) and unframed ones are skipped."""
    framed = records.where(F.col("value").isNotNull() & (F.length("value") >= 5)
                           & (F.substring("value", 1, 1) == F.lit(MAGIC)))
    schema_id = F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("int")
    return framed.select("*", schema_id.alias("schema_id"), F.expr("substring(value, 6)").alias("body"))


def avro_export(df: DataFrame, schema_json: str = "", schema_id: int | None = None) -> DataFrame:
    """Rows as Avro records: framed with the schema id and a random UUID key, or bare without a key."""
    body = to_avro(F.struct(*df.columns), schema_json)
    if schema_id is None:
        return df.select(F.lit(None).cast("binary").alias("key"), body.alias("value"))
    return df.select(F.expr("uuid()").cast("binary").alias("key"), frame(body, schema_id).alias("value"))


def avro_ingest(records: DataFrame, writer_schemas: dict[int, str], reader_schema: str) -> DataFrame:
    """Typed rows from framed Avro records, each read with its writer's schema; records of unknown schemas are skipped.

    ``writer_schemas`` is what the registry knows of the topic, a few versions at most.
    """
    split = split_frame(records)
    address = [c for c in ("partition", "offset", "timestamp") if c in records.columns]
    parts = [split.where(F.col("schema_id") == schema_id)
             .select(from_avro("body", written, {"avroSchema": reader_schema}).alias("_row"), *address).select("_row.*", *address)
             for schema_id, written in writer_schemas.items()]
    return reduce(DataFrame.unionByName, parts)
