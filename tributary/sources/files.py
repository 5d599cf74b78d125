"""Landed files: CSV and Parquet, read in batch or as a growing folder.

CSV is read with a header and an explicit schema bound by position (the
header's names are replaced by the schema's); inference is available for
exploration but costs a full extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def csv_scan(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",", header: bool = True,
             encoding: str = "UTF-8") -> DataFrame:
    """CSV with an explicit schema; malformed values become null."""
    return spark.read.csv(path, schema=schema, sep=sep, header=header, encoding=encoding, mode="PERMISSIVE",
                          enforceSchema=True)


def csv_infer(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with inferred column types (an extra pass over the data)."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


def csv_stream(spark: SparkSession, folder: str, schema: StructType | str, sep: str = ",",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files landing in a folder, as a stream."""
    reader = spark.readStream.schema(schema).option("header", "true").option("sep", sep)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Parquet, with the schema given or taken from the files."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def parquet_stream(spark: SparkSession, folder: str, schema: StructType | str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder as a stream; without a schema it is taken from the files present at start."""
    if schema is None:
        schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
