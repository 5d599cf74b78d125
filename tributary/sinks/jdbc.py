"""Relational tables through JDBC.

Results are stored with ``DataFrame.write.jdbc``; each task writes its own
rows in batches, so nothing passes through the driver. Tests use embedded
Derby, which runs inside the JVM and opens no port.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def write_table(df: DataFrame, url: str, table: str, mode: str = "errorifexists", driver: str | None = None,
                batch_size: int = 10000) -> None:
    props = {"batchsize": str(batch_size)}
    if driver:
        props["driver"] = driver
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_table(spark: SparkSession, url: str, table: str, driver: str | None = None) -> DataFrame:
    props = {"driver": driver} if driver else {}
    return spark.read.jdbc(url, table, properties=props)


def derby_url(folder: str, create: bool = True) -> str:
    """URL of an embedded Derby database stored in ``folder``."""
    return f"jdbc:derby:{folder}" + (";create=true" if create else "")
