import datetime
import decimal
import math
import os

import pytest
from pyspark.sql import SparkSession

TABLES = ["purchase_records", "edit_events", "order_changes", "card_transactions", "sensor_readings",
          "signup_events", "product_rows", "machine_readings", "device_messages", "tank_readings",
          "bus_positions", "traffic_counts"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir") and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def duck(folder, zone="UTC"):
    import duckdb

    con = duckdb.connect()
    con.execute(f"SET TimeZone='{zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(left, right, ordered=False):
    """Rows equal after normalisation (floats to 6 places, then a relative 1e-6 tolerance)."""
    a = [tuple(norm(x) for x in r) for r in left]
    b = [tuple(norm(x) for x in r) for r in right]
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        close = len(x) == len(y) and all(
            p == q or (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 1e-6 * max(1, abs(p), abs(q)))
            for p, q in zip(x, y))
        assert close, f"\n{x}\n{y}"
