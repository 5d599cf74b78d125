"""Joins to a table of keys where a few keys may stand in a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], weight: str, common: int = 10_000) -> DataFrame:
    """Join ``rows`` to ``table`` on its unique ``keys``; rows without a match are left out.

    The ``common`` keys with the greatest ``weight`` are broadcast, whatever
    the size of the table, so only rows of rarer keys are dealt out by key.
    ``rows`` is read twice; it should be a stored table.
    """
    often = F.broadcast(table.orderBy(F.desc(weight), *keys).limit(common))
    return rows.join(often, keys).unionByName(rows.join(often, keys, "left_anti").join(table, keys))
