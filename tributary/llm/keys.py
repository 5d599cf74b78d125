"""Columns that tell the rows of a document table apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The columns that ``keyed`` adds; neither is ever null, so they join plainly.
KEYS = ["__id", "__content"]


def keyed(docs: DataFrame) -> DataFrame:
    """Add keys made of a row's id and text.

    Ids may be null or shared by different texts. Rows that agree in both are
    the same document given twice, and share their keys.
    """
    return docs.withColumns({
        "__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "__content": F.xxhash64("text", F.isnull("doc_id"), F.isnull("text")),
    })
