"""Change capture: database row changes as a stream of new row images.

A change row carries the record key, ``op`` (c create, r snapshot read,
u update, d delete), ``ts_ms``, ``source_table`` and the ``before`` and
``after`` row images, plus its log address. Unwrapping keeps allow-listed
tables, drops deletes unless asked, and emits the new row image.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPSERT_OPS = ("c", "r", "u")
DELETE_OP = "d"


def unwrap(changes: DataFrame, tables: Sequence[str], keep_deletes: bool = False,
           image: str = "after", address: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """New row images of the allow-listed tables, one per change address.

    Deletes carry no new image; with ``keep_deletes`` they are kept with the
    old image and ``op`` so a downstream merge can remove the row.
    """
    ops = list(UPSERT_OPS) + ([DELETE_OP] if keep_deletes else [])
    passing = changes.where(F.col("source_table").isin(list(tables)) & F.col("op").isin(ops))
    row_image = F.col(image) if not keep_deletes else F.when(F.col("op") == DELETE_OP, F.col("before")).otherwise(
        F.col(image))
    fields = [f.name for f in changes.schema[image].dataType.fields]
    extra = [c for c in ("partition", "offset", "timestamp", "source_table", "op") if c in changes.columns]
    flat = passing.select(*[row_image.getField(f).alias(f) for f in fields], *extra)
    return flat.dropDuplicates(list(address)) if address else flat


def rename_topic(topic: F.Column, regex: str, replacement: str) -> F.Column:
    """Rewrite a topic name with an anchored regular expression (a bare '(.*)' would match twice)."""
    anchored = regex if regex.startswith("^") else f"^{regex}"
    anchored = anchored if anchored.endswith("$") else f"{anchored}$"
    return F.regexp_replace(topic, anchored, replacement)


def _removes() -> Column:
    """Whether the last change of a key takes it out of the table: a delete, or a change without a new image."""
    return (F.col("_last.op") == F.lit(DELETE_OP)) | F.col("_last._img").isNull()


def _image(key: str, image_fields: Sequence[str], key_field: str) -> list[Column]:
    """The new image's fields; the one that holds the key is taken from the change itself."""
    return [(F.col(key) if f == key_field else F.col("_last._img").getField(f)).alias(f) for f in image_fields]


def current_state(changes: DataFrame, key: str, image_fields: Sequence[str], order: str = "offset",
                  image: str = "after", key_field: str = "id") -> DataFrame:
    """The current table from a change feed: the last change per key wins.

    A key whose last change is a delete or has no new image is not in the
    table. The last change is a partial aggregate (max by order), so an often
    changed key costs one partial row per task.
    """
    last = F.max_by(F.struct(F.col("op"), F.col(image).alias("_img"), F.col(order).alias("_o")), F.col(order))
    latest = changes.groupBy(key).agg(last.alias("_last"))
    return latest.where(~_removes()).select(*_image(key, image_fields, key_field), F.col("_last._o").alias(f"last_{order}"))


def latest_changes(changes: DataFrame, key: str, image_fields: Sequence[str], order: str = "offset", key_field: str = "id") -> DataFrame:
    """The last change per key as a table row: ``change_key``, the new image's fields, ``last_<order>`` and ``deleted``."""
    last = F.max_by(F.struct(F.col("op"), F.col("after").alias("_img"), F.col(order).alias("_o")), F.col(order))
    latest = changes.groupBy(F.col(key).alias("change_key")).agg(last.alias("_last"))
    return latest.select("change_key", *_image("change_key", image_fields, key_field), F.col("_last._o").alias(f"last_{order}"),
                         _removes().alias("deleted"))


def merge_changes(current: DataFrame | None, changes: DataFrame, key: str, image_fields: Sequence[str],
                  order: str = "offset") -> DataFrame:
    """Merge a batch of raw changes into a keyed table: insert, update, delete.

    The change with the greatest order wins, whichever batch brings it. Deleted
    keys are remembered (``deleted``), so that replaying any batch in any order
    leaves the table as it is; ``live_rows`` hides them.
    """
    batch = latest_changes(changes, key, image_fields, order)
    if current is None:
        return batch
    row = F.struct(*[F.col(c) for c in batch.columns])
    newest = current.unionByName(batch).groupBy("change_key").agg(F.max_by(row, F.col(f"last_{order}")).alias("_row"))
    return newest.select("_row.*")


def live_rows(table: DataFrame) -> DataFrame:
    """The rows of a merged table that aren't deleted."""
    return table.where(~F.col("deleted")).drop("deleted", "change_key")
