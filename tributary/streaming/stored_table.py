"""Keyed tables that a stream keeps in storage, and their upkeep.

A stream in update mode adds a folder of newer row versions with every batch.
Folding writes the current rows into a base with one row per key, sorted by
key, so that a lookup reads few row groups and old batches can go. A base
counts once it is written to its end and replaces all batches up to the one
that it names in the same moment; batches that arrive meanwhile stay. A fold
that is stopped midway leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.streaming.runner import finished_folders, is_complete, latest_rows, subfolders


class StoredTable:
    """One stored table and the folders that this run has written for it.

    Only these are ever removed. What a fold supersedes of earlier runs is no
    longer read; ``fold`` names it, for whoever looks after the storage. With
    ``schema`` the table is empty until the first batch, else it is missing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None):
        self.spark, self.path, self.keys, self.schema = spark, path, list(keys), schema
        self._written: set[str] = set()

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the row versions of one micro-batch; one that is run again replaces its own."""
        folder = f"{self.path}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(folder)
        self._written.add(folder)

    def _bases(self) -> list[tuple[int, int]]:
        """Number and last batch of every base, also unfinished ones."""
        return sorted(tuple(map(int, name.split("-"))) for name in subfolders(self.spark, f"{self.path}/_bases"))

    def _state(self) -> tuple[tuple[int, int] | None, list[int]]:
        """The newest finished base and the finished batches since."""
        whole = [b for b in self._bases() if is_complete(self.spark, self._folder(b))]
        base = whole[-1] if whole else None
        return base, sorted(n for n in finished_folders(self.spark, self.path, "batch_id") if base is None or n > base[1])

    def _folder(self, base: tuple[int, int]) -> str:
        return f"{self.path}/_bases/{base[0]}-{base[1]}"

    def _rows(self, base: tuple[int, int] | None, newer: Sequence[int]) -> DataFrame:
        stored = None if base is None else self.spark.read.parquet(self._folder(base))
        if not newer:
            if stored is None and self.schema is None:
                raise FileNotFoundError(f"no batch written under {self.path}")
            return self.spark.createDataFrame([], self.schema) if stored is None else stored
        versions = self.spark.read.option("basePath", self.path).parquet(*[f"{self.path}/batch_id={n}" for n in newer])
        if stored is not None:
            versions = stored.withColumn("batch_id", F.lit(base[1])).unionByName(versions)
        return latest_rows(versions, self.keys)

    def rows(self) -> DataFrame:
        """The current row of every key. A filter on a key reaches the files of the base and of the batches."""
        return self._rows(*self._state())

    def fold(self, keep: Column | None = None) -> list[str]:
        """Write the current rows, or those to ``keep``, as a new base and remove what it supersedes.

        Does nothing when no batch was added and no row has to go. Readers that
        began before should read again, as the files they listed may be gone.
        Returns superseded folders that this run did not write and so left.
        """
        base, newer = self._state()
        if base is None and not newer:
            return []
        expired = F.lit(False) if keep is None else ~F.coalesce(keep, F.lit(False))
        if newer or not self._rows(base, newer).where(expired).isEmpty():
            number = max((n for n, _ in self._bases()), default=-1) + 1
            folded = (number, newer[-1] if newer else base[1])
            (self._rows(base, newer).where(~expired).repartitionByRange(*self.keys).sortWithinPartitions(*self.keys)
             .write.parquet(self._folder(folded)))
            self._written.add(self._folder(folded))
            base = folded
        return self._remove([self._folder(b) for b in self._bases() if b < base]
                            + [f"{self.path}/batch_id={n}" for n in finished_folders(self.spark, self.path, "batch_id") if n <= base[1]])

    def _remove(self, folders: Sequence[str]) -> list[str]:
        for folder in self._written.intersection(folders):
            place = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
            self._written.discard(folder)
            folders = [f for f in folders if f != folder]
        return folders
