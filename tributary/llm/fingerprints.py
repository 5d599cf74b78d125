"""Document fingerprints that keep a fixed share of all shingle hashes.

Every shingle whose hash lies below the threshold is kept, and the smallest
hash in any case, so that only a text without words has an empty fingerprint.
As the threshold is the same for all documents, fingerprints can be merged, and
a short text can be looked up in a very long one: what it shares with it is
estimated from the hashes that both keep.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.hashing import shingle_sets
from tributary.tables import read_table

SHINGLE_WORDS = 5
#: One of so many hashes is kept.
SCALE = 8


def sketches(texts: pa.Array, width: int = SHINGLE_WORDS, scale: int = SCALE) -> list[np.ndarray]:
    """For each text the sorted hashes that are kept."""
    threshold = np.uint64(2**64 // scale)
    return [s[:max(int(np.searchsorted(s, threshold)), min(len(s), 1))] for s in shingle_sets(texts, width)]


def encoded(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def merged(one: np.ndarray, other: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The fingerprint of two texts' shingles together."""
    both = np.union1d(one, other)
    return both[:max(int(np.searchsorted(both, np.uint64(2**64 // scale))), min(len(both), 1))]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of all shingles of two texts that both have; 1 for two texts without words."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared / (len(one) + len(other) - shared)


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if the first has no words."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 1.0


def fingerprint_texts(df: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add a column with the fingerprint of a text column, null counting as empty."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([encoded(s) for s in sketches(pa.array(texts, pa.string(), from_pandas=True))], dtype=object)

    return df.withColumn(out, of(text))


def in_id_order(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents out by ranges of ``doc_id``, each range with the document that follows it.

    Adds ``__part`` and ``__ahead``, which marks the documents that belong to the
    next range; after the last range comes the first document of all. Only the
    ids between ranges come to the driver. Null ids come first; documents that
    share an id follow each other by a hash of their text.
    """
    ordered = docs.withColumn("__order", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63).cast("long")))
    shares = [n / parts for n in range(1, parts)] or [0.5]
    row = ordered.agg(F.percentile_approx("__order", shares, 10_000).alias("cuts"), F.min("__order").alias("first")).first()
    cuts, first = np.unique(np.array(row["cuts"] or [], np.int64)), row["first"]

    @F.pandas_udf("array<int>")
    def targets(ids: pd.Series) -> pd.Series:
        """The range of each id, and the range before it for an id that opens one."""
        own = np.searchsorted(cuts, ids.to_numpy(), side="right")
        opens = np.isin(ids.to_numpy(), cuts)
        return pd.Series([[int(p)] + [int(p) - 1] * bool(o) + [len(cuts)] * bool(i == first)
                          for p, o, i in zip(own, opens, ids)])

    dealt = (ordered.withColumn("__targets", targets("__order"))
             .select("*", F.posexplode("__targets").alias("__nth", "__part")).withColumn("__ahead", F.col("__nth") > 0))
    return (dealt.repartitionById(len(cuts) + 1, F.col("__part"))
            .sortWithinPartitions("__part", "__ahead", "__order", F.xxhash64("text")))


def edited_fingerprints(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every document and a version of it that ends like the next one begins.

    In the edited text the last half of the characters (code points, rounded
    down) makes way for as many first characters of the next document by id, or
    all that it has; after the last document comes the first. Null texts are empty.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the edited text and to the next
    document.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")

    def rows(ids: list, texts: list[str], own: list[np.ndarray]) -> pa.RecordBatch:
        """Of all but the last document, which the others need."""
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
        after = sketches(pa.array(edited, pa.large_string()))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(ids[:-1], pa.int64()), "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [encoded(s) for s in own[:-1]], "edited_fingerprint": [encoded(s) for s in after],
            "near_edited": [likeness(a, b) for a, b in zip(own, after)],
            "near_next": [likeness(a, b) for a, b in zip(own, own[1:])]})

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, texts, own = None, [], [], []
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                fresh = zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist(),
                            sketches(some.column("text")), some.column("__part").to_pylist(), some.column("__ahead").to_pylist())
                for doc_id, text, sketch, of, ahead in fresh:
                    if of != part:  # the range before is complete
                        if len(ids) > 1:
                            yield rows(ids, texts, own)
                        part, ids, texts, own, closed = of, [], [], [], False
                    if closed or ahead and not ids:
                        continue
                    ids.append(doc_id)
                    texts.append(text or "")
                    own.append(sketch)
                    closed = ahead
                if len(ids) > 1:
                    yield rows(ids, texts, own)
                    ids, texts, own = ids[-1:], texts[-1:], own[-1:]
                    if closed:
                        ids, texts, own = [], [], []

    dealt = in_id_order(docs.select(F.col("doc_id").cast("long"), "text"), parts)
    return dealt.select("doc_id", "text", "__part", "__ahead").mapInArrow(walk, columns)


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, against an edited version and the next document."""
    return edited_fingerprints(read_table(spark, source_dir, "documents"))
