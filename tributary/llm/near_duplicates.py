"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1. Documents with the same set of word shingles form one class with one
   representative; only these are compared.
2. Representatives that agree in a whole band of MinHash values are candidates.
3. An odd sketch holds, bit by bit, the parity of how many sampled hashes fall
   there. The bits in which two sketches differ tell how many hashes only one of
   the two has, most precisely for texts that are much alike, so nearly all
   unlike candidates go without a look at their texts.
4. Likely links are confirmed on the full sets, at first between documents and a
   hub that many were copied from. Links that would only join what is joined
   already are never looked at, so a group of thousands of copies takes about as
   many comparisons as it has members. In the end all candidates between
   different components are compared, until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import components, partial_components
from tributary.llm.hashing import mixed, shingle_sets
from tributary.llm.store import stored
from tributary.tables import read_table

SHINGLE_WORDS = 5
#: Least share of shingles that two linked documents have in common, in hundredths.
PERCENT = 80
#: With 32 bands of 4 values, a pair at 80 % shares no band once in 20 million times.
BANDS, BAND_VALUES = 32, 4
#: Smallest hashes that go into a sketch, and its size in words of 64 bits.
SAMPLE, SKETCH_WORDS = 1024, 32
#: Turns in which documents are compared with a hub of their band, before all that is left is compared.
HUB_TURNS = 1


def _minhash_bands(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """One hash for each band of MinHash values."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        some = shingles[start:start + 2048, None] * factors + shifts
        np.minimum(least, some.min(axis=0), out=least)
    bands = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_VALUES):
        bands = mixed(bands ^ least[k::BAND_VALUES])
    return bands


def _odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the sampled hashes; the sample is the smallest hashes of the set."""
    bits = SKETCH_WORDS * 64
    places = mixed(shingles[:SAMPLE]) % np.uint64(bits)
    odd = (np.bincount(places.astype(np.int64), minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def shingle_features(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, digest, other_digest, bands, sketch`` of whole texts; null without shingles."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        factors = random.integers(0, 2**63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        shifts = random.integers(0, 2**63, BANDS * BAND_VALUES, dtype=np.uint64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                sets = shingle_sets(some.column("text"), width)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    "other_digest": pa.array(np.array([mixed(s ^ np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    "bands": pa.array([_minhash_bands(s, factors, shifts).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    "sketch": pa.array([_odd_sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        features, "doc_id long, n_shingles long, digest long, other_digest long, bands array<long>, sketch array<long>")


def sketch_columns(sketch: str = "sketch") -> list[Column]:
    """The words of a sketch as columns, which compare many times faster than an array does."""
    return [F.get(sketch, F.lit(k)).alias(f"s{k}") for k in range(SKETCH_WORDS)]


def _differing(words: range) -> Column:
    """In how many bits the sketches of ``x`` and ``y`` differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"x.s{k}").bitwiseXOR(F.col(f"y.s{k}"))) for k in words])


def _sampled(n: Column, m: Column) -> tuple[Column, Column]:
    """Hashes in two samples together, and how many in the sets stand for one in the samples.

    Of what both sets have, the samples share what lies below the lower of their thresholds.
    """
    return F.least(n, F.lit(SAMPLE)) + F.least(m, F.lit(SAMPLE)), F.greatest(n, m, F.lit(SAMPLE)) / F.lit(SAMPLE)


def with_estimate(pairs: DataFrame) -> DataFrame:
    """Add ``estimate``, the share of common shingles, to pairs of ``x`` and ``y`` by their sketches and set sizes."""
    bits = SKETCH_WORDS * 64
    counted = pairs.select("*", F.col("x.n_shingles").alias("__n"), F.col("y.n_shingles").alias("__m"),
                           _differing(range(SKETCH_WORDS)).alias("__differing"))
    both, scale = _sampled(F.col("__n"), F.col("__m"))
    only_one = F.log(F.greatest(1 - 2 * F.col("__differing") / bits, F.lit(1e-9))) * (-bits / 2)
    shared = counted.withColumn("__shared", (both - only_one) / 2 * scale)
    return shared.withColumn("estimate", F.col("__shared") / F.greatest(F.col("__n") + F.col("__m") - F.col("__shared"), F.lit(1.0)))


def _may_link(percent: int) -> Column:
    """Whether the estimate for ``x`` and ``y`` is within its margin of ``percent``, told from the bits that differ alone."""
    bits = SKETCH_WORDS * 64
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    both, scale = _sampled(n, m)
    share = percent / 100 - _margin(n, m)
    most = F.greatest(both - 2 * share / (1 + share) * (n + m) / scale, F.lit(0.0))
    limit = (1 - F.exp(-2 * most / bits)) * (bits / 2)
    some = range(SKETCH_WORDS // 4)
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m)) & (_differing(some) <= limit / 4 + 3 * F.sqrt(limit) + 4)
            & (_differing(range(SKETCH_WORDS)) <= limit))


def _margin(n: Column, m: Column) -> Column:
    """How far an estimate may fall short: five standard deviations, larger where only a part of the sets is sampled."""
    return F.when(F.greatest(n, m) <= SAMPLE, F.lit(0.035)).otherwise(F.lit(0.12))


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b, linked``: whether the whole texts of each pair of documents share enough shingles."""

    @F.pandas_udf("boolean")
    def alike(one: pd.Series, other: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(one), 500):
            sets = [shingle_sets(pa.array(s.iloc[start:start + 500], pa.string(), from_pandas=True), width) for s in (one, other)]
            for a, b in zip(*sets):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(out, dtype=bool)

    # Each side is looked up from the pairs alone: where these are few, only texts that are compared get shuffled.
    texts = docs.select(F.col("doc_id").cast("long").alias("__doc"), "text")
    first = pairs.join(texts, F.col("a") == F.col("__doc")).select("a", "b", F.col("text").alias("__one"))
    second = pairs.join(texts, F.col("b") == F.col("__doc")).select("a", "b", F.col("text").alias("__other"))
    both = first.join(second, ["a", "b"])
    return both.select("a", "b", alike("__one", "__other").alias("linked")).groupBy("a", "b").agg(F.max("linked").alias("linked"))


def _with_hubs(rows: DataFrame, turn: int) -> DataFrame:
    """Pair documents with one of the largest component in each of their bands, if they aren't in it.

    At first that is the document that shares bands with most others: a text that
    many were copied from is nearer to all of them than they are to each other.
    In later turns it is another one each time.
    """
    rank = F.col("weight") if turn == 0 else F.xxhash64("rep", F.lit(turn))
    speakers = rows.groupBy("band", "component").agg(F.count("*").alias("size"), F.max(F.struct(rank.alias("rank"), (-F.col("rep")).alias("rep"))).alias("who"))
    hubs = speakers.groupBy("band").agg(F.max(F.struct("size", "who", "component")).alias("hub"))
    return (rows.join(hubs, "band").filter(F.col("component") != F.col("hub.component"))
            .select(F.col("rep").alias("a"), (-F.col("hub.who.rep")).alias("b"), F.col("hub.component").alias("other")).distinct())


def _across(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents that share a band, aren't in one component and may link, each pair once."""
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    across = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") > F.col("y.component")) & _may_link(percent) & once
    return rows.alias("x").join(rows.alias("y"), across).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"), F.col("y.component").alias("other"))


def near_duplicate_classes(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    The component is the smallest id that links lead to; ``kept`` marks the
    document with that id. Texts of fewer than ``width`` words have one shingle,
    the whole sequence; null texts and texts without words have none and link
    with nothing. Documents without an id link with nothing and are kept. Rows
    that share an id stand for one document: links of any of them count for all.
    """
    features = stored(shingle_features(docs, width), "shingle_features")
    usable = features.filter("n_shingles > 0 and doc_id is not null")
    same = ["digest", "other_digest", "n_shingles"]
    classes = stored(usable.groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"),
                                               F.first("sketch").alias("sketch")), "shingle_classes")
    banded = classes.select("rep", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(banded.join(crowded, "band"), "shared_bands")
    weights = shared.groupBy("rep").agg(F.sum("n").alias("weight"))
    sketches = classes.select("rep", "n_shingles", *sketch_columns())
    exact = usable.join(classes.select(*same, "rep"), same).filter("doc_id <> rep").select(F.col("doc_id").alias("a"), F.col("rep").alias("b"))

    judged = None
    open_rows = shared.join(weights, "rep").select("band", "rep", F.col("rep").alias("component"), "weight")
    turn, most = 0, 1
    while True:
        thorough = turn >= HUB_TURNS
        if thorough:
            candidates = _across(stored(open_rows.join(classes.select("rep", "n_shingles", "bands", *sketch_columns()), "rep"), "open_bands"), percent)
        else:
            candidates = _with_hubs(open_rows, turn)
        if judged is not None:
            tried = judged.select("a", "b").unionByName(judged.select(F.col("b").alias("a"), F.col("a").alias("b")))
            candidates = candidates.join(tried, ["a", "b"], "left_anti")
        rated = with_estimate(candidates.join(sketches.alias("x"), F.col("a") == F.col("x.rep")).join(sketches.alias("y"), F.col("b") == F.col("y.rep")))
        likely = rated.filter(F.col("estimate") >= percent / 100 - _margin(F.col("__n"), F.col("__m"))).select("a", "b", "other", "estimate")
        best = Window.partitionBy("a", "other").orderBy(F.desc("estimate"), "b")
        ranked = likely.withColumn("__nth", F.row_number().over(best)).filter(F.col("__nth") <= most + 1)
        picked = stored(ranked.select("a", "b", (F.col("__nth") > most).alias("put_off")).distinct(), "likely_links")
        fresh = picked.filter(~F.col("put_off")).select("a", "b")
        if fresh.isEmpty():
            if thorough:
                break
            turn = HUB_TURNS
            continue
        now = confirmed(fresh, docs, width, percent)
        judged = stored(now if judged is None else judged.unionByName(now), "judged_links")
        # Every pair between different components has been looked at, unless some were put off.
        if thorough and picked.filter("put_off").isEmpty():
            break
        grouped = partial_components(judged.filter("linked").select("a", "b"))

        # Only bands that different components share can still lead to a link that matters.
        placed = (shared.join(grouped.withColumnRenamed("id", "rep"), "rep", "left")
                  .select("band", "rep", F.coalesce("component", "rep").alias("component")))
        split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        open_rows = placed.join(split.select("band"), "band")
        turn += 1
        most = 8 * most if thorough else most

    links = exact if judged is None else exact.unionByName(judged.filter("linked").select("a", "b"))
    found = components(links)
    component = F.coalesce("component", "doc_id")
    return (features.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents of which one per group of near duplicates is left, the one with the smallest id."""
    dropped = near_duplicate_classes(docs, width, percent).filter(~F.col("kept")).select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped"), "left_anti")


def link_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all documents, by shingles of four words."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents"), width=4)
