"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine reaches a threshold lie within a fixed distance of each
other. Vectors are sorted by the cells of a grid of that width over their leading
principal dimensions and cut into intervals. Intervals whose bounding boxes lie
farther apart are never joined; the others are halved again and again, skipping
halves that are too far apart, until what is left is compared directly in double
precision. Nothing is missed: a box only rules out what it proves to be far.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import components
from tributary.llm.prefix import running_total
from tributary.llm.store import stored
from tributary.tables import read_table

COSINE = 0.95
#: Leading dimensions that make the grid, vectors in an interval, and vectors compared at once.
GRID_DIMENSIONS = 8
INTERVAL = 4096
LEAF = 512
#: Most vectors that the principal dimensions are fitted to. They steer what is skipped, not what is found.
SAMPLE_ROWS = 20_000


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of rows that can link: not null, not zero, every component there and finite."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull()).select("vec_id", vector.alias("vector"))
            .filter(finite & F.exists("vector", lambda v: v != 0)))


def _units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that squares neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Leading principal directions of a bounded sample, as columns."""
    sample = (vectors.filter(F.size("vector") == size).orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS)
              .select("vector").toPandas()["vector"])
    _, axes = np.linalg.eigh(np.cov(_units(np.stack(sample.to_list())).T).reshape(size, size)) if len(sample) > 1 else (0, np.eye(size))
    return axes[:, ::-1][:, :GRID_DIMENSIONS]


def _far(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the boxes around two sets of projected vectors prove that no pair is within reach."""
    gap = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
    return float((np.maximum(gap, 0) ** 2).sum()) > reach


def _joined(a: np.ndarray, b: np.ndarray, near_a: np.ndarray, near_b: np.ndarray, reach: float, found) -> None:
    """Call ``found(i, j)`` with the offsets of sub-intervals of ``a`` and ``b`` that must be compared."""
    stack = [(0, len(a), 0, len(b))]
    while stack:
        i, m, j, n = stack.pop()
        if _far(near_a[i:m], near_b[j:n], reach):
            continue
        if m - i <= LEAF and n - j <= LEAF:
            found(i, m, j, n)
        elif m - i >= n - j:
            half = (i + m) // 2
            stack += [(i, half, j, n), (half, m, j, n)]
        else:
            half = (j + n) // 2
            stack += [(i, m, j, half), (i, m, half, n)]


def _interval_links(ids_a, ids_b, a, b, copies_a, copies_b, near_a, near_b, cosine: float, same: bool) -> pa.Table:
    """Links between two intervals: for every linked vector their number, and an id that its links lead to.

    Following these ids connects just what the links connect, so there is one
    row per vector, not per link.
    """
    counts = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    rows: list[np.ndarray] = []

    def compare(i: int, m: int, j: int, n: int) -> None:
        close = a[i:m] @ b[j:n].T >= cosine
        if same:
            close &= ids_a[i:m, None] != ids_b[None, j:n]
        x, y = np.nonzero(close)
        if not len(x):
            return
        counts[0][i:m] += close @ copies_b[j:n]
        if not same:
            counts[1][j:n] += copies_a[i:m] @ close
        left, right = ids_a[i:m].copy(), ids_b[j:n].copy()
        while True:  # spread the smallest id along the links
            before = left.sum(), right.sum()
            np.minimum.at(right, y, left[x])
            np.minimum.at(left, x, right[y])
            if (left.sum(), right.sum()) == before:
                break
        rows.append(np.stack([ids_a[i:m], left], axis=1)[close.any(axis=1)])
        rows.append(np.stack([ids_b[j:n], right], axis=1)[close.any(axis=0)])

    _joined(a, b, near_a, near_b, 2 - 2 * cosine + 1e-9, compare)
    links = np.unique(np.concatenate(rows), axis=0) if rows else np.empty((0, 2), np.int64)
    ids = np.concatenate([ids_a[counts[0] > 0], ids_b[counts[1] > 0]])
    numbers = np.concatenate([counts[0][counts[0] > 0], counts[1][counts[1] > 0]])
    return pa.table({"vec_id": pa.array(np.concatenate([ids, links[:, 0]]), pa.int64()),
                     "n_links": pa.array(np.concatenate([numbers, np.zeros(len(links), np.int64)]), pa.int64()),
                     "leads_to": pa.array(np.concatenate([ids, links[:, 1]]), pa.int64())})


def vector_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding``): vec_id, n_links, component_id and kept.

    Vectors link from the given cosine on. Null, zero and incomplete vectors link
    with nothing, nor do vectors of different length, or those without an id. The
    component is the smallest id that links lead to; ``kept`` marks that vector.
    Rows that share an id stand for one vector, the smallest of theirs.
    """
    usable = usable_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding"))
    usable = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    classes = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    width = classes.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    axes = {width["size"]: _principal_axes(classes, width["size"])} if width else {}
    reach = float(np.sqrt(2 - 2 * cosine))

    def near(units: np.ndarray) -> np.ndarray:
        """Any orthonormal directions will do for vectors of another length than most."""
        out = np.zeros((len(units), GRID_DIMENSIONS))
        shadow = units @ axes[units.shape[1]] if units.shape[1] in axes else units[:, :GRID_DIMENSIONS]
        out[:, :shadow.shape[1]] = shadow
        return out

    @F.pandas_udf("array<double>")
    def shadow(some: pd.Series) -> pd.Series:
        return pd.Series([near(_units(np.asarray(v, float)[None]))[0] for v in some])

    placed = classes.withColumn("shadow", shadow("vector")).withColumn("size", F.size("vector"))
    cells = F.transform("shadow", lambda v: F.floor(v / reach))
    narrow = placed.select("size", cells.alias("cells"), "vec_id", "shadow", F.lit(1).cast("long").alias("__one"))
    ranked = stored(running_total(narrow, ["size"], ["cells", "vec_id"], "__one", "rank")
                    .withColumn("interval", F.floor(F.col("rank") / INTERVAL)).select("vec_id", "size", "interval", "shadow"), "grid_order")

    # Intervals overlap in the first dimension or else are too far apart; that makes the pairs an equi-join.
    corners = [f(F.col("shadow")[k]).alias(f"{name}{k}") for k in range(GRID_DIMENSIONS) for name, f in (("low", F.min), ("high", F.max))]
    boxes = ranked.groupBy("size", "interval").agg(*corners)
    first, last = F.floor(F.col("low0") / reach), F.floor(F.col("high0") / reach)
    x = boxes.withColumn("cell", F.explode(F.sequence(first - 1, last + 1))).alias("x")
    y = boxes.withColumn("cell", F.explode(F.sequence(first, last))).alias("y")
    gaps = [F.greatest(F.col(f"x.low{k}") - F.col(f"y.high{k}"), F.col(f"y.low{k}") - F.col(f"x.high{k}"), F.lit(0.0)) for k in range(GRID_DIMENSIONS)]
    apart = reduce(Column.__add__, [g * g for g in gaps])
    pairs = stored(x.join(y, (F.col("x.size") == F.col("y.size")) & (F.col("x.cell") == F.col("y.cell"))
                          & (F.col("x.interval") <= F.col("y.interval")) & (apart <= reach ** 2 + 1e-9))
                   .select("x.size", F.col("x.interval").alias("one"), F.col("y.interval").alias("other")).distinct(), "intervals")

    whole = stored(classes.join(ranked.select("vec_id", "size", "interval"), "vec_id"), "grid_vectors")
    def side(name: str) -> DataFrame:
        """The vectors of one side of every pair of intervals; read anew, so that the two sides have columns of their own."""
        columns = ["size", "one", "other", "vec_id", "copies", "vector"]
        return (whole.withColumnRenamed("interval", name).join(pairs, ["size", name]).select(*[F.col(c).alias(c) for c in columns]))

    def join(key: tuple, one: pa.Table, other: pa.Table) -> pa.Table:
        size, a, b = (k.as_py() for k in key)
        sides = []
        for table in (one, other):
            flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            units = _units(flat.reshape(-1, size))
            shadows = near(units)
            order = np.lexsort(np.floor(shadows / reach).T[::-1])
            sides.append([np.asarray(v)[order] for v in (table.column("vec_id"), units, table.column("copies"), shadows)])
        (ids_a, units_a, copies_a, near_a), (ids_b, units_b, copies_b, near_b) = sides
        return _interval_links(ids_a, ids_b, units_a, units_b, copies_a, copies_b, near_a, near_b, cosine, a == b)

    keys = ["size", "one", "other"]
    together = side("one").groupBy(*keys).cogroup(side("other").groupBy(*keys))
    found = stored(together.applyInArrow(join, "vec_id long, n_links long, leads_to long"), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("linked"))

    members = usable.join(classes.withColumnRenamed("vec_id", "rep"), "vector").select("vec_id", "rep", "copies")
    grouped = components(found.select(F.col("vec_id").alias("a"), F.col("leads_to").alias("b")))
    placed_members = (members.join(counts.withColumnRenamed("vec_id", "rep"), "rep", "left")
                      .join(grouped.withColumnRenamed("id", "rep"), "rep", "left")
                      .select(F.col("vec_id").alias("id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                              F.coalesce("component", "rep").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (vectors.select(F.col("vec_id").cast("long")).join(placed_members, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def link_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return vector_links(read_table(spark, source_dir, "embeddings"))
