"""The tree of shared beginnings of conversations: which turns many conversations start with, and what reusing them saves.

Every distinct beginning is a node, known by a digest of its turns. Spark
counts the nodes and gives each to the smallest conversation that passes
through it. What lies below a node is then summed up in shards of whole
conversations: a shard numbers the digests in it without gaps, scatters the
figures of the nodes into flat arrays by these numbers, and adds them to their
parents from the deepest level up. Sums of shards add up, so a beginning that
a third of all conversations share is spread over all of them.

Long conversations are cut into parts of ``PART`` turns, so that no
conversation has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.prefix import running_total
from tributary.llm.store import stored

#: Turns in a part of a conversation, and rows that a shard holds before it is summed up.
PART = 4096
SHARD = 1 << 20

#: How many of the most common beginnings are looked up by broadcast; each may have any number of children.
COMMON = 1000


def _paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation and depth: the digest (``a, b``) of the beginning and of the one before it (``up_a, up_b``).

    A digest combines hashes of all turns with their places, so that it
    follows from the digests of parts.
    """
    content = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    narrow = stored(content.select("conv_id", "turn", F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(1), "text", "role").alias("y"),
                                   F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), F.lit(1).alias("one")), "turns")
    steps = running_total(narrow, ["conv_id"], ["turn", "x", "y"], "one", "at").select(
        "conv_id", (F.col("at") + 1).alias("depth"), F.floor(F.col("at") / PART).alias("part"),
        F.xxhash64("x", "at").alias("x"), F.xxhash64("at", "y").alias("y"), "words")
    within = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (steps.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
             .select("conv_id", "part", F.bit_xor("x").over(earlier).alias("before_x"), F.bit_xor("y").over(earlier).alias("before_y"))
             .filter("part > 0"))
    paths = (steps.withColumns({"a": F.bit_xor("x").over(within), "b": F.bit_xor("y").over(within)})
             .join(parts, ["conv_id", "part"], "left")
             .withColumns({"a": F.expr("a ^ coalesce(before_x, 0)"), "b": F.expr("b ^ coalesce(before_y, 0)")})
             .selectExpr("conv_id", "depth", "a", "b", "a ^ x as up_a", "b ^ y as up_b", "words"))
    everyone = ids.select(F.col("conv_id").cast("long")).unionByName(narrow.select("conv_id")).filter("conv_id is not null").distinct()
    roots = everyone.selectExpr("conv_id", "0L as depth", "0L as a", "0L as b", "cast(null as long) as up_a", "cast(null as long) as up_b", "0L as words")
    return stored(roots.unionByName(paths), "paths")


def _slots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 0 without gaps, the same for rows with the same digest and for no others."""
    _, first, slot = np.unique(a, return_index=True, return_inverse=True)
    if np.array_equal(b[first][slot], b):
        return slot
    # Two digests agree in their first half: number both halves together.
    both = np.empty(len(a), [("a", a.dtype), ("b", b.dtype)])
    both["a"], both["b"] = a, b
    return np.unique(both, return_inverse=True)[1]


def _sum_up(shard: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Totals of every node in a shard over all nodes below it that belong to the shard."""
    slot = _slots(shard["a"], shard["b"])
    size = int(slot.max()) + 1
    row = np.empty(size, np.int64)
    row[slot] = np.arange(len(slot))
    # Rows come by conversation, part and depth, so the parent of a node stands in the row before, unless a part begins with it.
    follows = np.zeros(len(slot), bool)
    follows[1:] = (shard["conv_id"][1:] == shard["conv_id"][:-1]) & (shard["part"][1:] == shard["part"][:-1])
    parent = np.where(follows, np.roll(slot, 1), -1)[row]
    depth = shard["depth"][row]
    order = np.argsort(-depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    out = {"a": shard["a"][row], "b": shard["b"][row]}
    for figure in ("n_leaves", "saved_tokens"):
        total = np.zeros(size, np.int64)
        np.add.at(total, slot, shard[figure])
        for level in levels:
            level = level[parent[level] >= 0]
            np.add.at(total, parent[level], total[level])
        out[figure] = total
    return pa.RecordBatch.from_pydict(out)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather rows to shards that end where a part of a conversation ends."""
    held: list[pa.RecordBatch] = []

    def columns(table: pa.Table) -> dict[str, np.ndarray]:
        return {name: table[name].to_numpy() for name in table.column_names}

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SHARD:
            table = pa.Table.from_batches(held)
            conv, part = table["conv_id"].to_numpy(), table["part"].to_numpy()
            last = np.flatnonzero((conv != conv[-1]) | (part != part[-1]))
            end = int(last[-1]) + 1 if len(last) else 0
            if end:
                yield _sum_up(columns(table.slice(0, end)))
                held = table.slice(end).combine_chunks().to_batches()
    if sum(b.num_rows for b in held):
        yield _sum_up(columns(pa.Table.from_batches(held)))


def _totals(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``a, b, n_leaves, saved_tokens`` of every node, over all nodes from it downwards."""
    part = F.floor(F.greatest(F.col("depth") - 1, F.lit(0)) / PART)
    owned = nodes.selectExpr("conv_id", "depth", "cast(n_children = 0 as long) as n_leaves", "(n_convs - 1) * words as saved_tokens")
    figures = ["n_leaves", "saved_tokens"]
    valued = (paths.select("conv_id", "depth", "a", "b", part.alias("part")).join(owned, ["conv_id", "depth"], "left").fillna(0, figures))
    # What a conversation has in later parts counts from the end of the part before them.
    onward = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, 0)
    later = (owned.withColumn("part", part).groupBy("conv_id", "part").agg(*[F.sum(f).alias(f) for f in figures]))
    rest = (paths.filter(F.col("depth") % PART == 0).filter("depth > 0").select("conv_id", (F.col("depth") / PART).cast("long").alias("part"))
            .join(later, ["conv_id", "part"], "left").fillna(0, figures)
            .select("conv_id", (F.col("part") * PART).alias("depth"), *[F.sum(f).over(onward).alias(f"later_{f}") for f in figures]))
    valued = valued.join(rest, ["conv_id", "depth"], "left").select(
        "conv_id", "part", "depth", "a", "b", *[(F.col(f) + F.coalesce(f"later_{f}", F.lit(0))).alias(f) for f in figures])
    return (valued.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "depth")
            .mapInArrow(_shards, "a long, b long, n_leaves long, saved_tokens long")
            .groupBy("a", "b").agg(*[F.sum(f).alias(f) for f in figures]))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of each node that follow each other in a batch to one text."""
    for batch in batches:
        a, b, ids = (batch.column(k).to_numpy() for k in range(3))
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else np.empty(0, int)
        texts = [",".join(map(str, run)) for run in np.split(ids, starts[1:])] if len(a) else []
        yield pa.RecordBatch.from_pydict({"a": a[starts], "b": b[starts], "first": ids[starts], "ids": pa.array(texts, pa.string())})


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, joined by commas as they come, holding one text at a time."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    yield finished()
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield finished()


def _ends(paths: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` of nodes at which conversations end: the digest of their ids in ascending order."""
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("end.a", "end.b", "conv_id")
    pieces = (ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
              .mapInArrow(_joined_ids, "a long, b long, first long, ids string"))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(_digests, "a long, b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A beginning is the first ``depth`` turns of a conversation, in the order of
    ``turn`` (null first; turns that tie are ordered by a hash of what they
    say), and its members are the conversations that start with it. The root
    has depth 0 and all members, also conversations in ``ids`` without turns.
    Null roles and texts are empty, rows without a ``conv_id`` are left out,
    and a turn given twice is two turns. Without conversations there are no
    rows.

    Returns conv_id (the smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (nodes without children from
    this one downwards), saved_tokens (words that would not be read again if
    every beginning from this one downwards were read once) and ends_sha256
    (digest of the ids of the conversations that end here, joined by commas).
    """
    paths = _paths(turns, ids)
    distinct = stored(paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("depth", "up_a", "up_b", "words")]), "nodes")
    children = distinct.filter("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = distinct.join(children, ["a", "b"], "left").fillna(0, ["n_children"])
    parents = distinct.selectExpr("a as up_a", "b as up_b", "conv_id as parent_conv_id", "n_convs as shared")
    common = F.broadcast(parents.orderBy(F.desc("shared"), "up_a", "up_b").limit(COMMON).drop("shared"))
    up = ["up_a", "up_b"]
    related = (nodes.join(common, up).unionByName(
        nodes.join(common, up, "left_anti").join(parents.drop("shared"), up, "left")))
    return (related.join(_totals(paths, nodes), ["a", "b"], "left").join(_ends(paths), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
