"""Packing token sequences by repeated patterns of lengths.

How documents fill sequences depends on their lengths alone, so the plan is
made from the histogram of lengths, which has no more bins than a sequence has
tokens, however many documents there are:

1. enumerate patterns of one to three lengths that fill a sequence exactly;
2. fit how often each is repeated to the histogram by non-negative least squares;
3. round down, never using more of a length than there is;
4. pack what is left by best fit, longest first, many equal lengths at a time.

Each piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.prefix import running_total
from tributary.llm.store import stored
from tributary.tables import read_table

SEQUENCE_TOKENS = 1024
#: Token that ends every document.
END = 2
#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str):
    """A byte-level BPE vocabulary file (``tokenizers`` format) as a tiktoken encoding, which gives the same ids faster."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)
    special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those over ``length`` tokens.

    A document is its text's ids (none for a null text) and the end token. Pieces
    of a long one have ``length`` tokens each, but for the first, which has what
    is left over. Special tokens spelled out in a text get their own ids. Returns
    doc_id, piece, start, length, ids_crc32 and, if asked for, ids.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(tokenizer)

        def encode(text: str) -> list[int]:
            spelled_out = any(token in text for token in encoding.special_tokens_set)
            return encoding.encode(text, allowed_special="all") if spelled_out else encoding.encode_ordinary(text)

        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END], dtype="<u4")
                ends = range(len(ids) % length or length, len(ids) + 1, length) if len(ids) > length else [len(ids)]
                start = 0
                for n, end in enumerate(ends):
                    piece = ids[start:end]
                    rows.append((doc_id, n, start, end - start, zlib.crc32(piece.tobytes())) + (piece,) * with_ids)
                    start = end
                if with_ids and len(rows) >= 1000:
                    yield _batch(rows, with_ids)
                    rows = []
            if rows:
                yield _batch(rows, with_ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names[:len(types)])


def _patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Triples of lengths that fill a sequence, longest first; 0 stands for no document."""
    present = np.zeros(size + 1, bool)
    present[lengths] = present[0] = True
    a, b = np.meshgrid(lengths, np.append(lengths, 0), indexing="ij")
    c = size - a - b
    fits = (a >= b) & (c >= 0) & (c <= b) & present[np.clip(c, 0, size)]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def _fitted_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 600) -> np.ndarray:
    """Non-negative repeat counts whose used lengths come nearest the histogram (accelerated projected gradient)."""
    size = len(histogram)
    flat = patterns.ravel()

    def used(x: np.ndarray) -> np.ndarray:
        out = np.bincount(flat, np.repeat(x, 3), size)
        out[0] = 0
        return out

    # The largest eigenvalue of the normal matrix is at most the largest sum of one of its rows.
    each = used(np.ones(len(patterns)))
    step = 1 / max(each[patterns].sum(axis=1).max(), 1)
    x = y = np.zeros(len(patterns))
    for n in range(steps):
        off = used(y) - histogram
        off[0] = 0
        moved = np.maximum(y - step * off[patterns].sum(axis=1), 0)
        y = moved + n / (n + 3) * (moved - x)
        x = moved
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) that use up a histogram of lengths.

    ``histogram[n]`` counts pieces of n tokens; its last bin is a full sequence.
    """
    left, size = histogram.astype(np.int64).copy(), len(histogram) - 1
    left[0] = 0
    plan: dict[tuple[int, ...], int] = {}

    def add(lengths: tuple[int, ...], count: int) -> None:
        plan[lengths] = plan.get(lengths, 0) + int(count)

    if left[size]:
        add((size,), left[size])
        left[size] = 0
    lengths = np.flatnonzero(left)
    patterns = _patterns(lengths, size) if len(lengths) else np.empty((0, 3), int)
    if len(patterns):
        repeats = _fitted_repeats(patterns, left)
        for n in np.argsort(-repeats, kind="stable"):
            if repeats[n] < 1:
                break
            parts = [int(p) for p in patterns[n] if p]
            count = min(int(repeats[n]), *(int(left[p]) // parts.count(p) for p in parts))
            if count > 0:
                add(tuple(parts), count)
                np.subtract.at(left, parts, count)
    # Best fit, longest first: open sequences by free room, then by what they hold.
    room: list[dict[tuple[int, ...], int]] = [{} for _ in range(size + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for free in range(length, size):
            while count and room[free]:
                held, there = room[free].popitem()
                each = min(free // length, count)
                filled = min(there, count // each)
                if there > filled:
                    room[free][held] = there - filled
                now = held + (length,) * each
                rest = free - length * each
                room[rest][now] = room[rest].get(now, 0) + filled
                count -= filled * each
        while count:
            each = min(size // length, count)
            fresh = count // each
            now = (length,) * each
            room[size - length * each][now] = room[size - length * each].get(now, 0) + fresh
            count -= fresh * each
    for held in room:
        for lengths_held, count in held.items():
            add(lengths_held, count)
    return list(plan.items())


def packed(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to the given one.

    Pieces that tie in all their columns are interchangeable. ``pieces`` should
    be a written table: it is read twice.
    """
    counts = pieces.groupBy("length").count().collect()
    histogram = np.zeros(length + 1, np.int64)
    for row in counts:
        histogram[row["length"]] = row["count"]
    plan = packing_plan(histogram)

    # For each length, the runs of ranks that share a slot of a pattern: first rank, first sequence, offset.
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequence = [0] * (length + 1), 0
    for lengths, count in plan:
        offset = 0
        for part in lengths:
            runs.setdefault(part, []).append((taken[part], sequence, offset))
            taken[part] += count
            offset += part
        sequence += count
    table = {part: np.array(rows, np.int64).T for part, rows in runs.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        size, rank = lengths.to_numpy(), ranks.to_numpy()
        for part in np.unique(size):
            rows = np.flatnonzero(size == part)
            first, sequences, offsets = table[int(part)]
            run = np.searchsorted(first, rank[rows], side="right") - 1
            out[rows, 0] = sequences[run] + rank[rows] - first[run]
            out[rows, 1] = offsets[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    ranked = running_total(pieces.withColumn("__one", F.lit(1).cast("long")), ["length"], order, "__one", "__rank")
    return (ranked.withColumn("__place", place("length", "__rank"))
            .select(*pieces.columns, "__place.sequence_id", "__place.offset"))


def assembled(pieces: DataFrame) -> DataFrame:
    """The training sequences: one row of ``sequence_id`` and ``ids`` from packed pieces that carry ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_corpus(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack documents; one row per piece with its sequence and offset.

    Rows that repeat a document are packed as often as they occur.
    """
    return packed(stored(token_pieces(docs, tokenizer or vocabulary_path(), length), "token_pieces"), length)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return pack_corpus(read_table(spark, source_dir, "documents"))
