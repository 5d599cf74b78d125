"""Removal of long byte strings that also occur earlier, by sparse suffix sorting.

Only some suffixes of the corpus are sorted, as with a difference cover, but the
sample depends on the text and not on the position: each string of ``length`` bytes
picks the place in it whose next bytes have the smallest hash. Equal strings pick
the same place, so they meet whatever stands around them.

1. Neighbouring strings that pick the same place form a run. A run is named by
   what it picked and by all of its bytes; names are hashes.
2. Runs are sorted by name and compared with their neighbours. Of runs with equal
   names all but the earliest are repeats as a whole.
3. Different runs that picked the same bytes may still share strings. Each of
   their strings is named by itself, sorted by name and compared with its
   neighbours in the same way. This concerns the edges of repeated passages, a
   few hundredths of a corpus.
4. The strings found cover the bytes to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.hashing import SEGMENT, mixed, range_hashes, running_sums, utf8
from tributary.llm.store import stored
from tributary.tables import read_table

LENGTH = 100
#: Bytes whose hash decides which place a string picks.
PICKED = 40
#: Runs whose strings one task names at a time, some 20 MB with all they need.
RUNS_AT_ONCE = 10_000
#: A place in a document: a few bits that tell texts with the same id apart, the start, and how many strings follow.
_COUNT_BITS, _START_BITS, _TAG_BITS = 7, 40, 16


def _smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def picked_runs(data: np.ndarray, at: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of strings in texts that lie one after the other: picked hash, name, text, start in it, number of strings."""
    width = length - PICKED + 1
    bits = np.uint64((1 << 20) - 1)
    for left in range(0, len(data) - length + 1, SEGMENT):
        part = data[left:left + SEGMENT + length - 1]
        sums = running_sums(part)
        places = np.arange(len(part) - PICKED + 1)
        hashes = range_hashes(sums, places, places + PICKED)
        # The place goes into the low bits, so that of equal hashes the first is picked.
        picks = (_smallest_within(hashes & ~bits | places.astype(np.uint64), width) & bits).astype(np.int64)
        # Strings that would run over the end of their text don't count.
        first, last = np.searchsorted(at, left, side="right") - 1, np.searchsorted(at, left + len(picks), side="left")
        inside = np.ones(len(picks), bool)
        for end in at[first + 1:last + 2].tolist():
            inside[max(end - left - length + 1, 0):max(end - left, 0)] = False
        fresh = np.flatnonzero(np.concatenate([[True], (picks[1:] != picks[:-1]) | (inside[1:] != inside[:-1])]))
        counts = np.diff(np.append(fresh, len(picks)))
        starts, counts = fresh[inside[fresh]], counts[inside[fresh]]
        text = np.searchsorted(at, starts + left, side="right") - 1
        yield (hashes[picks[starts]], range_hashes(sums, starts, starts + counts + length - 1), text, starts + left - at[text], counts)


def _tags(texts: pa.Array) -> np.ndarray:
    """A few bits of each text's checksum, above the start in a place."""
    sums = [hashlib.blake2b((t or "").encode(), digest_size=2).digest() for t in texts.to_pylist()]
    return np.frombuffer(b"".join(sums), "<u2").astype(np.int64) << (_COUNT_BITS + _START_BITS)


def _same_as_first(first: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows have the place of the first in their group, as when a document is given twice."""
    lead = np.flatnonzero(first)[np.cumsum(first) - 1]
    return (doc == doc[lead]) & (place == place[lead])


def _spread(place: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Numbers that deal rows out evenly over many tasks."""
    return mixed(place.astype(np.uint64) ^ name) & np.uint64(0xFFFF)


def _sampled_runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs: ``picked, name, doc_id, place, repeat``. Runs that repeat within a batch are marked before they travel."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                ids, tags = batch.column("doc_id").to_numpy(zero_copy_only=False), _tags(batch.column("text"))
                found = list(picked_runs(*utf8(batch.column("text")), length))
                if not found:
                    continue
                picked, name, text, start, count = (np.concatenate(c) for c in zip(*found))
                if not len(name):
                    continue
                doc, place = ids[text], tags[text] | (start << _COUNT_BITS) | count
                order = np.lexsort((place, doc, name))
                by_name, by_pick = name[order], picked[order]
                first = np.append(True, (by_name[1:] != by_name[:-1]) | (by_pick[1:] != by_pick[:-1]))
                # Rows leave in the order of the texts, in which neighbours are alike and take less room.
                repeat = np.empty(len(name), bool)
                repeat[order] = ~first & ~_same_as_first(first, doc[order], place[order])
                # Known repeats need not meet their like; spread over all tasks they can't crowd one. Small numbers travel lightly.
                picked = np.where(repeat, _spread(place, name), picked)
                name = np.where(repeat, np.uint64(0), name)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (picked.view(np.int64), name.view(np.int64), doc, place, repeat)],
                                                 ["picked", "name", "doc_id", "place", "repeat"])

    return docs.mapInArrow(runs, "picked long, name long, doc_id long, place long, repeat boolean")


def _judged_runs(runs: DataFrame) -> DataFrame:
    """Runs that repeat an earlier one, and (``open``) earliest runs that may share strings with another."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["picked", "name", "doc_id", "place", "repeat"]
        held: list[np.ndarray] | None = None  # the last run of those so far that differs from the one before
        paired = False  # whether another run that picked the same bytes came before it
        for batch in batches:
            picked, name, doc, place, repeat = (batch.column(c).to_numpy(zero_copy_only=False) for c in names)
            alone = ~repeat
            yield _judged(np.zeros(int(repeat.sum()), np.int64), doc[repeat], place[repeat], False)
            rows = [picked[alone], name[alone], doc[alone], place[alone]]
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            if not len(rows[0]):
                continue
            picked, name, doc, place = rows
            first = np.append(True, (picked[1:] != picked[:-1]) | (name[1:] != name[:-1]))
            again = ~first & ~_same_as_first(first, doc, place)
            yield _judged(np.zeros(int(again.sum()), np.int64), doc[again], place[again], False)
            picked, name, doc, place = (c[first] for c in rows)
            same = picked[1:] == picked[:-1]
            before, after = np.append(paired, same), np.append(same, False)
            opened = before | after
            yield _judged(picked[:-1][opened[:-1]], doc[:-1][opened[:-1]], place[:-1][opened[:-1]], True)
            held, paired = [c[-1:] for c in (picked, name, doc, place)], bool(before[-1])
        if held is not None and paired:
            yield _judged(held[0], held[2], held[3], True)

    near = runs.repartition("picked").sortWithinPartitions("picked", "name", "doc_id", "place")
    return near.mapInArrow(neighbours, "picked long, doc_id long, place long, open boolean")


def _judged(picked: np.ndarray, doc: np.ndarray, place: np.ndarray, is_open: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(picked), pa.array(doc), pa.array(place), pa.array(np.full(len(doc), is_open))],
                                      ["picked", "doc_id", "place", "open"])


def _single_strings(picked: list[int], doc: list[int], place: list[int], data: list[bytes], length: int) -> pa.RecordBatch:
    """The strings of some runs as runs of one. Of equal strings only the first has to travel; the others are repeats."""
    docs, places = np.array(doc, np.int64), np.array(place, np.int64)
    order = np.lexsort((places, docs))
    order = order[np.append(True, (np.diff(docs[order]) != 0) | (np.diff(places[order]) != 0))]  # a document may be given twice
    docs, places = docs[order], places[order]
    joined, at = utf8(pa.array([data[n] for n in order.tolist()], pa.binary()))
    count = places & ((1 << _COUNT_BITS) - 1)
    row = np.repeat(np.arange(len(places)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = at[:-1][row] + nth
    name = range_hashes(running_sums(joined), start, start + length)
    name = mixed(name ^ mixed(np.array(picked, np.int64)[order].view(np.uint64))[row])
    again = np.ones(len(row), bool)
    again[np.unique(name, return_index=True)[1]] = False  # rows come in order, so the first is the earliest
    # Neighbouring repeats of a run become one row again.
    begins = np.flatnonzero(~again | np.append(True, ~again[:-1] | (row[1:] != row[:-1])))
    sizes = np.diff(np.append(begins, len(row)))
    opened = (places[row[begins]] & -(1 << _COUNT_BITS)) + (nth[begins] << _COUNT_BITS) | sizes
    name, repeat, doc_of = name[begins], again[begins], docs[row[begins]]
    name = np.where(repeat, _spread(opened, name), name)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (name.view(np.int64), np.zeros(len(name), np.int64), doc_of, opened, repeat)],
                                      ["picked", "name", "doc_id", "place", "repeat"])


def _covered(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merged ranges of bytes covered by strings at places of one text."""
    starts = (places >> _COUNT_BITS) & ((1 << _START_BITS) - 1)
    ends = starts + (places & ((1 << _COUNT_BITS) - 1)) + length - 1
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    gap = np.append(True, starts[1:] > ends[:-1])
    return starts[gap], np.append(ends[:-1][gap[1:]], ends[-1:])


def removed_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``kept_text`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` to ``doc_id, text``.

    A byte goes if a string of ``length`` bytes (40 to 160) that covers it also starts
    earlier: in a document with a smaller id, or before in the same one. Strings are
    judged on the input and never span two texts. Null texts are empty, null ids come
    first. Rows that repeat a document (same id and text) count as one; different texts
    with the same id are told apart and ordered by a checksum.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63).cast("long")).alias("doc_id"),
                        F.col("doc_id").isNotNull().alias("known"), F.coalesce("text", F.lit("")).alias("text"))
    judged = stored(_judged_runs(_sampled_runs(texts.select("doc_id", "text"), length)), "judged_runs")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                for doc, text, tag, runs in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(),
                                                _tags(batch.column("text")).tolist(), batch.column("runs").to_pylist()):
                    data = text.encode() if runs else b""
                    for run in runs or ():
                        place = run["place"]
                        if place >> (_COUNT_BITS + _START_BITS) == tag >> (_COUNT_BITS + _START_BITS):
                            start = (place >> _COUNT_BITS) & ((1 << _START_BITS) - 1)
                            rows.append((run["picked"], doc, place, data[start:start + (place & ((1 << _COUNT_BITS) - 1)) + length - 1]))
                        if len(rows) == RUNS_AT_ONCE:
                            yield _single_strings(*zip(*rows), length)
                            rows = []
        if rows:
            yield _single_strings(*zip(*rows), length)

    # Both joins deal the texts out by document, which Spark does once if they read the same columns.
    opened = judged.filter("open").groupBy("doc_id").agg(F.collect_list(F.struct("picked", "place")).alias("runs"))
    single = (texts.join(opened, "doc_id", "left").select("doc_id", "known", "text", "runs")
              .mapInArrow(strings, "picked long, name long, doc_id long, place long, repeat boolean"))
    repeats = judged.filter("not open").unionByName(_judged_runs(single)).select("doc_id", "place")
    places = repeats.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                kept, sizes, removed, spans = [], [], [], []
                for text, tag, places in zip(batch.column("text").to_pylist(), _tags(batch.column("text")).tolist(), batch.column("places")):
                    data, at, left = text.encode(), 0, []
                    here = places.values.to_numpy() if places.is_valid else np.empty(0, np.int64)
                    here = here[(here >> (_COUNT_BITS + _START_BITS)) == tag >> (_COUNT_BITS + _START_BITS)]
                    starts, ends = _covered(here, length) if len(here) else (here, here)
                    for start, end in zip(starts.tolist(), ends.tolist()):
                        left.append(data[at:start])
                        at = end
                    left.append(data[at:])
                    kept.append(b"".join(left))
                    sizes.append(len(data))
                    removed.append(len(data) - len(kept[-1]))
                    spans.append(len(starts))
                ids = pa.array([i if k else None for i, k in zip(batch.column("doc_id").to_pylist(), batch.column("known").to_pylist())], pa.int64())
                yield pa.RecordBatch.from_arrays([ids, pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in (sizes, removed, spans)]],
                                                 ["doc_id", "kept_text", "n_bytes", "n_removed", "n_spans"])

    return (texts.join(places, "doc_id", "left").select("doc_id", "known", "text", "places")
            .mapInArrow(cut, "doc_id long, kept_text binary, n_bytes long, n_removed long, n_spans long"))


def remove_repeated_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of all documents without byte strings of length 100 that occur earlier."""
    kept = removed_spans(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
