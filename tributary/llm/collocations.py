"""Phrases whose words stand together more often than their parts suggest, per language.

Words are numbers: hashes that are checked to be distinct. Each task ranks the
words of a stretch of text by how often they occur there and splits all pairs
of neighbours into tiles of ranks. Tiles with many pairs are counted in a dense
array with a cell for every possible pair, the others by sorting their pairs.
Pairs that are frequent in the whole corpus become numbers themselves, and
pairs of those give the phrases of three and four words.

A phrase can only be frequent if all pairs in it are, so the others are left
out early by a filter of fixed size, which may let through some that are not
frequent but never drops one that is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.hashing import mixed, powers, utf8
from tributary.llm.lookup import looked_up
from tributary.llm.store import stored
from tributary.tables import read_table

#: Bytes that end a piece of text, and those that part words within one.
BREAKS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
#: The language of texts without one.
UNKNOWN = "und"

#: Bytes of text that are read and pairs that are counted at once.
STRETCH, PAIRS = 1 << 20, 1 << 20
#: Ranks along one side of a tile, tiles along one side of the ranks that have any, and bits of a filter.
TILE, TILES, FILTER_BITS = 256, 64, 1 << 26


def _stretches(batch: pa.RecordBatch, seed: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The words of a batch of texts, in stretches that end where a piece ends.

    Yields the number of each word, the index of its text and whether the next
    word follows in the same piece; then the lower-cased bytes, and where in
    them words begin and end.
    """
    data, at = utf8(batch.column("text"))
    salts = batch.column("salt").to_numpy().view(np.uint64)
    values = np.random.default_rng(seed).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    breaks = np.zeros(256, bool)
    breaks[list(BREAKS)] = True
    inside = ~breaks
    inside[list(BLANKS)] = False
    cuts = np.union1d(np.flatnonzero(breaks[data]) + 1, at)
    left = 0
    while left < len(data):
        right = int(cuts[min(np.searchsorted(cuts, left + STRETCH), len(cuts) - 1)])
        part = lower[data[left:right]]
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = inside[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[at[np.searchsorted(at, left):np.searchsorted(at, right, side="right")] - left] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        factors, inverse = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * factors[:len(part)], out=sums[1:])
        text = np.searchsorted(at, starts + left, side="right") - 1
        numbers = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) + salts[text])
        piece = np.cumsum(breaks[part] | edge[:-1])[starts]
        yield numbers, text, piece[1:] == piece[:-1], part, starts, ends
        left = right


def _words(seed: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the words of each stretch."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for numbers, text, _, part, starts, ends in _stretches(batch, seed):
                number, first, n = np.unique(numbers, return_index=True, return_counts=True)
                data = part.tobytes()
                words = [data[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_pydict({"number": number.view(np.int64), "lang": batch.column("lang").take(pa.array(text[first])),
                                                  "phrase": pa.array(words, pa.string()), "n": n})
    return counted


def _counted_pairs(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Count pairs of numbers in tiles of their ranks."""
    distinct, place, often = np.unique(np.concatenate([left, right]), return_inverse=True, return_counts=True)
    by_rank = np.argsort(-often, kind="stable")
    rank = np.empty(len(distinct), np.int64)
    rank[by_rank] = np.arange(len(distinct))
    a, b = np.split(rank[place], 2)
    tile = np.where((a < TILE * TILES) & (b < TILE * TILES), a // TILE * TILES + b // TILE, -1)
    dense = np.flatnonzero(np.bincount(tile + 1, minlength=1)[1:] >= TILE * TILE // 4)
    found = []
    for t in dense:
        here = tile == t
        cells = np.bincount(a[here] % TILE * TILE + b[here] % TILE)
        used = np.flatnonzero(cells)
        found.append((t // TILES * TILE + used // TILE, t % TILES * TILE + used % TILE, cells[used]))
    rest = ~np.isin(tile, dense)
    pairs, n = np.unique(a[rest] * len(distinct) + b[rest], return_counts=True)
    found.append((pairs // max(len(distinct), 1), pairs % max(len(distinct), 1), n))
    a, b, n = (np.concatenate(column) for column in zip(*found))
    numbers = distinct[by_rank].view(np.int64)
    return pa.RecordBatch.from_pydict({"left": numbers[a], "right": numbers[b], "n": n})


def _passes(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    slot = (numbers >> np.uint64(6)) & np.uint64(len(bits) - 1)
    return (bits[slot] >> (numbers & np.uint64(63))) & np.uint64(1) == 1


#: The number of a pair, in SQL and for arrays.
PAIR = "left ^ (shiftleft(right, 17) | shiftrightunsigned(right, 47))"


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left ^ ((right << np.uint64(17)) | (right >> np.uint64(47)))


def _neighbours(batch: pa.RecordBatch, seed: int, words: np.ndarray, pairs: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of frequent words or, given the frequent pairs, phrases of three and four words as a pair and what follows it."""
    for number, _, near, *_ in _stretches(batch, seed):
        usual = _passes(words, number)
        both = near & usual[:-1] & usual[1:]
        if pairs is None:
            yield number[:-1][both], number[1:][both]
            continue
        pair = _pair(number[:-1], number[1:])
        both &= _passes(pairs, pair)
        three = both[:-1] & both[1:]
        four = three[:-1] & three[1:]
        yield np.concatenate([pair[:-1][three], pair[:-2][four]]), np.concatenate([number[2:][three], pair[2:][four]])


def _phrases(seed: int, words: Broadcast, pairs: Broadcast | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count neighbours, as many at a time as ``PAIRS`` says."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for found in _neighbours(batch, seed, words.value, pairs and pairs.value):
                held.append(found)
                if sum(len(left) for left, _ in held) >= PAIRS:
                    yield _counted_pairs(*map(np.concatenate, zip(*held)))
                    held = []
        if held:
            yield _counted_pairs(*map(np.concatenate, zip(*held)))
    return counted


def _filter(numbers: DataFrame) -> Broadcast:
    """A filter of ``FILTER_BITS`` bits that lets all ``number`` of a table pass. It is put together by Spark."""
    slots = FILTER_BITS // 64
    rows = (numbers.groupBy(F.expr(f"cast(shiftrightunsigned(number, 6) & {slots - 1} as int)").alias("slot"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(number & 63 as int))")).alias("bits")).toPandas())
    bits = np.zeros(slots, np.int64)
    bits[rows["slot"]] = rows["bits"]
    return numbers.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def _named(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Give counted pairs of numbers their language and words."""
    for side in ("left", "right"):
        names = parts.select(F.col("number").alias(side), F.col("phrase").alias(f"{side}_phrase"), F.col("n").alias("often"),
                             *(["lang"] if side == "left" else []))
        pairs = looked_up(pairs, names, [side], "often").drop("often")
    return pairs.select(F.expr(PAIR).alias("number"), "lang", F.concat_ws(" ", "left_phrase", "right_phrase").alias("phrase"), "n")


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur ``least`` times or more, and the number of words of each language.

    The first table has lang, size, phrase and n, the second lang and total.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")).withColumn("salt", F.xxhash64("lang"))
    for seed in count(1):
        words = stored(texts.mapInArrow(_words(seed), "number long, lang string, phrase string, n long")
                       .groupBy("number", "lang", "phrase").agg(F.sum("n").alias("n")), "words")
        if words.groupBy("number").agg(F.count("*").alias("words")).filter("words > 1").isEmpty():
            break
    usual = words.filter(F.col("n") >= least)
    known = _filter(usual)

    def counted(pairs: Broadcast | None) -> DataFrame:
        return stored(texts.mapInArrow(_phrases(seed, known, pairs), "left long, right long, n long")
                      .groupBy("left", "right").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), "phrases")

    pairs = stored(_named(counted(None), usual), "pairs")
    longer = _named(counted(_filter(pairs)), usual.unionByName(pairs))
    phrases = reduce(DataFrame.unionByName, [usual, pairs, longer]).select("lang", F.size(F.split("phrase", " ")).alias("size"), "phrase", "n")
    return stored(phrases, "frequent"), words.groupBy("lang").agg(F.sum("n").alias("total"))


def _part(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def collocations(docs: DataFrame, top: int = 2000, least: int = 30) -> DataFrame:
    """The ``top`` phrases of two to four words of each language that hold together best.

    Only A to Z are lower-cased, punctuation and line ends part phrases, and all
    occurrences count, also overlapping ones. A phrase that occurs ``a`` times is
    cut in two where it holds together least: where ``a`` is the smallest share
    of the occurrences ``l`` and ``r`` of its parts, the first such place if
    several tie. Its score is that share in millionths, rounded down. Phrases
    that mostly occur within a longer one (at least 80 %) are left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language)
    and score. Texts without a language count as ``und``; null texts have no
    words, and a row given twice counts twice. Other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, least)
    several = phrases.filter("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = stored(several.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size")).alias("rest")), "cuts")
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = looked_up(cuts, phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part], n)
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as long)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    within = (several.filter("size > 2").select("lang", "a", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
              .select("lang", "a", "words", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
              .groupBy("lang", _part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = scored.join(within, ["lang", "phrase"], "left").filter("longer is null or 100 * longer < 80 * a")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Languages are few, so each is first cut down in many groups.
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    return (kept.withColumn("rank", F.row_number().over(group)).filter(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best, over all documents."""
    return collocations(read_table(spark, source_dir, "documents"))
