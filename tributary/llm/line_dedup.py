"""Removal of passages that repeat across documents, by windows of three pieces.

A piece is a short line or a part of a long one. Long lines are cut before words
whose hash is smaller than those of their neighbours, so the same words are cut at
the same places whatever line they stand in. A window is three pieces in a row, or
the whole text if it has fewer. Its first place in the corpus, by document id and
then by piece, is kept; every piece covered by a later occurrence goes. Overlapping
windows merge, so a repeated passage goes as a whole, except that one which begins
or ends within a line may leave a few words there. Everything runs as DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.keys import KEYS, keyed
from tributary.llm.store import stored
from tributary.tables import read_table

WINDOW = 3
#: Words on either side that a word's hash is compared with. Pieces have seven words on average.
REACH = 3
#: Where a new line starts: blank lines belong to the line before them.
BREAK = r"\n(?=[^\S\n]*\S)"
EDGES = r"^\s+|\s+$"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(line: Column) -> Column:
    """The pieces of a line, which joined give the line again."""

    def cut(words: Column) -> Column:
        # White space at the ends of a line hangs on its outer words, so these are not compared.
        places = F.sequence(F.lit(REACH + 1), F.size(words) - REACH - 2)

        def smallest(hashes: Column) -> Column:
            def at(n: Column) -> Column:
                own = F.get(hashes, n)
                return reduce(Column.__and__, [c for k in range(1, REACH + 1)
                                               for c in (own < F.get(hashes, n - k), own <= F.get(hashes, n + k))])
            return F.concat(F.array(F.lit(0)), F.filter(places, at))

        def joined(starts: Column) -> Column:
            def piece(start: Column, n: Column) -> Column:
                return F.array_join(F.slice(words, start + 1, F.coalesce(F.get(starts, n + 1), F.size(words)) - start), "")
            return F.transform(starts, piece)

        long = F.size(words) >= 2 * REACH + 3
        return F.when(long, _with(_with(F.transform(words, lambda w: F.xxhash64(w)), smallest), joined)).otherwise(F.array(line))

    return _with(F.regexp_extract_all(line, F.lit(r"\s*\S+\s*"), F.lit(0)), cut)


def _repeated_windows(rows: DataFrame) -> DataFrame:
    """For keyed documents with windows that occur earlier: ``__later``, which says so of each window up to the last of them."""
    pieces = F.flatten(F.transform(F.split("text", BREAK, -1), _pieces))
    hashes = F.transform(pieces, lambda piece: F.xxhash64(F.regexp_replace(piece, EDGES, "")))

    def combined(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - WINDOW, F.lit(0)))
        return F.transform(starts, lambda n: F.xxhash64(*[F.get(hashes, n + k) for k in range(WINDOW)]))

    # Two steps read the windows, which take longer to find than to read. Their hashes alone tell which occur twice,
    # so only the places of those have to be compared.
    found = stored(rows.filter(F.col("text").rlike(r"\S")).select(*KEYS, _with(hashes, combined).alias("__windows")), "line_windows")
    windows = found.select(*KEYS, F.posexplode("__windows").alias("__at", "__window"))
    repeated = (found.select(F.explode("__windows").alias("__window")).groupBy("__window").agg(F.count("*").alias("__n"))
                .filter("__n > 1").select("__window"))
    again = stored(windows.join(repeated, "__window"), "repeated_windows")
    place = F.struct(*KEYS, "__at")
    firsts = again.groupBy("__window").agg(F.min(place).alias("__first"))
    later = again.join(firsts, "__window").filter(place != F.col("__first")).groupBy(*KEYS).agg(
        F.array_sort(F.collect_set("__at")).alias("__places"))

    def flags(places: Column) -> Column:
        def up_to(place: Column, n: Column) -> Column:
            before = F.when(n > 0, F.get(places, n - 1)).otherwise(F.lit(-1))
            return F.concat(F.array_repeat(F.lit(False), place - before - 1), F.array(F.lit(True)))
        return F.flatten(F.transform(places, up_to))

    return later.select(*KEYS, _with(F.col("__places"), flags).alias("__later"))


def without_repeated_lines(docs: DataFrame, n_lines: str = "n_lines", n_removed: str = "n_removed") -> DataFrame:
    """The documents with later occurrences taken out of ``text``, and two counts added, in place of columns with their names.

    ``n_lines`` counts the lines of a text and ``n_removed`` those of which nothing is left. White space at the ends
    of a line doesn't count in comparisons, and blank lines go or stay with the line
    before them. Blank and null texts are left as they were. Rows that repeat a
    document (same id, same text) are that one document and don't take lines from
    each other. A document made of repeated passages alone is left with an empty
    text. Other columns are carried along.
    """
    rows = keyed(docs)
    lines = F.split("text", BREAK, -1)

    def covered(n: Column) -> Column:
        return reduce(Column.__or__, [F.coalesce(F.get("__later", n - k), F.lit(False)) for k in range(WINDOW)])

    def numbered(line: Column, n: Column) -> Column:
        return F.transform(_pieces(line), lambda piece: F.struct(n.alias("line"), piece.alias("piece")))

    def rejoined(kept: Column) -> Column:
        def part(p: Column, n: Column) -> Column:
            fresh = (n > 0) & (p["line"] != F.get(kept, n - 1)["line"])
            return F.concat(F.when(fresh, "\n").otherwise(""), p["piece"])
        return F.struct(F.array_join(F.transform(kept, part), "").alias("text"),
                        F.size(F.array_distinct(F.transform(kept, lambda p: p["line"]))).alias("lines"))

    kept = F.filter(F.flatten(F.transform(lines, numbered)), lambda _, n: ~covered(n))
    changed = (rows.join(_repeated_windows(rows), KEYS, "left")
               .withColumn("__left", F.when(F.col("__later").isNotNull(), _with(kept, rejoined)))
               .withColumn("__n_lines", F.coalesce(F.size(lines), F.lit(0))))
    text = F.when(F.col("__left").isNull(), F.col("text")).otherwise(F.col("__left.text")).alias("text")
    return changed.select(*[text if c == "text" else F.col(c) for c in docs.columns if c not in (n_lines, n_removed)],
                          F.col("__n_lines").alias(n_lines),
                          F.coalesce(F.col("__n_lines") - F.col("__left.lines"), F.lit(0)).alias(n_removed))


def dedupe_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without repeated passages: doc_id, text, n_lines, n_removed."""
    cleaned = without_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")
