"""License notices found by diagonal voting.

All pairs of neighbouring words of all documents are joined to the places of
the same pairs in a fixed set of notices. A match votes for its diagonal, the
word of the document at which the notice would start. A whole phrase is a
diagonal with every vote. In a longer notice words may have been put in or left
out, which moves the rest to a neighbouring diagonal; diagonals that lie
together are merged before the share of the notice that was found is checked. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.store import stored
from tributary.tables import read_table

#: Words are runs of digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that must stand word for word.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Notices of which most must be there. At most 64 words each.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "this work is licensed under a creative commons attribution": "creative-commons",
    "this is free and unencumbered software released into the public domain": "public-domain",
    "no part of this publication may be reproduced without prior written permission": "no-reproduction",
}

#: Share of a notice's word pairs that must be found, and how far apart the diagonals with them may lie.
COVERAGE = 0.75
DRIFT = 3


def _template_pairs(spark: SparkSession) -> DataFrame:
    """One row per word pair of a notice. Its size is fixed by the lists above, so it is safe to broadcast."""
    rows = []
    for n, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = text.split()
        rows += [(n, label, text in PHRASES, len(words) - 1, at, first, second)
                 for at, (first, second) in enumerate(zip(words, words[1:]))]
    return (spark.createDataFrame(rows, "notice int, label string, whole boolean, pairs int, at int, first string, second string")
            .withColumn("pair", F.xxhash64("first", "second")))


def _votes(docs: DataFrame) -> DataFrame:
    """Votes per document, notice and diagonal (``start``), and for every document at least one row without a notice or with.

    Votes are kept as bits of the places in a notice, so a document that is given
    twice doesn't vote twice; ``copies`` says how often it was given.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select("doc_id", F.xxhash64("text", F.isnull("text")).alias("content"),
                        F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array()).alias("words"))
    neighbours = F.arrays_zip(F.col("words").alias("first"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("second"))
    pairs = (words.withColumn("n_words", F.size("words").cast("long"))
             .select("doc_id", "content", "n_words", F.posexplode_outer(neighbours).alias("place", "w"))
             .select("doc_id", "content", "n_words", F.coalesce("place", F.lit(0)).alias("place"),
                     F.col("w.first").alias("word"), F.col("w.second").alias("next"))
             .withColumn("hash", F.xxhash64("word", "next"))).alias("p")
    templates = F.broadcast(_template_pairs(docs.sparkSession)).alias("t")
    same = F.expr("p.hash = t.pair and p.word = t.first and p.next = t.second")
    return (pairs.join(templates, same, "left").filter("notice is not null or place = 0")
            .groupBy("doc_id", "content", "n_words", "notice", "label", "whole", "pairs", (F.col("place") - F.col("at")).alias("start"))
            .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes"), F.count_if(F.col("place") == 0).alias("copies"))
            # Inserted words may leave a notice in runs of one pair, so a single vote for it counts until neighbours are merged.
            .withColumn("counts", F.coalesce(F.expr("bit_count(votes) >= if(whole, pairs, 1)"), F.lit(False)))
            .filter("counts or copies > 0"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the notices in its text.

    Returns doc_id, n_words, n_base (places of whole phrases), first_word and
    last_word (the smallest and largest of these places, else null), base_labels,
    labels (all notices; both sorted and joined by commas, empty if there are
    none) and score, the greatest share of any notice that was found. Only A to Z
    are lower-cased. A null text has no words.
    """
    document = ["doc_id", "content", "n_words"]
    votes = stored(_votes(docs), "license_votes")
    # Words put in or left out move the rest of a notice by as many diagonals; words in another order lie further apart.
    beside = Window.partitionBy(*document, "notice").orderBy("start").rangeBetween(0, DRIFT)
    spans = (votes.filter("counts and not whole").withColumn("coverage", F.bit_count(F.bit_or("votes").over(beside)) / F.col("pairs"))
             .filter(F.col("coverage") >= COVERAGE).withColumn("copies", F.lit(0).cast("long")))
    phrase = F.expr("coalesce(counts and whole, false)")
    rest = votes.select(*document, "copies", *[F.when(phrase, F.col(c)).alias(c) for c in ("label", "whole", "start")],
                        F.when(phrase, F.lit(1.0)).alias("coverage"))
    base = F.when(F.col("whole"), F.col("start"))
    return (rest.unionByName(spans.select(rest.columns)).groupBy(*document).agg(
        F.max("copies").cast("int").alias("copies"), F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("whole"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))


def scan_document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices of all documents."""
    return scan_licenses(read_table(spark, source_dir, "documents"))
