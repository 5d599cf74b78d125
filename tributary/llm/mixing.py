"""Mixing sources to target weights by systematic sampling.

Every source gets a target in words. A document's expected copies are its
source's target over its source's size; running them up within the source from
one random offset, a document is emitted once for each whole number crossed.
Each source so lands within about one document of its target, with documents
ordered by size, and no document is taken more often than its expectation
rounded up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.keys import KEYS, keyed
from tributary.llm.prefix import null_safe_join, running_total
from tributary.tables import read_table

#: What separates words: the space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Targets of sources, from one row per source (``source``, ``source_size``).

    Sources in order of code points, null last, take ``weights`` in turn, and
    share ``share`` times all words by weight. A target stops at ``most`` times
    its source's size; what is left over is shared again among the others. The
    level at which that settles is found in closed form: with sources ordered by
    cap over weight, it is the greatest of what would be left per unit of weight
    if all sources before this one were capped.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = (sizes.withColumn("__n", F.row_number().over(by_name) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (F.col("__n") % len(weights) + 1).cast("int")).cast("double"))
                .withColumn("__cap", F.col("source_size") * F.lit(float(most))))
    by_cap = Window.orderBy(F.col("__cap") / F.col("weight"), "__n")
    capped = F.coalesce(F.sum("__cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    return (weighted.withColumn("__level", (total - capped) / weight_left)
            .withColumn("__level", F.max("__level").over(everything))
            .withColumn("target", F.least("__cap", F.col("__level") * F.col("weight")))
            .select("source", "source_size", "target"))


def sampled_copies(documents: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``source`` and ``size``.

    The order within a source is by size and then by the other columns, so the
    outcome does not depend on partitioning; the offset is drawn from ``seed``
    and the source's name. Rows of size 0 count as documents like any other. A
    source without a word has target 0 and none of its documents is taken.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (source_targets(sizes, **shares)
               .withColumn("__expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(0.0).cast("decimal(20,12)")))
    rows = null_safe_join(documents, targets, ["source"])
    order = ["size", *[c for c in documents.columns if c not in ("source", "size")]]
    placed = running_total(rows, ["source"], order, "__expected", "__before")
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(10**12))
              / F.lit(10**12)).cast("decimal(20,12)")
    crossed = F.floor(F.col("__before") + F.col("__expected") + offset) - F.floor(F.col("__before") + offset)
    return placed.withColumn("copies", crossed.cast("long")).drop("__before", "__expected")


def sized(docs: DataFrame) -> DataFrame:
    """Documents as ``doc_id, source, size``: words in the text, null text having none."""
    return docs.select("doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       *[c for c in KEYS if c in docs.columns])


def mixed_documents(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it was taken.

    Rows equal in id and text are one document given several times: each is
    sampled by itself, and one of them stands for all that were taken. Null ids,
    sources and texts are values like any other. Columns stay as they are.
    """
    rows = keyed(docs)
    taken = (sampled_copies(sized(rows), seed, **shares).groupBy(*KEYS)
             .agg(F.sum("copies").cast("int").alias("__copies")).filter("__copies > 0"))
    return (rows.dropDuplicates(KEYS).join(taken, KEYS)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix at 150 % of all words takes of every document.

    Returns doc_id, size, source_size, target and taken (words, repeats counted).
    """
    rows = sampled_copies(sized(read_table(spark, source_dir, "documents")))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
