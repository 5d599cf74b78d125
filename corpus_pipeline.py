"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, as written to Parquet,
and ``run`` applies them in order. All but the last keep the columns of
``documents``; ``source_dir`` holds the tables that a stage needs besides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import line_dedup, mixing, near_duplicates, packing, toxicity
from tributary.llm.store import stored
from tributary.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model takes for clean. It learns from the labels of documents among these."""
    model = toxicity.learn_toxicity(docs, read_table(spark, source_dir, "labels"))
    return toxicity.with_toxicity(docs, model, "__toxicity").filter("__toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that stand in earlier ones; documents of which nothing is left go."""
    cleaned = line_dedup.without_repeated_lines(docs, "__n_lines", "__n_removed")
    left = cleaned.filter((F.col("__n_removed") == 0) | (F.trim("text") != ""))
    return left.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack_corpus(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
