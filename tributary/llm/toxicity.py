"""Toxicity scores learned by weak supervision.

Many crude voters, words and word beginnings that labelled toxic documents share,
say "toxic" or nothing. A generative model estimates from their votes alone how
often each speaks up on toxic and on clean documents and how far they echo each
other, and from that the probability that each sampled document is toxic. A linear
classifier learns these posterior labels and scores the whole corpus.

Given labels serve to find the voters, on a bounded sample, and to tell which of
the kinds of documents that the votes set apart is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.store import stored
from tributary.tables import read_table

#: Most labelled documents that voters and classifier are learned from.
SAMPLE_ROWS = 10_000
#: Most voters; those that tell the classes apart best are taken.
VOTERS = 400
#: Correlation from which voters are taken to repeat each other.
ECHO = 0.95
#: How often voters are taken to be right beforehand, and how much that counts beside what they say.
PRIOR_ACCURACY, PRIOR_WEIGHT = 0.9, 0.05
#: One part in so many of all documents is held out from learning.
FOLDS = 5
#: Lengths of the word beginnings that may vote.
PREFIXES = range(3, 8)
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the terms that a document may have.

    A term is a word, or the beginning of one followed by ``*``, or by ``**`` if at
    least two different words begin that way.
    """

    weights: dict[str, float]
    bias: float


def word_terms(word: str) -> list[str]:
    return [word, *[word[:n] + "*" for n in PREFIXES if len(word) >= n]]


def text_terms(text: str | None) -> set[str]:
    counts = Counter(t for w in set(_WORD.findall((text or "").lower())) for t in word_terms(w))
    return {*counts, *[t + "*" for t, n in counts.items() if n > 1]}


def held_out(doc_id="doc_id"):
    """Whether a document is kept out of learning, by a checksum of its id. A null id is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts and labels (``text, toxic``) to learn from: at most ``rows``, drawn by a hash of their ids."""
    wanted = labels.filter(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def _informative_terms(sample: DataFrame, voters: int) -> list[str]:
    """Terms that more toxic documents have than chance explains, by the likelihood ratio of their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[int(toxic > 0)].update(text_terms(text))
            terms = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                              "toxic": pa.array([counts[1][t] for t in terms], pa.int64()),
                                              "clean": pa.array([counts[0][t] for t in terms], pa.int64())})

    sizes = sample.agg(F.count_if(F.col("toxic") > 0).alias("toxic"), F.count("*").alias("all")).first()
    share = sizes["toxic"] / max(sizes["all"], 1)
    if not 0 < share < 1:
        return []
    counted = (sample.mapInArrow(count, "term string, toxic long, clean long").groupBy("term")
               .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    both = F.col("toxic") + F.col("clean")
    gain = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * share))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0.0))
    rated = counted.filter((F.col("toxic") >= 3) & (F.col("toxic") > F.col("clean"))).withColumn("gain", gain)
    best = rated.orderBy(F.desc("gain"), "term").limit(voters).collect()
    # The more terms occur often enough, the more of them look telling by chance.
    least = 2 * np.log(max(counted.filter(both >= 3).count(), 2))
    return [r["term"] for r in best if r["gain"] >= least]


def _votes(sample: DataFrame, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which sampled document has which term, and their labels; at most as many rows as the sample's bound."""
    number = {t: n for n, t in enumerate(terms)}

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(number[t] for t in text_terms(text) if t in number) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column("toxic").cast(pa.int32())], ["found", "toxic"])

    rows = sample.mapInArrow(look, "found array<int>, toxic int").collect()
    votes = np.zeros((len(rows), len(terms)), np.float32)
    for n, row in enumerate(rows):
        votes[n, row["found"]] = 1
    return votes, np.array([row["toxic"] > 0 for row in rows])


def posteriors_from_votes(votes: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each document belongs to a hidden kind, judged by who speaks up on it and who doesn't.

    A voter's accuracy is the share of the kind among the documents on which it speaks
    up. Expectation maximisation starts from the guess that a document is the likelier
    of the kind the more voters speak up, and goes on until accuracies and posteriors
    agree; voters are taken to be better than chance by a weak prior. Those that nearly
    always speak up together count as one: each one's evidence is divided by the sum of
    its correlations.
    """
    centred = votes - votes.mean(axis=0)
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    echo = np.clip(centred.T @ centred / np.outer(spread, spread), 0, 1)
    echo[echo < ECHO] = 0
    np.fill_diagonal(echo, 1)
    weight = 1 / echo.sum(axis=1)
    times = votes.sum(axis=0)
    member = 1 - np.exp(-2 * (votes @ weight))
    for _ in range(rounds):
        share = np.clip(member.mean(), 1e-3, 1 - 1e-3)
        accuracy = (member @ votes + PRIOR_WEIGHT * times * PRIOR_ACCURACY + share / 2) / (times * (1 + PRIOR_WEIGHT) + 0.5)
        inside = np.clip(accuracy * times / (len(votes) * share), 1e-4, 0.99)
        outside = np.clip((1 - accuracy) * times / (len(votes) * (1 - share)), 1e-6, 0.99)
        spoken, silent = weight * np.log(inside / outside), weight * np.log((1 - inside) / (1 - outside))
        odds = np.log(share / (1 - share)) + votes @ (spoken - silent) + silent.sum()
        now = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        moved, member = np.abs(now - member).max(), now
        if moved < 1e-4:
            break
    return member


def label_posteriors(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Probability that each document is toxic.

    Insults of one language say nothing about another, so toxic documents may be of
    several kinds. The votes alone tell the kinds apart, one after the other, each among
    the documents that the earlier ones left. Given labels only say which kinds are
    toxic: those with at least half of their documents labelled so.
    """
    toxic, left = np.zeros(len(votes)), np.arange(len(votes))
    while votes[left].any():
        heard = votes[left]
        member = posteriors_from_votes(heard[:, heard.any(axis=0)])
        found = member >= 0.5
        if not found.any():
            break
        if labels[left[found]].mean() >= 0.5:
            toxic[left] = np.maximum(toxic[left], member)
        left = left[~found]
    return toxic


def _linear_fit(features: np.ndarray, targets: np.ndarray, penalty: float = 1e-4, steps: int = 1000) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # power iteration for the step size
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v) + 1e-12
    step = 1 / (0.25 * np.linalg.norm(x @ v) ** 2 / len(x) + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for n in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        moved = ahead - step * (x.T @ (p - targets).astype(np.float32) / len(x) + penalty * np.append(ahead[:-1], 0))
        ahead = (moved + n / (n + 3) * (moved - w)).astype(np.float32)
        w = moved
    return w[:-1], float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, voters: int = VOTERS) -> ToxicityModel:
    """Learn a model from labels (``doc_id, toxic``) of documents that aren't held out.

    With no labels, with one class only or with no term that tells the classes
    apart, the model scores every document with the share of toxic labels.
    """
    sample = stored(labelled_sample(docs, labels, rows), "toxicity_sample")
    terms = _informative_terms(sample, voters)
    if not terms:
        share = sample.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0] or 0.0
        share = min(max(share, 0.01), 0.99)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    votes, given = _votes(sample, terms)
    weights, bias = _linear_fit(votes, label_posteriors(votes, given))
    return ToxicityModel(dict(zip(terms, weights.tolist())), bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, out: str = "toxicity") -> DataFrame:
    """Add the probability that a document's whole text is toxic; null and empty texts get that of no term."""
    weights, bias = model.weights, model.bias

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[str, ...]] = {}
        odds = np.empty(len(texts))
        for n, text in enumerate(texts):
            found: list[str] = []
            for word in set(_WORD.findall(text.lower())) if text else ():
                terms = known.get(word)
                if terms is None:
                    terms = known[word] = tuple(t for t in word_terms(word) if t in weights or t + "*" in weights)
                found += terms
            odds[n] = bias
            for term, times in sorted(Counter(found).items()):
                odds[n] += weights.get(term, 0.0) + (weights.get(term + "*", 0.0) if times > 1 else 0.0)
            if len(known) > 300_000:  # what is remembered about words has a bound, too
                known.clear()
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -700, 700))))

    return docs.withColumn(out, score("text"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Null and empty texts get the score of a text without any telling word, repeated rows one score each,
    and a null doc_id is held out. A null label counts as none; of repeated labels the highest counts.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, source_dir, "labels"))
    scored = with_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
