"""Toxic documents, learnt by weak supervision.

Labelled documents show which words, word beginnings and patterns of writing
stand out in toxic texts.  Some dozens of them become voters.  A generative
model estimates from the votes alone how accurate each voter is and which ones
only repeat each other, and gives each document a probability of being toxic.
A linear classifier learns these probabilities from all the signs, so it also
weighs those that have no vote, and scores whole texts quickly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.bpe import Remembered
from storeline.llm.tables import pass_few_texts, read

#: Labelled documents of each class that the model learns from, signs it weighs, voters, and votes wanted for each toxic document.
SAMPLE = 4000
SIGNS = 1000
VOTERS = 48
VOTES = 3
#: How many times as frequent among toxic documents a sign must be, to be weighed and to vote.
TELLING = 8
PRECISE = 50
BEGINNINGS = (4, 5, 6, 7, 8)
#: Words whose signs a worker remembers before it starts afresh.
REMEMBERED = 100_000

_LETTERS = regex.compile(r"\p{L}+")


def signs(word: str) -> tuple[str, ...]:
    """What a word shows: its letters as a whole, how they begin, and whether it shouts."""
    found = []
    for letters in _LETTERS.findall(word.lower()):
        if len(letters) >= 3:
            found += [letters + " ", *(letters[:n] for n in BEGINNINGS if len(letters) >= n)]
    if "!!" in word:
        found.append("!!")
    if len(word) >= 4 and word.isupper():
        found.append("CAPITALS")
    return tuple(found)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of up to 4,000 documents of each class, the first in the order of a hash."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null")
    parts = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for c in (0, 1)]
    chosen = parts[0].union(parts[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # at most 8,000 short rows


def telling_signs(sample: DataFrame) -> list[str]:
    """The signs that at least three toxic documents show, and few others, most frequent first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Remembered(signs, REMEMBERED)
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic].update({s for w in set((text.as_py() or "").split()) for s in words[w]})
        every = list(seen[0].keys() | seen[1].keys())
        yield pa.record_batch([pa.array(every, pa.string()), *(pa.array([c[s] for s in every], pa.int64()) for c in seen)], ["sign", "clean", "toxic"])

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counts = sample.mapInArrow(run, "sign string, clean long, toxic long").groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = counts.where((F.col("toxic") >= 3) & (F.col("toxic") * sizes.get(0, 0) >= TELLING * (F.col("clean") + 0.5) * sizes.get(1, 0)))
    return [r.sign for r in telling.orderBy(F.desc("toxic"), "clean", "sign").limit(SIGNS).collect()]


def shown_signs(sample: DataFrame, telling: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row for each sampled document with 1 for each sign it shows, and the labels."""
    place = {s: i for i, s in enumerate(telling)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Remembered(lambda w: tuple(place[s] for s in signs(w) if s in place), REMEMBERED)
        for batch in batches:
            shown = [sorted({i for w in (text.as_py() or "").split() for i in words[w]}) for text in batch.column(0)]
            yield pa.record_batch([batch.column(1), pa.array(shown, pa.list_(pa.int32()))], ["toxic", "shown"])

    rows = sample.mapInArrow(run, "toxic int, shown array<int>").collect()
    x = np.zeros((len(rows), len(telling)), np.float32)
    for i, r in enumerate(rows):
        x[i, r.shown] = 1
    return x, np.array([r.toxic for r in rows])


def chosen_voters(telling: list[str], x: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Signs that together give as many toxic documents as possible their three votes.

    A beginning and its continuations are one sign as far as votes go, so only
    one of them is chosen, and signs that clean documents show are left to the
    classifier.
    """
    missing, chosen = np.where(toxic == 1, VOTES, 0), []
    clean = (toxic == 0).astype(np.float32) @ x
    free = clean * max(1, toxic.sum()) * PRECISE <= ((toxic == 1).astype(np.float32) @ x) * max(1, (toxic == 0).sum())
    for _ in range(VOTERS):
        gain = np.where(free, (missing > 0).astype(np.float32) @ x, 0)
        best = int(gain.argmax())
        if gain[best] < max(1, 0.01 * toxic.sum()):
            break
        chosen.append(best)
        name = telling[best]
        free &= np.array([not (s.startswith(name.strip()) or name.startswith(s.strip())) for s in telling])
        missing = missing - ((x[:, best] > 0) & (missing > 0))
    return chosen


def probable_labels(votes: np.ndarray) -> np.ndarray:
    """Each document's probability of being toxic, from the votes alone.

    A voter says toxic or nothing; one more says clean where all are silent.
    Expectation maximisation finds how often each speaks up in either class.
    Voters that agree more than these rates explain share their weight.
    """
    votes = np.column_stack([votes, votes.sum(1) == 0]).astype(float)
    chance = np.where(votes[:, -1] > 0, 0.02, 0.98)
    for _ in range(15):
        rates = [np.clip((c @ votes + 0.05) / (c.sum() + 0.1), 1e-5, 1 - 1e-5) for c in (1 - chance, chance)]
        prior = np.clip(chance.mean(), 0.01, 0.99)
        evidence = np.log(rates[1] / rates[0])
        chance = 1 / (1 + np.exp(-np.clip(votes @ evidence + np.log(prior / (1 - prior)), -30, 30)))
    rest = votes - np.outer(1 - chance, rates[0]) - np.outer(chance, rates[1])
    spread = np.sqrt((rest**2).sum(0)) + 1e-9
    together = np.maximum(rest.T @ rest / np.outer(spread, spread), 0)
    shared = np.maximum((together**2).sum(0), 1)
    return 1 / (1 + np.exp(-np.clip(votes @ (evidence / shared) + np.log(prior / (1 - prior)), -30, 30)))


def linear_classifier(x: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by gradient steps that adapt to each weight."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    weights, mean, square = np.zeros((3, x.shape[1]), np.float32)
    for step in range(1, 401):
        wrong = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - target).astype(np.float32)
        slope = wrong @ x / len(x) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return weights[:-1], float(weights[-1])


class Classifier:
    """Scores texts by the signs that they show."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def column(self, text: Column) -> Column:
        """The score of each text, from 0 to 1.  Null and empty texts show no signs and get the lowest usual score."""
        weights, bias = self.weights, self.bias
        known = Remembered(lambda word: tuple(s for s in signs(word) if s in weights), REMEMBERED)

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            sums = [sum(weights[s] for s in {s for found in filter(None, map(known.__getitem__, (t or "").split())) for s in found}) for t in texts]
            return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + bias, -30, 30))))

        return score(text)


def fitted(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).  Without toxic examples, or signs of them, every text scores near 0."""
    pass_few_texts(docs.sparkSession)
    sample = labelled_sample(docs, labels).persist()
    try:
        telling = telling_signs(sample)
        if not telling:
            return Classifier({}, -30.0)
        x, toxic = shown_signs(sample, telling)
    finally:
        sample.unpersist()
    weights, bias = linear_classifier(x, probable_labels(x[:, chosen_voters(telling, x, toxic)]))
    return Classifier({s: float(w) for s, w in zip(telling, weights)}, bias)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, as a score and a decision."""
    docs = read(spark, root, "documents")
    classifier = fitted(docs, read(spark, root, "labels").where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), classifier.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
