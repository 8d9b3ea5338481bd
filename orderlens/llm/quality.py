"""Quality classifier without hand labels: weak labellers vote, their accuracies are estimated, a linear scorer learns the outcome."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import bound_batches, read_raw, rows_where
from .words import LOWER, column_words, mix

FEATURES = 1 << 16
SAMPLE_DOCUMENTS = 4_000
SAMPLE_LENGTH = 20_000
THRESHOLD = 0.3

#: Bytes reduced to their kind: a small and A capital letter (non-ASCII counts as small), 0 digit, signs as they are.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[48:58], SHAPE[65:91], SHAPE[97:123], SHAPE[128:] = 48, 65, 97, 97
SIGN = np.isin(np.arange(256), np.frombuffer(b"#$%&*+<=>@\\^_`{|}~/", np.uint8))

#: Labellers that call a text bad, each with the value from which on it does; below it they have no say.
DEFECTS = {
    "signs": 0.04,           # share of bytes that are signs prose hardly uses
    "capitals": 0.4,         # share of ASCII letters that are capitals
    "exclamations": 0.3,     # exclamation marks for each word
    "cells": 0.15,           # bars and tabs for each word
    "repeated_lines": 0.5,   # share of lines that occurred before
    "stutter": 0.15,         # share of words that repeat the word before, in texts of ten words or more
}
#: The last labeller calls a text good if all these measures stay below these values.
PROSE = (0.01, 0.15, 0.05, 0.02, 0.5, 0.03)
LABELLERS = len(DEFECTS) + 1
#: How often labellers speak up on good and on bad texts, as far as the data don't say otherwise.
EXPECTED = np.array([[0.01] * len(DEFECTS) + [0.9], [0.3] * len(DEFECTS) + [0.1]])


def text_measures(data: np.ndarray, words: np.ndarray) -> list[float]:
    """What the labellers look at, in their order; NaN where a text is too short to tell."""
    if not len(words):
        return [np.nan] * len(DEFECTS)
    kinds = np.bincount(data, minlength=256)
    capitals, small = kinds[65:91].sum(), kinds[97:123].sum()
    lines = data.tobytes().split(b"\n")
    return [
        kinds[SIGN].sum() / len(data),
        capitals / (capitals + small) if capitals + small >= 20 else np.nan,
        kinds[33] / len(words),
        (kinds[124] + kinds[9]) / len(words),
        1 - len(set(lines)) / len(lines) if len(lines) >= 4 else np.nan,
        (words[1:] == words[:-1]).mean() if len(words) >= 10 else np.nan,
    ]


def vote_pattern(measures: list[float]) -> int:
    """Which labellers speak up, as the bits of one number."""
    votes = [x >= limit for x, limit in zip(measures, DEFECTS.values())]  # a missing measure is never reached
    votes.append(all(not x >= limit for x, limit in zip(measures, PROSE)))
    return sum(int(v) << i for i, v in enumerate(votes))


def features(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashed places of a text's words and of its runs of four byte shapes."""
    shape = SHAPE[data].astype(np.uint32)
    runs = shape[:-3] | shape[1:-2] << 8 | shape[2:-1] << 16 | shape[3:] << 24
    return np.concatenate(((runs * np.uint32(2654435761)) >> np.uint32(16), words % np.uint64(FEATURES))).astype(np.int64)


def estimate_accuracies(patterns: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """Probability that a text is good, for each vote pattern, by expectation-maximisation.

    ``patterns`` says how many texts voted so.  Unknown are the share of good
    texts and how often each labeller speaks up on good and on bad ones;
    labellers are taken as independent given the truth.  EXPECTED counts like
    a hundredth of all texts, which also decides which of the two sides is the
    good one.
    """
    if not patterns:
        return {}
    codes, counts = np.array(list(patterns)), np.array(list(patterns.values()), float)
    votes = (codes[:, None] >> np.arange(LABELLERS) & 1).astype(float)
    weight = max(1.0, 0.01 * counts.sum())
    share, rates = np.array([0.8, 0.2]), EXPECTED.copy()
    for _ in range(rounds):
        likely = np.log(share) + votes @ np.log(rates).T + (1 - votes) @ np.log1p(-rates).T
        sides = np.exp(likely - likely.max(axis=1, keepdims=True))
        sides /= sides.sum(axis=1, keepdims=True)
        before, held = share, (sides * counts[:, None]).T
        share = (held.sum(axis=1) + weight * np.array([0.8, 0.2])) / (counts.sum() + weight)
        rates = (held @ votes + weight * EXPECTED) / (held.sum(axis=1, keepdims=True) + weight)
        if np.abs(share - before).max() < 1e-9:
            break
    return dict(zip(codes.tolist(), sides[:, 0].tolist()))


@dataclass
class LinearScorer:
    """Probability that a text is good: a logistic function of the mean weight of its features."""

    weights: np.ndarray
    bias: float

    def score(self, places: np.ndarray) -> float:
        mean = self.weights[places].sum() / len(places) if len(places) else 0.0
        return float(1 / (1 + np.exp(-np.clip(mean + self.bias, -50, 50))))


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, rounds: int = 100, rate: float = 1.0) -> LinearScorer:
    """Fit to the probabilities ``good`` of texts given as (places, how often); both outcomes count alike."""
    weights, bias = np.zeros(FEATURES), 0.0
    if not rows:
        return LinearScorer(weights, bias)
    owner = np.repeat(np.arange(len(rows)), [len(places) for places, _ in rows])
    flat = np.concatenate([places for places, _ in rows]).astype(np.int64)
    value = np.concatenate([times / times.sum() for _, times in rows])
    balance = good / max(good.sum(), 1) + (1 - good) / max((1 - good).sum(), 1)
    balance *= len(rows) / balance.sum()
    moved, moved_bias = np.full(FEATURES, 1e-8), 1e-8
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[flat] * value, len(rows)) + bias, -50, 50)))
        error = (guess - good) * balance
        step = np.bincount(flat, error[owner] * value, FEATURES) + 1e-4 * weights
        moved += step**2
        moved_bias += error.sum() ** 2
        weights -= rate * step / np.sqrt(moved)
        bias -= 0.1 * rate * error.sum() / np.sqrt(moved_bias)
    return LinearScorer(weights, bias)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        patterns = [vote_pattern(text_measures(data, words)) for _, data, words, _, _ in column_words(batch.column("text"))]
        yield pa.RecordBatch.from_pydict({"pattern": pa.array(patterns, pa.int64())})


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, data, words, _, _ in column_words(batch.column("text")):
            places, times = np.unique(features(data, words), return_counts=True)
            rows.append((vote_pattern(text_measures(data, words)), places.astype("<u4").tobytes(), times.astype("<u4").tobytes()))
        kinds = (pa.int64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["pattern", "places", "times"])


def learn_quality(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS, sample_length: int = SAMPLE_LENGTH) -> LinearScorer:
    """A scorer learnt from ``docs`` (doc_id, text, ...) alone.

    The labellers vote on every text, and their accuracies are estimated from
    how often each of the (at most 2**7) vote patterns occurs.  The scorer is
    fitted to about ``sample`` texts, chosen by a hash, with the probabilities
    that their patterns have.  Of texts with more than ``sample_length``
    characters it sees an excerpt of that length, at a place that the hash sets.
    """
    bound_batches(docs)
    texts = docs.select("doc_id", "text")
    patterns = texts.select("text").mapInArrow(_votes, "pattern long").groupBy("pattern").count()
    counts = {row["pattern"]: row["count"] for row in patterns.collect()}
    good = estimate_accuracies(counts)
    share = min(1.0, sample / max(sum(counts.values()), 1))
    random = F.pmod(F.xxhash64("text"), F.lit(1_000_000_007))
    start = F.pmod(random, F.greatest(F.length("text") - sample_length, F.lit(0)) + 1).cast("int") + 1
    chosen = texts.where(random < int(share * 1_000_000_007) + 1) \
        .select(F.substr("text", start, F.lit(sample_length)).alias("text")).dropDuplicates(["text"])
    rows, labels = [], []
    for row in chosen.mapInArrow(_sample_features, "pattern long, places binary, times binary").toLocalIterator():
        if row["pattern"] and len(row["places"]):  # where no labeller speaks up there is nothing to learn
            rows.append((np.frombuffer(row["places"], "<u4"), np.frombuffer(row["times"], "<u4")))
            labels.append(good.get(row["pattern"], 0.5))
    return fit_scorer(rows, np.array(labels))


def score_quality(docs: DataFrame, scorer: LinearScorer, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, rejected) for every row of ``docs`` (doc_id, text, ...).

    score is the probability that the text is good; below ``threshold`` it is
    rejected.  Null texts and texts without a word have score 0 and are
    rejected.  Other columns are ignored.
    """
    scores = _scores(docs, scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scores()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(batch.column("text")), pa.float64())], names=["doc_id", "score"])

    bound_batches(docs)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double").withColumn("rejected", F.col("score") < threshold)


def _scores(docs: DataFrame, scorer: LinearScorer):
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    return lambda: lambda texts: [shared.value.score(features(data, words)) if len(words) else 0.0 for _, data, words, _, _ in column_words(texts)]


def keep_good(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all columns, that a scorer learnt from them doesn't reject; null and wordless texts go."""
    scores = _scores(docs, learn_quality(docs))

    def make_test():
        score = scores()
        return lambda texts: [x >= threshold for x in score(texts)]

    return rows_where(docs, make_test)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every stored document."""
    docs = read_raw(spark, data_dir, "documents")
    return score_quality(docs, learn_quality(docs))
