"""Importance resampling: draws the documents whose words look most like those of a target set.

Words and word runs fall into a fixed number of buckets.  A document's weight
is the mean logarithm of how much more frequent its buckets are in the target
than in all documents; random noise added to the weights turns taking the
greatest into a draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import rank_distributed
from .tables import bound_batches, materialized, read_raw

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

#: Lower-cases A-Z; a zero byte in a text becomes a space, because it separates texts here.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\0", b"abcdefghijklmnopqrstuvwxyz ")
WORD_OR_END = re.compile(rb"([0-9a-z\x80-\xff]+)|\0")


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and for all runs of 1 to ``longest`` words their text's number and bucket.

    All texts are joined, with a zero byte between them, and searched at once.
    Runs that reach over such a separator are left out.
    """
    joined = b"\0".join([(text or b"").translate(PLAIN) for text in texts.cast(pa.binary()).to_pylist()])
    found = WORD_OR_END.findall(joined)  # a separator gives an empty entry
    is_word = np.fromiter(map(len, found), np.int64, len(found)) > 0
    text_of = np.searchsorted(np.flatnonzero(~is_word), np.arange(len(found)))
    at = np.flatnonzero(is_word)
    sums = np.fromiter(map(zlib.crc32, found), np.uint32, len(found))[at]
    owners, places = [text_of[at]], [sums % buckets]
    for more in range(1, longest):
        inside = at + more < len(found)
        inside[inside] &= text_of[at[inside]] == text_of[at[inside] + more]
        inside[inside] &= is_word[at[inside] + more]
        at, sums = at[inside], sums[inside]
        sums = np.fromiter((zlib.crc32(b" " + found[i], s) for i, s in zip((at + more).tolist(), sums.tolist())), np.uint32, len(at))
        owners.append(text_of[at])
        places.append(sums % buckets)
    return np.bincount(owners[0], minlength=len(texts)), np.concatenate(owners), np.concatenate(places)


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(run_buckets(batch.column("text"), longest, buckets)[2], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array(total[filled], pa.int64())], names=["bucket", "runs"])

    bound_batches(texts)
    counts = np.zeros(buckets, np.int64)
    rows = texts.select("text").mapInArrow(run, "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    for bucket, runs in rows.toLocalIterator():  # one row for each bucket
        counts[bucket] = runs
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in all texts."""
    size, all_runs, target_runs = len(counts), float(counts.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_runs + size) / ((s + 1) * (target_runs + size))))
                     for s, t in zip(counts.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def _noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel-distributed number that depends on seed and doc_id alone."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8]
    return math.floor(-1000 * math.log(-math.log((int(digits, 16) + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED, least_words: int = LEAST_WORDS,
             longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text, ...) with at least ``least_words`` words.

    Returns every row's doc_id, n_features (word runs), weight, score and, for
    drawn ones, rank from 1 on by score, equal scores by doc_id.  ``target``
    needs a column text.  Null, empty and wordless texts have weight 0 and are
    only drawn if ``least_words`` is 0; repeated rows count and compete one by
    one; an empty target favours no text but frequent words' absence; other
    columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, owners, places = run_buckets(batch.column("text"), longest, buckets)
            features = np.bincount(owners, minlength=len(batch))
            sums = np.bincount(owners, weights=gains[places], minlength=len(batch)).astype(np.int64)
            weights = sums // np.maximum(features, 1)
            noise = np.array([_noise(seed, i) for i in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (features, weights, weights + noise, n_words))],
                                             names=["doc_id", "n_features", "weight", "score", "n_words"])

    bound_batches(docs)
    scored = materialized(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_features long, weight long, score long, n_words long"), "importance-scores")
    able = F.col("n_words") >= least_words
    drawn = scored.where(able).count() * percent // 100
    ranked = rank_distributed(scored.where(able).withColumn("behind", -F.col("score")), ["behind"], "doc_id", "rank")
    result = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))) \
        .unionByName(scored.where(~able), allowMissingColumns=True)
    return result.select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the stored documents, drawn for their likeness to the benchmark's texts."""
    return resample(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark"))
