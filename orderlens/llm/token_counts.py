"""Token counts of documents: pieces are counted once for each distinct pre-token, then summed by frequency."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoding import SPLIT_PATTERN, TextEncoder, encoder, tokenizer_text
from .tables import bound_batches, read_raw

FREQUENT = 300_000
SAMPLE_DOCUMENTS = 5_000
LIMIT = 512


class PreTokens:
    """Splits a text into the parts that a tokenizer handles one by one, special strings included."""

    def __init__(self, content: str):
        self.encode: TextEncoder = encoder(content)
        special = [regex.escape(t["content"]) for t in json.loads(content).get("added_tokens", [])]
        self.special = regex.compile(f"({'|'.join(special)})") if special else None
        self.split = regex.compile(SPLIT_PATTERN).findall

    def of(self, text: str | None) -> list[str]:
        if not text:
            return []
        if not self.encode.splits_alike(text):
            return [text]
        if self.special is None or not self.special.search(text):
            return self.split(text)
        parts = self.special.split(text)
        return [t for i, part in enumerate(parts) for t in ([part] if i % 2 else self.split(part))]


def _sampled_tokens(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = PreTokens(tokenizer).of
        for batch in batches:
            seen = Counter(token for text in batch.column("text") for token in split(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["token", "times"])
    return run


def _frequent_pieces(docs: DataFrame, tokenizer: str, most: int, sample: int) -> dict[str, int]:
    """Number of pieces of the most frequent pre-tokens of about ``sample`` documents."""
    share = min(1.0, sample / max(docs.count(), 1))
    tokens = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < int(share * 1_000_000_000)) \
        .select("text").mapInArrow(_sampled_tokens(tokenizer), "token string, times long")
    top = tokens.groupBy("token").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "token").limit(most)
    ids = encoder(tokenizer).ids
    return {row["token"]: len(ids(row["token"])) for row in top.select("token").toLocalIterator()}


def _frequencies(tokenizer: str, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = PreTokens(tokenizer).of, shared.value
        for batch in batches:
            owners, tokens, amounts, sizes = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                text, pieces = text.as_py(), 0
                for token, times in Counter(split(text)).items():
                    if token in known:
                        pieces += known[token] * times
                    else:
                        owners.append(row)
                        tokens.append(token)
                        amounts.append(times)
                        sizes.append(None)
                owners.append(row)
                tokens.append(None)
                amounts.append(pieces)
                sizes.append(len((text or "").encode()))
            at = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array(tokens, pa.string()),
                 pa.array(amounts, pa.int64()), pa.array(sizes, pa.int64())],
                names=["doc_id", "text_key", "token", "amount", "n_bytes"])
    return run


def _count_once(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, last, pieces = encoder(tokenizer).ids, None, 1
        for batch in batches:
            amounts = batch.column("amount").to_pylist()
            for i, token in enumerate(batch.column("token").to_pylist()):
                if token is not None:
                    if token != last:  # equal pre-tokens follow each other
                        last, pieces = token, len(ids(token))
                    amounts[i] *= pieces
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(amounts, pa.int64()), batch.column("n_bytes")],
                                             names=["doc_id", "text_key", "pieces", "n_bytes"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, frequent: int = FREQUENT, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text, ...).

    ``tokenizer`` is the content of a tokenizer file; null texts count as empty
    and other columns are ignored.  Each document is reduced to how often each
    pre-token occurs in it.  Pre-tokens that are frequent in a sample are looked
    up in a table of at most ``frequent`` entries that every task has; this only
    saves their way through the shuffle.  All others are brought together by
    pre-token, counted once, and summed for their documents.
    """
    bound_batches(docs)
    keyed = docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_pieces(docs, tokenizer, frequent, sample))
    counts = keyed.mapInArrow(_frequencies(tokenizer, shared), "doc_id long, text_key long, token string, amount long, n_bytes long")
    target = F.when(F.col("token").isNull(), F.xxhash64("doc_id", "text_key")).otherwise(F.xxhash64("token"))
    together = counts.repartition(target).sortWithinPartitions("token")
    pieces = together.mapInArrow(_count_once(tokenizer), "doc_id long, text_key long, pieces long, n_bytes long")
    # Rows that repeat doc_id and text were summed together: n_bytes has one value for each of them.
    sums = pieces.groupBy("doc_id", "text_key").agg(F.sum("pieces").alias("pieces"), F.max("n_bytes").alias("n_bytes"), F.count("n_bytes").alias("copies"))
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))) \
        .select("doc_id", "n_bytes", F.expr("pieces div copies").alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every stored document."""
    return count_tokens(read_raw(spark, data_dir, "documents"), tokenizer_text())
