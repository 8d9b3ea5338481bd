"""Near-duplicate texts: a MinHash forest finds candidates, exact Jaccard similarity decides.

Texts are compared as sets of five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .grid import group_links
from .tables import bound_batches, materialized, read_raw, unused_name
from .words import column_words, mix

SHINGLE_WORDS = 5
TREES = 24
DEEPEST = 8
_RANDOM = np.random.Generator(np.random.PCG64(7))
WORD_PLACE = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
HASH_SCALE = _RANDOM.integers(1, 2**63, TREES * DEEPEST, dtype=np.uint64) | np.uint64(1)
HASH_SHIFT = _RANDOM.integers(1, 2**63, TREES * DEEPEST, dtype=np.uint64)
SET_SALT = _RANDOM.integers(1, 2**63, 2, dtype=np.uint64)


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one run of all its words."""
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += mix(words[i:i + count] * WORD_PLACE[i])
    return np.unique(mix(total))


def prefix_depth(similarity: float, recall: float, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """How far the tries' matched prefixes must be shortened for the wanted recall.

    Two sets of the given similarity share a prefix of d hashes in one tree
    with probability similarity**d.  Starting at whole signatures, the prefix
    loses one hash at a time until some tree joins the pair often enough.
    """
    for depth in range(deepest, 1, -1):
        if 1 - (1 - similarity**depth) ** trees >= recall:
            return depth
    return 1


def tree_prefixes(grams: np.ndarray, depth: int) -> np.ndarray:
    """One 64-bit key for each tree: the first ``depth`` minima of the tree's signature."""
    use = np.arange(TREES * DEEPEST).reshape(TREES, DEEPEST)[:, :depth].ravel()
    scale, shift = HASH_SCALE[use], HASH_SHIFT[use]
    lowest = np.full(len(use), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 512):
        np.minimum(lowest, (grams[at:at + 512, None] * scale + shift).min(axis=0), out=lowest)
    places = np.arange(1, depth + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(mix(lowest.reshape(TREES, depth) + places).sum(axis=1, dtype=np.uint64))


def _signatures(depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, keys = [], [], []
            for _, _, words, _, _ in column_words(batch.column("text")):
                grams = shingles(words)
                a, b = (int(mix(grams ^ s).sum(dtype=np.uint64).astype(np.int64)) for s in SET_SALT)
                first.append(a)
                second.append(b if len(grams) else None)
                keys.append(tree_prefixes(grams, depth).astype(np.int64).tobytes() if len(grams) else None)
            longs = [np.frombuffer(k, np.int64).tolist() if k else None for k in keys]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(longs, pa.list_(pa.int64()))],
                names=["doc_id", "set_a", "set_b", "prefixes"])
    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(words).tobytes() for _, _, words, _, _ in column_words(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("family"), batch.column("doc_id"), batch.column("copies"), pa.array(sets, pa.binary())],
                                         names=["family", "node", "weight", "payload"])


def jaccard_at_least(similarity: float, columns: int = 4096):
    """Link test for shingle sets: exact intersection sizes by products of 0/1 matrices."""
    def test(_: dict, left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = ([np.frombuffer(x, np.uint64) for x in side] for side in (left, right))
        size_a, size_b = (np.array([len(x) for x in side]) for side in (a, b))
        shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
        common = np.zeros((len(a), len(b)))
        places = []
        for side in (a, b):
            flat, rows = np.concatenate(side), np.repeat(np.arange(len(side)), [len(x) for x in side])
            at = np.searchsorted(shared, flat)
            known = at < len(shared)
            known[known] = shared[at[known]] == flat[known]
            order = np.argsort(at[known], kind="stable")
            places.append((rows[known][order], at[known][order]))
        for low in range(0, len(shared), columns):
            matrix = []
            for (rows, at), count in zip(places, (len(a), len(b))):
                i, j = np.searchsorted(at, (low, low + columns))
                dense = np.zeros((count, min(columns, len(shared) - low)), np.float32)
                dense[rows[i:j], at[i:j] - low] = 1
                matrix.append(dense)
            common += matrix[0] @ matrix[1].T
        return common >= similarity * (size_a[:, None] + size_b[None, :] - common) - 1e-9
    return test


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """(doc_id, copy_of, n_links, group_id) for every row of ``docs`` (doc_id, text, ...).

    copy_of is the smallest doc_id with the same shingles, n_links the number
    of other documents whose Jaccard similarity reaches the limit, and
    group_id the smallest doc_id that such links reach.  Texts without words
    (null, empty, only signs) and rows without doc_id are linked with nothing
    and are their own group.  Rows that share a doc_id count as versions of
    one document and fall into one group.  Other columns of ``docs`` are
    ignored.

    Documents with the same shingles are one class and go on as one row.
    Each class has a signature in each tree of the forest; classes that share
    a prefix of the depth that ``recall`` demands are joined into families,
    and within a family every pair is compared exactly, in cells.
    """
    bound_batches(docs)
    texts = docs.select("doc_id", "text")
    depth = prefix_depth(similarity, recall)
    signed = materialized(texts.mapInArrow(_signatures(depth), "doc_id long, set_a long, set_b long, prefixes array<long>"), "signatures")
    wordy = signed.where("doc_id is not null and set_b is not null")
    # A class may hold a large share of all rows.  Classes and their links are stored before rows are joined to them,
    # since Spark splits a large key only in joins whose sides come straight from a shuffle.
    classes = materialized(wordy.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("copies")), "text-classes")
    membership = materialized(wordy.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"])
                              .select("doc_id", "copy_of", "copies"), "classes")
    chosen = membership.where("doc_id = copy_of").groupBy("doc_id").agg(F.max("copies").alias("copies"))

    leaves = wordy.join(chosen, "doc_id", "left_semi").select("doc_id", F.posexplode("prefixes").alias("tree", "prefix"))
    lowest = leaves.groupBy("tree", "prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    families = connected_components(leaves.join(lowest, ["tree", "prefix"]), "doc_id", "low") \
        .select(F.col("node").alias("doc_id"), F.col("root").alias("family"))
    candidates = texts.join(families.join(chosen, "doc_id"), "doc_id") \
        .select("doc_id", "text", "family", "copies").mapInArrow(_shingle_sets, "family long, node long, weight long, payload binary")
    links = materialized(group_links(candidates, ["family"], jaccard_at_least(similarity)), "links")

    groups = connected_components(links, "node", "low").select(F.col("node").alias("copy_of"), F.col("root").alias("group_id"))
    counts = links.groupBy(F.col("node").alias("copy_of")).agg(F.sum("links").alias("links"))
    linked = chosen.select(F.col("doc_id").alias("copy_of"), "copies").join(counts, "copy_of", "left").join(groups, "copy_of", "left") \
        .select("copy_of", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group_id", "copy_of").alias("group_id"))
    linked = materialized(linked, "class-links")
    alone = signed.where("doc_id is null or set_b is null") \
        .select("doc_id", F.col("doc_id").alias("copy_of"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("group_id"))
    return membership.join(linked, "copy_of").select("doc_id", "copy_of", "n_links", "group_id").union(alone)


def keep_one_of_each_group(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row of ``docs``, with all its columns, of each group of near-duplicates.

    Rows are told apart by doc_id and text together: different texts that share
    a doc_id, or have none, are compared like any others, and of rows that
    repeat both one stays.  Texts without words have no near-duplicates.
    """
    own = unused_name(docs, "own_id")
    named = docs.withColumn(own, F.xxhash64("doc_id", "text"))
    found = near_duplicates(named.select(F.col(own).alias("doc_id"), "text"), similarity)
    dropped = found.where("doc_id != group_id").select(F.col("doc_id").alias(own)).distinct()
    check = unused_name(docs, "own_check")  # a second hash, so that no row is lost to equal first ones
    kept = named.join(dropped, own, "left_anti").withColumn(check, F.hash("doc_id", "text"))
    return kept.dropDuplicates([own, check]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, number of links and group of every stored document."""
    return near_duplicates(read_raw(spark, data_dir, "documents"))
