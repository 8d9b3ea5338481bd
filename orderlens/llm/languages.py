"""Language identification by compression: the language whose text helps most to compress a document wins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import bound_batches, read_raw, rows_where

UNKNOWN = "und"
BLOCK = 4096
SAMPLE_DOCUMENTS = 100
EXCERPT = 400
LEVEL = 9
MARGIN = 0.002
#: Dictionaries are cut to the shortest one's size, but not below this.
SHORTEST = 16_384
#: ASCII signs and digits say nothing about a language; they become spaces.
SIGNS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def plain(text: str) -> bytes:
    """Lower-case words with single spaces around them."""
    return b" " + b" ".join(text.lower().encode().translate(SIGNS).split()) + b" "


def language_dictionaries(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, excerpt: int = EXCERPT) -> dict[str, bytes]:
    """Raw dictionary content for each language of ``labelled`` (doc_id, text, lang).

    Takes a bounded sample: about ``documents`` texts of each language, chosen
    by a hash of their ids, and of each an excerpt of ``excerpt`` characters at
    a place that the hash sets too.  Rows without text or language are left out.
    """
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null and text rlike '\\\\p{L}'")
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows_here"))
    random = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000_007))
    start = F.pmod(random, F.greatest(F.length("text") - excerpt, F.lit(1))).cast("int") + 1
    chosen = known.join(F.broadcast(sizes), "lang").where(random * F.col("rows_here") < F.lit(documents * 1_000_000_007)) \
        .select("lang", F.substr("text", start, F.lit(excerpt)).alias("text")).distinct()
    texts = defaultdict(list)
    for row in chosen.orderBy("lang", "text").toLocalIterator():
        texts[row["lang"]].append(row["text"])
    contents = {lang: plain(" ".join(parts)) for lang, parts in texts.items()}
    size = max(SHORTEST, min(map(len, contents.values()), default=0))  # far matches cost more, so a long one would be at a disadvantage
    return {lang: content[:size] for lang, content in contents.items()}


def _predictor(dictionaries: dict[str, bytes], block: int):
    """A function from a column of texts to (language, score, what one byte adds to the score) of each."""
    packers = {}
    for lang, content in sorted(dictionaries.items()):
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        packers[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False).compress

    def predict(text: str) -> tuple[str, float, float]:
        data = plain(text)
        blocks = [data[i:i + block] for i in range(0, len(data), block)]
        sizes = sorted((sum(len(pack(b)) for b in blocks), lang) for lang, pack in packers.items())
        return (sizes[0][1], 1 - sizes[0][0] / sizes[1][0], 1 / sizes[1][0]) if len(sizes) > 1 else (sizes[0][1], 1.0, 0.0)

    return lambda texts: [predict(text.as_py()) if lettered and packers else (UNKNOWN, 0.0, 0.0)
                          for lettered, text in zip(pc.match_substring_regex(texts, r"\pL").to_pylist(), texts)]


def _rejects(name: str, score: float, step: float, margin: float) -> bool:
    return name == UNKNOWN or score < margin and step <= margin


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], block: int = BLOCK, margin: float = MARGIN) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs`` (doc_id, text, ...).

    The words of the whole text are compressed in blocks, once with each language's
    dictionary; the smallest total wins, and of equals the first by name.
    score is how much smaller it is than the next one, from 0 to 1.  A text is
    rejected when that margin is too narrow.  Texts so short that one byte is
    more than the margin often tie; they are kept if they have a letter.  Null texts and texts without a
    letter are ``und`` with score 0 and rejected; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = _predictor(dictionaries, block)
        for batch in batches:
            found = predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _, _ in found], pa.string()), pa.array([s for _, s, _ in found], pa.float64()),
                 pa.array([_rejects(*f, margin) for f in found], pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    bound_batches(docs)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, labelled: DataFrame, block: int = BLOCK, margin: float = MARGIN) -> DataFrame:
    """The rows of ``docs``, with all columns, whose language can be told or that are too short to tell.

    Null texts and texts without a letter go.  Dictionaries come from ``labelled``.
    """
    dictionaries = language_dictionaries(labelled)

    def make_test():
        predict = _predictor(dictionaries, block)
        return lambda texts: [not _rejects(*f, margin) for f in predict(texts)]

    return rows_where(docs, make_test)


def held_out() -> F.Column:
    """A quarter of all documents, by a checksum of their id, that no dictionary is taken from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document, learnt from those not held out."""
    docs = read_raw(spark, data_dir, "documents")
    found = identify_languages(docs, language_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
