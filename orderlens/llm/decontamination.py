"""Benchmark decontamination: a Wu-Manber search for the word windows of test items in documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import bound_batches, materialized, read_raw, rows_where, unused_name
from .words import LOWER, column_words, mix

WINDOW_WORDS = 13
PASS_BYTES = 4_000_000
PAIR = np.uint64(0xA24BAED4963EE407)


def _text(data: np.ndarray, start: int, end: int) -> bytes:
    return LOWER[data[start:end]].tobytes()


def _blocks(words: np.ndarray, size: int) -> list[int]:
    """A hash for each run of ``size`` (1 or 2) words."""
    return (words if size == 1 else mix(words[:-1] * PAIR + words[1:])).tolist()


class WindowSearch:
    """Finds all occurrences of equally long word windows.

    ``shift`` tells for the block of words under the search position how far
    the nearest window end is; unknown blocks allow the longest jump.  At a
    possible end, the windows with that last block and the right first block
    are compared word by word.
    """

    def __init__(self, width: int):
        self.width, self.block = width, min(2, width)
        self.longest = width - self.block + 1
        self.shift: dict[int, int] = {}
        self.ends: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(dict))

    def add(self, item, data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """All windows of one item."""
        blocks = _blocks(words, self.block)
        last = self.width - self.block
        for i, block in enumerate(blocks):
            self.shift[block] = min(self.shift.get(block, self.longest), max(0, last - i))
            if i >= last:
                first = i - last
                text = b" ".join(_text(data, s, e) for s, e in zip(starts[first:first + self.width], ends[first:first + self.width]))
                self.ends[block][blocks[first]].setdefault(text, set()).add(item)

    def find(self, data: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, set]]:
        """(first word, items) of every occurrence."""
        if len(words) < self.width:
            return
        blocks, last = _blocks(words, self.block), self.width - self.block
        shift, longest, i = self.shift, self.longest, last
        while i < len(blocks):
            step = shift.get(blocks[i], longest)
            if step:
                i += step
                continue
            first = i - last
            windows = self.ends[blocks[i]].get(blocks[first]) if blocks[i] in self.ends else None
            if windows:
                text = b" ".join(_text(data, s, e) for s, e in zip(starts[first:first + self.width], ends[first:first + self.width]))
                if text in windows:
                    yield first, windows[text]
            i += 1


def _searches(items: list[tuple], width: int) -> list[WindowSearch]:
    found: dict[int, WindowSearch] = {}
    for row, data, words, starts, ends in column_words(pa.array([text for _, text in items], pa.string())):
        if len(words):
            size = min(width, len(words))
            found.setdefault(size, WindowSearch(size)).add(items[row][0], data, words, starts, ends)
    return list(found.values())


def _scan(items: list[tuple], width: int, keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = _searches(items, width)
        for batch in batches:
            earlier_runs, earlier_items = batch.column("runs").to_pylist(), batch.column("items").to_pylist()
            counts, runs, names = [], [], []
            for row, data, words, starts, ends in column_words(batch.column("text")):
                spans, seen = set(earlier_runs[row] or ()), set(earlier_items[row] or ())
                for search in searches:
                    for first, owners in search.find(data, words, starts, ends):
                        spans.add(first << 8 | search.width)
                        seen |= owners
                counts.append(len(words))
                runs.append(sorted(spans))
                names.append(sorted(x for x in seen if x is not None))
            columns = {"doc_id": batch.column("doc_id")} | ({"text": batch.column("text")} if keep_text else {})
            columns |= {"n_words": pa.array(counts, pa.int64()), "runs": pa.array(runs, pa.list_(pa.int64())),
                        "items": pa.array(names, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits, digests = [], []
        for total, runs, items in zip(*(batch.column(c).to_pylist() for c in ("n_words", "runs", "items"))):
            hit = np.zeros(total if runs else 0, bool)
            for run in runs:
                hit[run >> 8:(run >> 8) + (run & 255)] = True
            hits.append(int(hit.sum()))
            digests.append(hashlib.sha256(",".join(items).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(hits, pa.int64()),
                                          batch.column("items"), pa.array(digests)],
                                         names=["doc_id", "n_words", "n_hit", "items", "items_sha256"])


def _item_parts(benchmark: DataFrame, pass_bytes: int) -> list[DataFrame]:
    """The items (item_id, text) in parts of about ``pass_bytes`` bytes of text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-volume // pass_bytes))
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).distinct() for number in range(passes)]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """How much of each document (doc_id, text, ...) repeats test items (item_id, text, ...).

    Returns for every row doc_id, n_words, n_hit (words inside an occurrence
    of a window), items (ids found, as sorted text), items_sha256, n_items and
    contaminated (a twentieth of the words or more are hit).  A window is
    ``width`` (255 at most) consecutive words of an item; a shorter item is one
    window.  Null and empty texts have no words; an item without id counts for
    n_hit only; other columns are ignored.

    The items' texts are sent to all tasks, ``pass_bytes`` of them at a time;
    a larger benchmark takes several passes over the documents.
    """
    bound_batches(docs)
    parts = _item_parts(benchmark, pass_bytes)
    state = docs.select("doc_id", "text", F.lit(None).cast("array<long>").alias("runs"), F.lit(None).cast("array<string>").alias("items"))
    for part in parts:
        more = part is not parts[-1]
        schema = "doc_id long, " + "text string, " * more + "n_words long, runs array<long>, items array<string>"
        state = state.mapInArrow(_scan([tuple(r) for r in part.toLocalIterator()], width, more), schema)
        if more:
            state = materialized(state, "benchmark-pass")
    hits = state.mapInArrow(_summarise, "doc_id long, n_words long, n_hit long, items array<string>, items_sha256 string")
    return hits.withColumn("n_items", F.size("items").cast("long")) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The rows of ``docs``, with all their columns, that aren't contaminated, each judged by its own text, whatever its doc_id."""
    parts = _item_parts(benchmark, pass_bytes)
    if len(parts) > 1:  # hits of several passes must be added up, which takes rows that can be found again
        row = unused_name(docs, "row_number")
        numbered = materialized(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
        hits = benchmark_hits(numbered.select(F.col(row).alias("doc_id"), "text"), benchmark, width, pass_bytes)
        return numbered.join(hits.where("contaminated").select(F.col("doc_id").alias(row)), row, "left_anti").select(*docs.columns)
    items = [tuple(r) for r in parts[0].toLocalIterator()]

    def make_test():
        searches = _searches(items, width)

        def clean(words: np.ndarray, *place: np.ndarray) -> bool:
            hit = np.zeros(len(words), bool)
            for search in searches:
                for first, _ in search.find(place[0], words, *place[1:]):
                    hit[first:first + search.width] = True
            return not hit.any() or 20 * int(hit.sum()) < len(words)

        return lambda texts: [clean(words, data, starts, ends) for _, data, words, starts, ends in column_words(texts)]

    return rows_where(docs, make_test)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits of every stored document."""
    hits = benchmark_hits(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
