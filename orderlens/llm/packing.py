"""Pack documents into training sequences: fix provably good sets first, best-fit what remains."""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import encoder, tokenizer_text
from .tables import bound_batches, materialized, read_raw

CAPACITY = 2048
END_ID = 0
#: A way to fill sequences, as (length, copies) in order, and the number of sequences filled so.
Filling = tuple[tuple[tuple[int, int], ...], int]


class _Lengths:
    """How many pieces of each length are left, with the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.count = Counter({k: v for k, v in counts.items() if v})
        self.order = sorted(self.count)

    def take(self, length: int, copies: int = 1) -> None:
        self.count[length] -= copies
        if not self.count[length]:
            del self.count[length], self.order[bisect_left(self.order, length)]

    def give(self, length: int, copies: int = 1) -> None:
        if not self.count[length]:
            insort(self.order, length)
        self.count[length] += copies

    def largest(self, most: int) -> int:
        """The largest length up to ``most``, or 0."""
        i = bisect_right(self.order, most)
        return self.order[i - 1] if i else 0

    def smallest(self, n: int) -> float:
        """Total of the n smallest pieces; infinite if there are fewer."""
        total = 0
        for length in self.order:
            use = min(n, self.count[length])
            total, n = total + use * length, n - use
            if not n:
                return total
        return float("inf")


def _dominating(left: _Lengths, room: int) -> tuple[int, ...] | None:
    """Pieces that provably fill ``room`` at least as well as any others could, or None if that can't be told.

    Whatever else could stand there must be replaceable, piece by piece, by
    what is chosen: then exchanging the two never needs another sequence.
    """
    first = left.largest(room)
    if not first:
        return ()
    if first == room or left.smallest(2) > room:
        return (first,)
    if left.smallest(3) <= room:
        return None
    left.take(first)
    second = left.largest(room - first)
    left.give(first)
    best, low, high = 0, 0, len(left.order) - 1
    while low <= high:
        a, b = left.order[low], left.order[high]
        if a + b > room or (low == high and left.count[a] < 2):
            high -= 1
        else:
            best, low = max(best, a + b), low + 1
    if first >= best:
        return (first,)
    between = bisect_left(left.order, first) - bisect_right(left.order, second)
    return (first, second) if second and between <= 0 else None


def fix_dominating_sets(counts: dict[int, int], capacity: int) -> tuple[list[Filling], dict[int, int]]:
    """Martello and Toth's reduction: sequences that an optimal packing may contain, and the pieces left over."""
    left, fixed, changed = _Lengths(counts), [], True
    while changed:
        changed = False
        for length in reversed(list(left.order)):
            while left.count[length]:
                left.take(length)
                chosen = _dominating(left, capacity - length)
                left.give(length)
                if chosen is None:
                    break
                need = Counter((length, *chosen))
                times = min(left.count[k] // v for k, v in need.items())
                for k, v in need.items():
                    left.take(k, v * times)
                fixed.append((tuple(need.items()), times))
                changed = True
    return fixed, dict(left.count)


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Longest pieces first, each into the open sequence that it fills best."""
    open_: dict[int, Counter] = defaultdict(Counter)
    rooms: list[int] = []

    def put(room: int, filling: tuple, times: int) -> None:
        if room not in open_:
            insort(rooms, room)
        open_[room][filling] += times

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            i = bisect_left(rooms, length)
            room = rooms[i] if i < len(rooms) else capacity
            each = min(n, room // length)
            filling, there = next(iter(open_[room].items())) if i < len(rooms) else ((), n)
            times = min(there, n // each)
            if i < len(rooms):
                open_[room][filling] -= times
                if not open_[room][filling]:
                    del open_[room][filling]
                if not open_[room]:
                    del open_[room], rooms[i]
            put(room - each * length, (*filling, (length, each)), times)
            n -= each * times
    return [(filling, times) for kinds in open_.values() for filling, times in kinds.items()]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Fillings for all pieces, given how many there are of each length."""
    fixed, rest = fix_dominating_sets(counts, capacity)
    return fixed + best_fit(rest, capacity)


def _cut(content: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py()), np.uint32(END_ID)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], names=names)
    return run


def _place(fillings: list[Filling]):
    """Sequence and offset of the r-th piece of each length."""
    runs, used, sequence = defaultdict(list), Counter(), 0
    for filling, times in fillings:
        offset = 0
        for length, copies in filling:
            runs[length].append((used[length], sequence, copies, offset))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    tables = {length: np.array(rows, dtype=np.int64).T for length, rows in runs.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequences, offsets = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                begin, base, copies, offset = tables[int(length)]
                k = np.searchsorted(begin, ranks[at], side="right") - 1
                nth = ranks[at] - begin[k]
                sequences[at], offsets[at] = base[k] + nth // copies[k], offset[k] + nth % copies[k] * length
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequences), pa.array(offsets)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document (doc_id, text, ...) in sequences of at most ``capacity`` token ids.

    A document is its ids and a closing 0; null texts count as empty.  Longer
    ones are cut from the end into full pieces, so that the first may be
    shorter.  Returns doc_id, piece, start, length, ids_crc32, sequence_id and
    offset for every piece; repeated rows are packed as often as they occur,
    other columns are ignored.  ``tokenizer`` is the content of a tokenizer file.

    Only lengths matter for packing, so the plan is made from the number of
    pieces of each length, which is a table of ``capacity`` rows at any size
    of corpus.  Pieces of one length are then numbered in parallel: each has a
    random bucket, and counts of earlier buckets give a bucket's first number.
    """
    bound_batches(docs)
    pieces = docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long")
    pieces = materialized(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    buckets = max(256, sum(counts.values()) // 50_000)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("here"))
    before = F.sum("here").over(Window.partitionBy("length").orderBy("bucket")) - F.col("here")
    ranked = dealt.withColumn("nth", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row"))) \
        .join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"]) \
        .withColumn("rank", F.col("before") + F.col("nth") - 1)
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        _place(plan_sequences(counts, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement of every stored document in sequences of 2048 ids."""
    return pack_documents(read_raw(spark, data_dir, "documents"), tokenizer_text())
