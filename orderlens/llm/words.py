"""Words of UTF-8 texts as 64-bit hashes, computed on whole Arrow buffers.

A word is a run of digits, ASCII letters and non-ASCII characters; A-Z counts
as a-z.  In UTF-8 every byte of a non-ASCII character is 128 or more, so the
rule can be applied to bytes and a column never has to become Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True

_RANDOM = np.random.Generator(np.random.PCG64(20240817))
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15 | 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i < size."""
    up, down = (np.full(size, base, dtype=np.uint64) for base in (BASE, pow(BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _slice_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word; no word spans a position in ``breaks``."""
    low = LOWER[data]
    inside = np.concatenate(([False], IS_WORD[low], [False]))
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    inner = breaks[(breaks > 0) & (breaks < len(data))]
    first[inner] |= inside[1:-1][inner]
    last[inner - 1] |= inside[1:-1][inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    size = SLICE_BYTES
    while size < len(data):
        size *= 2
    up, down = _powers(size)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[low] * up[:len(data)], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words of one text of any length, in bounded working memory."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and IS_WORD[LOWER[data[end - 1]]] and IS_WORD[LOWER[data[end]]]:
            step = data[end:end + SLICE_BYTES]
            gap = np.flatnonzero(~IS_WORD[LOWER[step]])
            end += int(gap[0]) if len(gap) else len(step)
        hashes, starts, ends = _slice_words(data[at:end], np.zeros(0, np.int64))
        parts.append((hashes, starts + at, ends + at))
        at = end
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*parts))


def column_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text of a string column: row, its bytes, hashes, starts and ends of its words.

    Short texts are handled many at a time.  A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        base, chunk = offsets[row], data[offsets[row]:offsets[stop]]
        if stop == row + 1:
            yield row, chunk, *words_of(chunk)
        else:
            edges = offsets[row:stop + 1] - base
            hashes, starts, ends = _slice_words(chunk, edges)
            cuts = np.searchsorted(starts, edges)
            for i in range(stop - row):
                a, b = cuts[i], cuts[i + 1]
                yield row + i, chunk[edges[i]:edges[i + 1]], hashes[a:b], starts[a:b] - edges[i], ends[a:b] - edges[i]
        row = stop
