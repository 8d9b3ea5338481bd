"""Token ids in seekable zstandard files: readers decompress only the frames of the documents they want.

A file is a row of independent frames, each with the ids of some whole
documents as little-endian unsigned 32-bit integers.  A skippable frame with
the documents' table follows, and at the end, as the seekable format wants it,
a skippable frame with the size and checksum of every frame.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoding import encoder, tokenizer_text
from .tables import bound_batches, materialized, read_raw, scratch_path

END_ID = 0
FRAME_BYTES = 1 << 18
SKIPPABLE_TABLE, SKIPPABLE_SEEK, SEEK_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
DOCUMENT = np.dtype([("doc_id", "<i8"), ("named", "?"), ("frame", "<u4"), ("ids", "<u8")])


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


class TokenFileWriter:
    """Writes documents one after another; only the current frame is held in memory."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes = out, frame_bytes
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.held: list[bytes] = []
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple] = []
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        self.documents.append((doc_id or 0, doc_id is not None, len(self.frames), len(ids)))
        self.held.append(data)
        self.size += len(data)
        if self.size >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        data = b"".join(self.held)
        packed = self.pack.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._end_frame()
        table = self.pack.compress(np.array(self.documents, dtype=DOCUMENT).tobytes())
        self.out.write(struct.pack("<II", SKIPPABLE_TABLE, len(table)) + table)
        self.frames.append((len(table) + 8, 0, 0))
        entries = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, SEEK_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_SEEK, len(entries)) + entries)


def read_token_file(uri: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, ids before it in the file, ids) of the wanted documents, or of all, in the file's order."""
    system, path = _open(uri)
    with system.open_input_file(path) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEK_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        frames = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(count, 3)
        starts = np.concatenate(([0], np.cumsum(frames[:, 0], dtype=np.int64)))
        unpack = zstandard.ZstdDecompressor()
        packed = file.read_at(int(frames[-1, 0]) - 8, int(starts[-2]) + 8)
        documents = np.frombuffer(unpack.decompress(packed), DOCUMENT)
        before = np.concatenate(([0], np.cumsum(documents["ids"], dtype=np.int64)))
        chosen = np.ones(len(documents), bool) if wanted is None else documents["named"] & np.isin(documents["doc_id"], list(wanted))
        opened, first = None, np.searchsorted(documents["frame"], np.arange(count))
        for i in np.flatnonzero(chosen):
            frame = int(documents["frame"][i])
            if frame != opened:
                data = unpack.decompress(file.read_at(int(frames[frame, 0]), int(starts[frame])))
                if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != frames[frame, 2]:
                    raise ValueError(f"{uri}: frame {frame} is damaged")
                ids, opened = np.frombuffer(data, "<u4"), frame
            at = before[i] - before[first[frame]]
            yield int(documents["doc_id"][i]) if documents["named"][i] else None, int(before[i]), ids[at:at + int(documents["ids"][i])]


def _write(content: str, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, total = encoder(content).ids, None, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer is None:  # a retried task writes a file of its own; only the one that a finished task names counts
                    uri = f"{folder}/tokens-{uuid.uuid4().hex}.zst"
                    system, path = _open(uri)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                    writer = TokenFileWriter(out)
                ids = np.append(encode(text.as_py()), np.uint32(END_ID))
                total += len(ids)
                writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [uri], "ids": pa.array([total], pa.int64())})
    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write every document (doc_id, text, ...) to files below ``folder``, a URI that all tasks can write to.

    Documents are in ascending order of doc_id within and across files, each
    followed by id 0; null texts count as empty, documents without doc_id come
    first, and repeated rows are written as often as they occur.  Returns
    (file, ids, part) for each file: its URI, how many ids it holds and its place.
    """
    bound_batches(docs)
    ordered = docs.select("doc_id", "text").withColumn("tie", F.xxhash64("text")) \
        .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    files = ordered.select("doc_id", "text").mapInArrow(_write(tokenizer, folder), "file string, ids long")
    return materialized(files.withColumn("part", F.spark_partition_id()), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files' contents.

    start counts the ids of all documents before it, over all files.
    """
    base, rows = 0, []
    for row in files.orderBy("part").collect():  # one row for each file that a task wrote
        rows.append((row["file"], base))
        base += row["ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("file").to_pylist(), batch.column("base").to_pylist()):
                found = [(doc_id, start + before, len(ids), zlib.crc32(ids.tobytes())) for doc_id, before, ids in read_token_file(uri)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = files.sparkSession.createDataFrame(rows, "file string, base long").repartition(max(1, len(rows)))
    return listed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all stored documents to the cluster's shared folder and describe them as read back."""
    files = write_token_files(read_raw(spark, data_dir, "documents"), tokenizer_text(), scratch_path(spark, "token-files"))
    return read_token_files(files)
