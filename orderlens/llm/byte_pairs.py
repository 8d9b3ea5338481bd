"""Byte-pair ids of texts from a table of ranks, where each id's text begins, and the way back.

The table lists tokens as bytes, while the encoding library works on text.  So
every byte is written as a character of its own on the way in, and decoding
reverses that table.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from .encoding import SPLIT_PATTERN, tokenizer_text
from .tables import bound_batches, read_raw

RANKS = "byte_bpe_50k.tiktoken"
#: Texts are split this many characters at a time, and this many different parts are remembered.
SPAN, REMEMBERED, LONGEST = 1 << 18, 1 << 18, 64


def byte_characters() -> list[str]:
    """The character that stands for each byte: visible ones for themselves, the rest from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class _KnownParts(dict):
    """Ids of the parts met so far; forgets them all when there are too many."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> list[int]:
        ids = self.encode(part)
        if len(part) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


class BytePairs:
    """Encodes and decodes with the tokens of a rank file (lines of a token in base64 and its rank)."""

    def __init__(self, content: str):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}
        characters = byte_characters()
        names = {token: "".join(characters[b] for b in token) for token in ranks}
        # Any two tokens that together are a token may be merged, the lowest rank first.
        merges = sorted((rank, ranks[token[:i]], names[token[:i]], names[token[i:]]) for token, rank in ranks.items()
                        for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        vocabulary = {names[token]: rank for token, rank in ranks.items()}
        self.library = Tokenizer(models.BPE(vocab=vocabulary, merges=[m[2:] for m in merges], ignore_merges=True))
        self.library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        byte_of = {c: b for b, c in enumerate(characters)}
        self.bytes_of = {rank: bytes(byte_of[c] for c in name) for name, rank in self.library.get_vocab().items()}
        self.known = _KnownParts(self._library_ids)
        self.split = regex.compile(SPLIT_PATTERN)
        self.between_words = regex.compile(r"(?<=\w)\s(?=\w)")
        self.alike: set[str] = set()
        self.unlike: set[str] = set()

    def _library_ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids

    def _splits_alike(self, text: str) -> bool:
        """Whether the library splits at each character of ``text`` as ``split`` does (their Unicode tables differ in age)."""
        for char in set(text) - self.alike - self.unlike:
            probe = f"a{char}1{char}!{char} {char}|"
            same = [m.span() for m in self.split.finditer(probe)] == [s for _, s in self.library.pre_tokenizer.pre_tokenize_str(probe)]
            (self.alike if same else self.unlike).add(char)
        return not self.unlike or self.unlike.isdisjoint(text)

    def _sections(self, text: str) -> Iterator[str]:
        """A long text in sections that end where a part ends in any case: before a single space between two words."""
        at = 0
        while at < len(text):
            cut = self.between_words.search(text, at + SPAN) if len(text) - at > SPAN else None
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers; none for null."""
        found = []
        for section in self._sections(text or ""):
            ids = chain.from_iterable(map(self.known.__getitem__, self.split.findall(section))) \
                if self._splits_alike(section) else self._library_ids(section)
            found.append(np.fromiter(ids, np.uint32))
        return np.concatenate(found) if found else np.zeros(0, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ids; those that the table doesn't have, such as end marks, stand for none."""
        of = self.bytes_of
        return b"".join([of.get(i, b"") for i in ids.tolist()])

    def starts(self, ids: np.ndarray) -> np.ndarray:
        """For each id the number of the character that its bytes begin in; characters may be split over ids."""
        data = np.frombuffer(self.decode(ids), np.uint8)
        sizes = np.array([len(self.bytes_of.get(i, b"")) for i in ids.tolist()], np.int64)
        begun = np.concatenate((np.cumsum((data & 0xC0) != 0x80), [0])) - 1
        begun[-1] = begun[-2] + 1 if len(data) else 0
        return begun[np.cumsum(sizes) - sizes]


@lru_cache(maxsize=2)
def byte_pairs(content: str) -> BytePairs:
    """The encoder of a rank file's content, built once in each Python process."""
    return BytePairs(content)


def encode_texts(docs: DataFrame, ranks: str, with_starts: bool = False) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text, ...), and on request where each id begins.

    ``ranks`` is the content of a rank file.  ``ids`` is binary: unsigned
    32-bit integers, lowest byte first, without added tokens.  ``starts``
    numbers, from 0, the character in which each id's bytes begin.  Null and
    empty texts have no ids, repeated rows stay, other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_pairs(ranks)
        for batch in batches:
            ids = [table.encode(text.as_py()) for text in batch.column("text")]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())}
            if with_starts:
                columns["starts"] = pa.array([table.starts(i) for i in ids], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    bound_batches(docs)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary" + ", starts array<long>" * with_starts)


def decode_ids(encoded: DataFrame, ranks: str, with_text: bool = False) -> DataFrame:
    """``encoded`` (ids as of ``encode_texts``, ...) with their bytes as ``decoded``, and on request as ``text``.

    A row may hold any stretch of a document's ids.  Where one begins or ends
    inside a character, ``decoded`` has that character's bytes and ``text`` the
    replacement character.  Null ids give null; columns of these two names are replaced.
    """
    added = {"decoded": pa.binary()} | ({"text": pa.string()} if with_text else {})
    kept = encoded.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_pairs(ranks)
        for batch in batches:
            found = [None if ids is None else table.decode(np.frombuffer(ids, "<u4")) for ids in batch.column("ids").to_pylist()]
            batch = batch.append_column("decoded", pa.array(found, pa.binary()))
            if with_text:
                batch = batch.append_column("text", pa.array([None if f is None else f.decode(errors="replace") for f in found], pa.string()))
            yield batch

    bound_batches(encoded)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, fields + ", decoded binary" + ", text string" * with_text)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every stored document's ids, and the digest of the bytes that they decode to."""
    ranks = tokenizer_text(RANKS)
    back = decode_ids(encode_texts(read_raw(spark, data_dir, "documents"), ranks), ranks)
    return back.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
