"""Token ids as a tokenizer file defines them, at several times the speed of encoding text by text."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level tokenizer file splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_text(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _byte_of_character() -> dict[str, int]:
    """The file format writes visible bytes as themselves and the rest as characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Ids of whole texts, without added special tokens, truncation or padding.

    A byte-level file is also loaded into a faster library that works on the
    same merges.  Both must split text alike: each character is compared once
    when it is first met, and texts with one that they treat differently, like
    every text for other kinds of file, are encoded by the file's own library.
    """

    def __init__(self, content: str):
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.alike: set[str] = set()
        self.unlike: set[str] = set()
        self.specials: dict[str, int] = {}
        self.fast = self._fast(json.loads(content))

    def _fast(self, spec: dict) -> tiktoken.Encoding | None:
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens", [])
        plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split.get("add_prefix_space") and not spec.get("normalizer")
                 and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
                 and not any(t[k] for t in added for k in ("lstrip", "rstrip", "single_word", "normalized")))
        if not plain:
            return None
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        order = [model["vocab"]["".join(m)] for m in merges]
        if order != sorted(order):
            return None
        self.specials = {t["content"]: t["id"] for t in added}
        to_byte = _byte_of_character()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items() if token not in self.specials}
        return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.specials)

    def splits_alike(self, text: str) -> bool:
        """Whether both libraries treat every character of ``text`` as the same kind."""
        if self.fast is None:
            return False
        for char in set(text) - self.alike - self.unlike:
            probe = f"a{char}a 1{char}1 !{char}! {char} {char}{char}x"
            same = self.fast.encode_ordinary(probe) == self.library.encode(probe, add_special_tokens=False).ids
            (self.alike if same else self.unlike).add(char)
        return not self.unlike or self.unlike.isdisjoint(text)

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of one text as unsigned 32-bit integers; none for null."""
        if not text:
            return np.zeros(0, np.uint32)
        if self.splits_alike(text):
            return np.asarray(self.fast.encode_to_numpy(text, allowed_special="all"), dtype=np.uint32)
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def encoder(content: str) -> TextEncoder:
    """The encoder of a file's content, built once in each Python process."""
    return TextEncoder(content)
