"""Byte-level BPE tokenizers, read from a tokenizer file in JSON."""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How these tokenizers cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_values() -> dict[str, int]:
    """The byte behind each character of a vocabulary: printable ones stand for themselves, others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encodes texts as the tokenizer file prescribes; can be sent to tasks."""

    def __init__(self, text: str):
        file = json.loads(text)
        values, added = byte_values(), {t["content"]: t["id"] for t in file["added_tokens"]}
        self.text = text
        self.ranks = {bytes(map(values.__getitem__, piece)): i for piece, i in file["model"]["vocab"].items() if piece not in added}
        merged = [bytes(map(values.__getitem__, "".join(m if isinstance(m, list) else m.split(" ")))) for m in file["model"]["merges"]]
        if [self.ranks[m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the ids of this tokenizer do not follow the order of its merges")
        self.fast = tiktoken.Encoding("byte-pairs", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=added)

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The ids of a text. Without ``special``, names of special tokens are plain text."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # a run of about a million blanks exceeds what the faster library can match
            self.slow.encode_special_tokens = not special
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def slow(self) -> Tokenizer:
        return Tokenizer.from_str(self.text)

    def __reduce__(self):
        return BytePairs, (self.text,)


def read_byte_pairs(path: str | None = None) -> BytePairs:
    """The tokenizer of a JSON file, by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())
