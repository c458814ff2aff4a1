"""Words, shingles and their hashes for whole Arrow columns of text at a time.

Words are runs of bytes other than blank, tab and line breaks, with A-Z lower-cased. They are
found and hashed with array operations over the column's UTF-8 bytes, in blocks of about a
megabyte of text, so no string is built and memory depends on the longest text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xD6E8FEB86659FD93
_powers: list[np.ndarray] = []


class Block(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a column: their bytes, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry per word: the text it stands in, its first byte, its length and its hash."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray


def text_blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks; a null text counts as empty, a text is never cut."""
    for part in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        part = part.cast(pa.large_string()).fill_null("")
        if not len(part):
            continue
        _, where, what = part.buffers()
        offsets = np.frombuffer(where, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(what, np.uint8) if what else np.zeros(0, np.uint8)
        at = 0
        while at < len(part):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
            yield Block(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end


def rows_by_block(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """The rows in batches of about a megabyte of ``text``, each with its texts as a block."""
    for part in parts:
        for block in text_blocks(part.column("text")):
            yield part.slice(block.first, len(block.offsets) - 1), block


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, kept between calls."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers[:] = [
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
            for b in (_BASE, _BASE_INVERSE)
        ]
    return _powers[0], _powers[1]


def running_hash(data: np.ndarray, as_if: np.ndarray = LOWER) -> np.ndarray:
    """Sums from which :func:`span_hash` gets the hash of any span of bytes, by default lower-cased."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((as_if[data].astype(np.uint64) + np.uint64(1)) * powers(len(data))[0][: len(data)], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span; equal spans hash alike wherever they stand."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64) * np.uint64(_STEP))


def words_of(block: Block) -> Words:
    inside = ~SPACE[block.data]
    begins = np.zeros(len(block.data) + 1, bool)
    begins[block.offsets] = True
    after, before = begins[:-1].copy(), begins[1:].copy()
    after[1:] |= ~inside[:-1]
    before[:-1] |= ~inside[1:]
    start = np.flatnonzero(inside & after)
    end = np.flatnonzero(inside & before) + 1
    text = np.searchsorted(block.offsets, start, "right") - 1
    return Words(text, start, end - start, span_hash(running_hash(block.data), start, end))


def shingles_of(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words; a shorter text gives its whole sequence as one."""
    at, hashes = shingles_at(words, size)
    return words.text[at], hashes


def shingles_at(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``words`` each shingle of :func:`shingles_of` begins, and its hash."""
    n = len(words.text)
    total = np.zeros(n, np.uint64)
    full = np.zeros(n, bool)
    for j in range(min(size, n)):
        same = words.text[j:] == words.text[: n - j]
        total[: n - j] += np.where(same, words.hash[j:] * np.uint64(pow(_STEP, j, 1 << 64)), np.uint64(0))
        if j == size - 1:
            full[: n - j] = same
    first = np.ones(n, bool)
    first[1:] = words.text[1:] != words.text[:-1]
    short = first & ~full
    keep = full | short
    return np.flatnonzero(keep), mixed(total[keep])


def per_text(words: Words, n: int) -> np.ndarray:
    """Where each text's words begin in ``words``, with the end as the last entry."""
    return np.searchsorted(words.text, np.arange(n + 1))
