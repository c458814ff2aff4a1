"""Alignment of two tokenizers: which of their tokens cover the same stretch of a text.

Both cut the same bytes into tokens. Wherever a token of each ends at the same byte, the text can
be cut for both, and the tokens between neighbouring cuts form a group. The cuts are found by
dividing each text: the first common end from its middle on is located by bisecting either list
of ends in turn, and both halves are searched alike until an interval has none left. Array
operations take that step for all intervals of many texts at once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.byte_pairs import BytePairs, read_byte_pairs
from cohortscan.llm.words import text_blocks
from cohortscan.storage import new_output_dir

#: Links that a task counts or looks up at once, about.
LINKS = 1 << 18

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
_SIDES = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_SUMMARY = ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")


class Tokenizers(NamedTuple):
    """Two tokenizers, and the bytes that each of their ids stands for."""

    a: BytePairs
    b: sentencepiece.SentencePieceProcessor
    a_bytes: pa.LargeBinaryArray
    b_bytes: pa.LargeBinaryArray


def read_tokenizers(byte_pairs: str | None = None, pieces: str | None = None) -> Tokenizers:
    """A byte-level BPE tokenizer (JSON) and a SentencePiece model, by default those in the folder ``TOKENIZER_DIR``."""
    a = read_byte_pairs(byte_pairs)
    b = sentencepiece.SentencePieceProcessor(model_file=pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    own = dict(map(reversed, a.ranks.items()))
    plain = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    return Tokenizers(
        a, b, pa.array([own.get(i, b"") for i in range(max(own) + 1)], pa.large_binary()),
        pa.array([plain(i) for i in range(b.get_piece_size())], pa.large_binary()),
    )


def shared_cuts(a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which entries of ``a`` also occur in ``b``, both ascending. ``bounds`` divides ``a`` into texts, whose last entries do."""
    cut = np.zeros(len(a), bool)
    cut[bounds[1:] - 1] = True
    low, high = bounds[:-1], bounds[1:] - 1
    middle = at = (low + high) // 2
    while len(low):
        some = low < high
        low, high, middle, at = low[some], high[some], middle[some], at[some]
        near = b[np.searchsorted(b, a[at])]
        found = near == a[at]
        cut[at[found]] = True
        after = at.copy()
        after[~found] = np.searchsorted(a, near[~found])
        on = ~found & (after < high)
        new_low = np.concatenate([low[~on], at[found] + 1])
        new_high = np.concatenate([middle[~on], high[found]])
        half = (new_low + new_high) // 2
        low, high = np.concatenate([low[on], new_low]), np.concatenate([high[on], new_high])
        middle, at = np.concatenate([middle[on], half]), np.concatenate([after[on], half])
    return cut


def encoded(texts: list[str | None], tokenizers: Tokenizers) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids of both tokenizers for each text with a blank before it; none where either does not keep its bytes."""
    none = np.zeros(0, np.int32)
    out = []
    for text, pieces in zip(texts, tokenizers.b.encode([t or "" for t in texts], num_threads=1), strict=True):
        ids = none, none
        if text:
            whole = (" " + text).encode()
            own = tokenizers.a.encode(" " + text, special=False).view(np.int32), np.array(pieces, np.int32)
            joined = (table.take(pa.array(x)).buffers()[2] for table, x in zip(tokenizers[2:], own, strict=True))
            if all(x is not None and x.to_pybytes() == whole for x in joined):
                ids = own
        out.append(ids)
    return out


def lists(rows: list[np.ndarray] | np.ndarray, count: np.ndarray) -> pa.ListArray:
    """Values in lists of ``count`` each."""
    values = np.concatenate([np.zeros(0, np.int32), *rows]) if isinstance(rows, list) else rows
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(values, pa.int32()))


def aligned_batches(parts: Iterable[pa.RecordBatch], tokenizers: Tokenizers) -> Iterator[pa.RecordBatch]:
    """What :func:`align` returns, for batches of doc_id and text, in batches of about a megabyte of text."""
    for part in parts:
        for block in text_blocks(part.column("text")):
            own = part.slice(block.first, len(block.offsets) - 1)
            ids = encoded(own.column("text").to_pylist(), tokenizers)
            sides, ends, count = [], [], []
            for k, table in enumerate(tokenizers[2:]):
                rows = [pair[k] for pair in ids]
                count.append(np.array([len(x) for x in rows]))
                sides.append(lists(rows, count[k]))
                size = np.diff(np.frombuffer(table.buffers()[1], np.int64)[: len(table) + 1])
                ends.append(np.cumsum(size[sides[k].values.to_numpy()]))
            filled = np.concatenate([[0], np.cumsum(count[0][count[0] > 0])])
            cut = np.flatnonzero(shared_cuts(ends[0], ends[1], filled)) if len(filled) > 1 else np.zeros(0, np.int64)
            also = np.searchsorted(ends[1], ends[0][cut])
            groups = np.diff(np.searchsorted(cut, np.concatenate([[0], np.cumsum(count[0])])))
            sizes = [lists(np.diff(x, prepend=-1), groups) for x in (cut, also)]
            yield pa.RecordBatch.from_arrays([own.column("doc_id"), *sides, *sizes], ["doc_id", *_SIDES])


def align(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Both tokenizations of ``docs`` (doc_id, text) in groups that cover the same bytes.

    Returns doc_id, a_ids and b_ids, and a_sizes and b_sizes: how many of these each group holds.
    All are empty for a null or empty text, and for one that a tokenizer does not keep byte for
    byte. Special tokens' names are plain text. Repeated rows are kept, other columns left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    return texts_of(docs).mapInArrow(lambda parts: aligned_batches(parts, shared.value), ALIGNED)


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def flat(part: pa.RecordBatch) -> list[np.ndarray]:
    return [part.column(c).flatten().to_numpy() for c in _SIDES]


def links(part: pa.RecordBatch) -> np.ndarray:
    """The linked ids of each group, its last of either tokenizer, as one number: a * 2 ** 32 + b."""
    a, b, a_sizes, b_sizes = flat(part)
    return (a[np.cumsum(a_sizes) - 1].astype(np.int64) << 32) + b[np.cumsum(b_sizes) - 1]


def group_digests(part: pa.RecordBatch, numbers: pa.LargeStringArray) -> list[str]:
    """SHA-256 of each row's groups, written as ``a1,a2|b1;a3|b2,b3``; '' for a row without tokens.

    ``numbers`` has all ids three times: followed by a comma, by a bar and by a semicolon.
    """
    a, b, a_sizes, b_sizes = flat(part)
    a_ends, b_ends, ids = np.cumsum(a_sizes), np.cumsum(b_sizes), len(numbers) // 3
    pick = np.zeros(len(a) + len(b), np.int64)
    pick[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a
    pick[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b
    pick[a_ends + b_ends - b_sizes - 1] += ids
    pick[a_ends + b_ends - 1] += 2 * ids
    _, where, data = numbers.take(pa.array(pick)).buffers()
    count = sum(part.column(c).value_lengths().to_numpy() for c in _SIDES[:2])
    ends = np.frombuffer(where, np.int64)[np.concatenate([[0], np.cumsum(count)])]
    return [hashlib.sha256(data[x : y - 1]).hexdigest() if x < y else "" for x, y in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def summarize(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Counts and digest of each text's groups, and its ``links`` as 64-bit numbers in one binary value."""
    size = max(len(tokenizers.a_bytes), len(tokenizers.b_bytes))
    numbers = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())
    shared = docs.sparkSession.sparkContext.broadcast((tokenizers, numbers))

    def batches(parts):
        tokenizers, numbers = shared.value
        for part in aligned_batches(parts, tokenizers):
            n_a, n_b, groups = (part.column(c).value_lengths().to_numpy() for c in _SIDES[:3])
            ends = np.concatenate([[0], np.cumsum(groups * 8)]).astype(np.int32)
            joined = pa.BinaryArray.from_buffers(pa.binary(), len(groups), [None, pa.py_buffer(ends), pa.py_buffer(links(part))])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_a, n_b, groups)), pa.array(group_digests(part, numbers)), joined],
                [*_SUMMARY, "links"],
            )

    return texts_of(docs).mapInArrow(
        batches, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    )


def stored_links(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, where each row's links begin, all their links), about :data:`LINKS` at a time; a row is never cut."""
    for part in parts:
        column = part.column("links")
        _, where, data = column.buffers()
        ends = np.frombuffer(where, np.int32)[column.offset : column.offset + len(column) + 1] // 8
        every = np.frombuffer(data, np.int64) if data else np.zeros(0, np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends[1:] // LINKS)) + 1).tolist(), len(column)]
        for first, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield part.slice(first, end - first), ends[first : end + 1] - ends[first], every[ends[first] : ends[end]]


def count_links(summary: DataFrame) -> DataFrame:
    """(link, n): how often the texts link each pair of ids."""

    def batches(parts):
        for _, _, own in stored_links(parts):
            link, n = np.unique(own, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(n)], ["link", "n"])

    return summary.select("links").mapInArrow(batches, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of both tokenizers fall into groups in every document, and how usual its links are.

    Linked tokens end at the same byte, so the shorter one's bytes end the longer one's. There are
    hence at most twice as many different links as all tokens of both vocabularies have bytes,
    however large the corpus; that bounds the table of counts which tasks look them up in.
    """
    path = new_output_dir(spark, "token-links")
    summary = summarize(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizers())
    summary.write.option("compression", "zstd").parquet(path)
    summary = spark.read.schema(summary.schema).parquet(path)

    seen = count_links(summary).toPandas().sort_values("link")
    link, n = seen["link"].to_numpy(np.int64), seen["n"].to_numpy(np.int64)
    b, which = np.unique(link & 0xFFFFFFFF, return_inverse=True)
    most = np.zeros(len(b), np.int64)
    np.maximum.at(most, which, n)
    shared = spark.sparkContext.broadcast((link, n, n == most[which]))

    def batches(parts):
        link, n, best = shared.value
        for part, bounds, own in stored_links(parts):
            at = np.searchsorted(link, own)
            total = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[bounds]))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in _SUMMARY), total(best[at]), total(n[at])], [*_SUMMARY, "n_best", "count_sum"]
            )

    counted = summary.mapInArrow(
        batches, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long"
    )
    return counted.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
