"""SentencePiece encoding and decoding: the n best segmentations of each text.

A text is a lattice of vocabulary pieces. A forward Viterbi pass gives the best score from the
start to every position; those scores are an exact heuristic for an A* search from the end, which
therefore finds segmentations in order of score and expands little else. No piece runs across
the beginning of a word or a line break, so each word has its own small lattice. The forward pass runs over
all new words of a block of texts at once, as array operations, and a document's n best segmentations
follow from its words' smallest losses.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from bisect import insort
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.words import Block, running_hash, span_hash, text_blocks

#: Segmentations kept for each document.
BEST = 3
#: Words of more bytes are solved one by one.
LONG = 256
#: Distinct words that a task remembers, about, and those of which it remembers further segmentations.
REMEMBERED, FURTHER = 1 << 20, 10_000

NBEST = "array<struct<score:double,ids:array<int>>>"


class Trie(NamedTuple):
    """Beginnings of pieces as a tree: node k + 1 is reached from node ``key[k] // 256`` by the byte ``key[k] % 256``.

    ``score`` is 0 for nodes that are no whole piece.
    """

    key: np.ndarray
    score: np.ndarray
    id: np.ndarray


def build_trie(pieces: dict[bytes, tuple[float, int]]) -> Trie:
    """The tree of all pieces (bytes -> score, id), with its keys ascending: nodes are numbered level by level."""
    numbers, level, keys = {b"": 0}, [b""], []
    beginnings = sorted({p[:k] for p in pieces for k in range(1, len(p) + 1)}, key=lambda p: len(p))
    for size, group in groupby(beginnings, key=len):
        own = sorted((numbers[p[:-1]] * 256 + p[-1], p) for p in group)
        for key, p in own:
            keys.append(key)
            numbers[p] = len(keys)
    found = [(0.0, -1), *(pieces.get(p, (0.0, -1)) for p in sorted(numbers, key=numbers.get) if p)]
    return Trie(np.array(keys, np.int64), np.array([x for x, _ in found]), np.array([i for _, i in found]))


class Vocabulary(NamedTuple):
    """Pieces have a plain blank as word mark.

    ``scores`` holds every piece's log probability, and 0 for what is only the beginning of pieces.
    ``bytes`` has what each id stands for, and ``alone`` the control characters that no piece joins to others.
    """

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: tuple[int, ...]
    byte_score: float
    longest: int
    alone: np.ndarray
    bytes: pa.LargeBinaryArray
    trie: Trie


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The vocabulary of a SentencePiece model file, read once on the driver.

    Without a path it is the model in the folder that ``TOKENIZER_DIR`` names.
    Files of merge rules hold ranks, not probabilities; a piece of rank r then gets the
    probability that Zipf's law gives it, in proportion to 1 / (r + 2).
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = all(model.get_score(i) == int(model.get_score(i)) for i in plain)
    total = math.log(sum(1 / (r + 2) for r in range(size)))
    score = lambda i: -math.log(2 - model.get_score(i)) - total if ranked else model.get_score(i)
    ids = {model.id_to_piece(i).replace("▁", " "): i for i in plain}
    if any(re.search("[^ ] ", p) for p in ids):
        raise ValueError("a piece of this model runs across the beginning of a word")
    byte_ids = tuple(i for i in range(size) if model.is_byte(i))
    if len(byte_ids) != 256:
        raise ValueError("the model needs a piece for every byte")
    scores = {piece[:k]: 0.0 for piece in ids for k in range(1, len(piece))}
    scores |= {piece: score(i) for piece, i in ids.items()}
    joined = {c for piece in ids if len(piece) > 1 for c in piece}
    alone = np.array([ord(c) for c in "\n\r\t" if c not in joined], np.uint8)
    stands_for = {i: piece.encode() for piece, i in ids.items()} | {i: bytes([value]) for value, i in enumerate(byte_ids)}
    return Vocabulary(
        scores, ids, byte_ids, min(scores.values()), max(map(len, ids)), alone,
        pa.array([stands_for.get(i, b"") for i in range(size)], pa.large_binary()),
        build_trie({piece.encode(): (scores[piece], i) for piece, i in ids.items()}),
    )


def piece_ids(piece: str, vocabulary: Vocabulary) -> tuple[int, ...]:
    """The id of a piece; a character without one becomes its bytes."""
    found = vocabulary.ids.get(piece)
    return (found,) if found is not None else tuple(vocabulary.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass"))


def character_score(character: str, vocabulary: Vocabulary) -> float:
    return vocabulary.scores.get(character) or vocabulary.byte_score * len(character.encode("utf-8", "surrogatepass"))


def forward(word: str, vocabulary: Vocabulary) -> tuple[list[float], float, tuple[int, ...]]:
    """Best score from the start to each position; the second-best score of the whole word; the best ids."""
    get, size = vocabulary.scores.get, len(word)
    best = [0.0] + [-math.inf] * size
    second = [-math.inf] * (size + 1)
    back = [0] * (size + 1)
    for i in range(size):
        first, other = best[i], second[i]
        weight = get(word[i])
        for end in range(i + 1, size + 1):
            if end > i + 1:
                weight = get(word[i:end])
                if weight is None:
                    break
                if not weight:
                    continue
            elif not weight:
                weight = character_score(word[i], vocabulary)
            score = first + weight
            if score > best[end]:
                other_score = other + weight
                second[end] = best[end] if best[end] > other_score else other_score
                best[end] = score
                back[end] = i
            elif score > second[end]:
                second[end] = score
    end, ids = size, []
    while end:
        ids.append(piece_ids(word[back[end] : end], vocabulary))
        end = back[end]
    return best, second[size], tuple(chain.from_iterable(reversed(ids)))


def segmentations(word: str, vocabulary: Vocabulary, n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best (score, ids) of a word, best first, by A* from its end.

    As the forward scores are exact, every entry of the queue leads to a segmentation with just
    the score it promises, so the queue never needs more entries than results are missing.
    """
    best, _, _ = forward(word, vocabulary)
    out, order = [], 0
    queue = [(-best[-1], 0, 0.0, len(word), None)]
    while queue:
        total, _, behind, at, path = queue.pop(0)
        if not at:
            ids = []
            while path:
                ids += path[0]
                path = path[1]
            out.append((-total, tuple(ids)))
            del queue[n - len(out) :]
            continue
        for i in range(max(0, at - vocabulary.longest), at):
            weight = character_score(word[i], vocabulary) if i == at - 1 else vocabulary.scores.get(word[i:at])
            if weight:
                order += 1
                own = piece_ids(word[i:at], vocabulary)
                insort(queue, (-(best[i] + weight + behind), order, weight + behind, i, (own, path)))
        del queue[n - len(out) :]
    return out


class Solved(NamedTuple):
    """Of each word: its best score, what its second choice loses, and where its best ids lie in ``ids``."""

    score: np.ndarray
    loss: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray


def runs(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of runs of ``length`` from ``start`` on, one run after another, and where each run begins among them."""
    bounds = np.append(0, np.cumsum(length))
    return np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], length), bounds


def edges(data: np.ndarray, limit: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, length, score, id) of every piece in words that end at ``limit``; id -1 is a character without a piece.

    All positions walk down the vocabulary's tree of beginnings together, a byte at a time.
    """
    trie = vocabulary.trie
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.append(begins, len(data)))
    lone = np.ones(len(begins), bool)
    at, node, out = np.arange(len(begins)), np.zeros(len(begins), np.int64), []
    length = 0
    while len(at):
        key = node * 256 + data[begins[at] + length]
        node = np.minimum(np.searchsorted(trie.key, key), len(trie.key) - 1)
        on = trie.key[node] == key
        at, node, length = at[on], node[on] + 1, length + 1
        piece = trie.score[node] < 0
        whole = at[piece]
        lone[whole[width[whole] == length]] = False
        out.append((begins[whole], np.full(len(whole), length), trie.score[node[piece]], trie.id[node[piece]]))
        more = begins[at] + length < limit[begins[at]]
        at, node = at[more], node[more]
    out.append((begins[lone], width[lone], vocabulary.byte_score * width[lone], np.full(lone.sum(), -1)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def solve(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> Solved:
    """Forward Viterbi over many words at once; ``data`` has their bytes back to back."""
    size = np.diff(bounds)
    word = np.repeat(np.arange(len(size)), size)
    start, length, weight, piece = edges(data, bounds[1:][word], vocabulary)
    # A word of k bytes has k + 1 places; pieces are followed from place to place, all words side by side.
    place = start + word[start]
    order = np.argsort(start - bounds[word[start]], kind="stable")
    turns = np.cumsum(np.bincount(start - bounds[word[start]]))
    first = bounds[:-1] + np.arange(len(size))
    best, second = np.full(len(data) + len(size), -np.inf), np.full(len(data) + len(size), -np.inf)
    best[first] = 0.0
    back = np.zeros(len(best), np.int64)
    for low, high in zip(np.append(0, turns[:-1]), turns, strict=True):
        e = order[low:high]
        one, two = place[e], place[e] + length[e]
        score, other = best[one] + weight[e], second[one] + weight[e]
        won = score > best[two]
        second[two] = np.where(won, np.maximum(best[two], other), np.maximum(second[two], score))
        best[two[won]], back[two[won]] = score[won], e[won]
    last = first + size
    used, now = np.zeros(len(best), bool), last
    while len(now):
        used[now] = True
        now = place[back[now]]
        now = now[best[now] < 0]
    path = back[used]
    count = np.where(piece[path] < 0, length[path], 1)
    ids = np.repeat(piece[path], count)
    raw = np.flatnonzero(ids < 0)
    inside = np.arange(len(ids)) - np.repeat(np.cumsum(count) - count, count)
    ids[raw] = np.array(vocabulary.byte_ids)[data[np.repeat(start[path], count)[raw] + inside[raw]]]
    ends = np.cumsum(np.bincount(word[start[path]], count, len(size)).astype(np.int64))
    return Solved(best[last], best[last] - second[last], np.append(0, ends), ids.astype(np.int32))


def distinct_words(block: Block, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block's texts, a blank put before each text.

    Returns the hashes of the distinct words, ascending, their bytes back to back and where each
    begins, which of them stands at each place, and the place where each text's words begin.
    """
    sizes = np.diff(block.offsets)
    begin = block.offsets[:-1] + np.cumsum(sizes > 0) - (sizes > 0)
    data = np.insert(block.data, block.offsets[:-1][sizes > 0], 32)
    blank, alone = data == 32, np.isin(data, vocabulary.alone)
    starts = alone.copy()
    starts[1:] |= alone[:-1] | (blank[1:] & ~blank[:-1])
    starts[begin[sizes > 0]] = True
    start = np.flatnonzero(starts)
    length = np.diff(np.append(start, len(data)))
    hashes = span_hash(running_hash(data, np.arange(256, dtype=np.uint8)), start, start + length)
    key, one, which = np.unique(hashes, return_index=True, return_inverse=True)
    picked, bounds = runs(start[one], length[one])
    return key, data[picked], bounds, which, np.searchsorted(start, np.append(begin, len(data)))


def solve_words(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> Solved:
    """:func:`solve`, with the few very long words apart from the others, as they need a turn for every byte."""
    size = np.diff(bounds)
    if not (size > LONG).any():
        return solve(data, bounds, vocabulary)
    short = np.repeat(size <= LONG, size)
    rest = solve(data[short], np.append(0, np.cumsum(size[size <= LONG])), vocabulary)
    score, loss, ids = np.zeros(len(size)), np.zeros(len(size)), [None] * len(size)
    few = np.flatnonzero(size <= LONG)
    score[few], loss[few] = rest.score, rest.loss
    for k, a, b in zip(few.tolist(), rest.bounds[:-1].tolist(), rest.bounds[1:].tolist(), strict=True):
        ids[k] = rest.ids[a:b]
    for k in np.flatnonzero(size > LONG).tolist():
        best, other, own = forward(data[bounds[k] : bounds[k + 1]].tobytes().decode("utf-8", "surrogatepass"), vocabulary)
        score[k], loss[k], ids[k] = best[-1], best[-1] - other, np.array(own, np.int32)
    return Solved(score, loss, np.append(0, np.cumsum([len(x) for x in ids])), np.concatenate(ids))


class Remembered:
    """What a task has solved so far, in compact arrays; it starts anew after :data:`REMEMBERED` words.

    ``key`` holds the words' hashes in ascending order, and ``wrong`` tells whose ids do not stand
    for its very bytes.
    """

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        self.forget()

    def forget(self) -> None:
        self.key, self.wrong = np.zeros(0, np.uint64), np.zeros(0, bool)
        self.score, self.loss = np.zeros(0), np.zeros(0)
        self.start, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.further: dict[bytes, list[tuple[float, tuple[int, ...]]]] = {}

    def find(self, key: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Places of distinct words, of which those not yet known are solved."""
        if len(self.key) > REMEMBERED:
            self.forget()
        if len(self.key):
            new = self.key[np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)] != key
        else:
            new = np.ones(len(key), bool)
        if new.any():
            picked, own = runs(bounds[:-1][new], np.diff(bounds)[new])
            self.add(key[new], data[picked], own)
        return np.searchsorted(self.key, key)

    def add(self, key: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> None:
        solved = solve_words(data, bounds, self.vocabulary)
        table = self.vocabulary.bytes
        spelt = np.frombuffer(table.take(pa.array(solved.ids)).buffers()[2], np.uint8)
        sizes = np.diff(np.frombuffer(table.buffers()[1], np.int64)[: len(table) + 1])
        ends = np.append(0, np.cumsum(sizes[solved.ids]))[solved.bounds]
        wrong = np.zeros(len(key), bool)
        if not (np.array_equal(ends, bounds) and np.array_equal(spelt, data)):
            each = zip(ends[:-1], ends[1:], bounds[:-1], bounds[1:], strict=True)
            wrong = np.array([spelt[a:b].tobytes() != data[c:d].tobytes() for a, b, c, d in each])
        keys = np.concatenate([self.key, key])
        order = np.argsort(keys, kind="stable")
        both = lambda old, more: np.concatenate([old, more])[order]
        self.key, self.wrong = keys[order], both(self.wrong, wrong)
        self.score, self.loss = both(self.score, solved.score), both(self.loss, solved.loss)
        self.start = both(self.start, solved.bounds[:-1] + len(self.ids))
        self.count = both(self.count, np.diff(solved.bounds))
        self.ids = np.concatenate([self.ids, solved.ids])

    def segmentations(self, word: bytes) -> list[tuple[float, tuple[int, ...]]]:
        """The n best of a word; few words are asked for often."""
        found = self.further.get(word)
        if found is None:
            found = segmentations(word.decode("utf-8", "surrogatepass"), self.vocabulary, self.n)
            if len(word) <= LONG and len(self.further) < FURTHER:
                self.further[word] = found
        return found


def best_of_block(block: Block, known: Remembered) -> tuple[list[list[tuple[float, np.ndarray]]], np.ndarray]:
    """The n best (score, ids) of each text, and whether its best ids stand for its very bytes.

    Only the n - 1 words of a text that lose least by their second choice can differ from their
    best; A* gives these words' further segmentations.
    """
    n, none = known.n, [(0.0, np.zeros(0, np.int32))]
    texts = len(block.offsets) - 1
    if not len(block.data):
        return [none] * texts, np.ones(texts, bool)
    key, data, bounds, which, places = distinct_words(block, known.vocabulary)
    at = known.find(key, data, bounds)[which]
    picked, ids_at = runs(known.start[at], known.count[at])
    ids, score, loss = known.ids[picked], known.score[at], known.loss[at]
    out = []
    for low, high in zip(places[:-1].tolist(), places[1:].tolist(), strict=True):
        if low == high:
            out.append(none)
            continue
        total, own = float(score[low:high].sum()), ids[ids_at[low] : ids_at[high]]
        least = loss[low:high]
        near = np.argpartition(least, n - 2)[: n - 1] if 1 < n <= len(least) else np.arange(len(least))
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for k in near[np.argsort(least[near], kind="stable")].tolist() if n > 1 else ():
            w = which[low + k]
            found = known.segmentations(data[bounds[w] : bounds[w + 1]].tobytes())
            more = [(lost + found[0][0] - s, (*picks, (k, x))) for lost, picks in ways for s, x in found[1:]]
            ways = heapq.nsmallest(n, ways + more, key=lambda way: way[0])
        best = [(total, own)]
        for lost, picks in ways[1:]:
            parts, end = [], 0
            for k, other in sorted(picks):
                start = int(ids_at[low + k] - ids_at[low])
                parts += [own[end:start], np.array(other, np.int32)]
                end = int(ids_at[low + k + 1] - ids_at[low])
            best.append((total - lost, np.concatenate([*parts, own[end:]])))
        out.append(best)
    faults = np.append(0, np.cumsum(known.wrong[at]))
    return out, faults[places[1:]] == faults[places[:-1]]


def piece_bytes(vocabulary: Vocabulary) -> dict[int, bytes]:
    """What each piece id stands for."""
    return dict(enumerate(vocabulary.bytes.to_pylist()))


def text_of(ids: np.ndarray, table: dict[int, bytes]) -> str:
    """The text that piece ids stand for, without the blank put before its first word."""
    return b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, vocabulary: Vocabulary, n: int = BEST) -> DataFrame:
    """``docs`` with ``nbest``: up to ``n`` segmentations of ``text``, best first, each with score and piece ids.

    ``restored`` tells whether the best one decodes to the same text, which fails only for texts
    that are no valid Unicode. A null text has nulls; an empty one has a single empty
    segmentation. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = [f for f in docs.schema.fields if f.name not in ("nbest", "restored")]
    names = [f.name for f in fields]

    def batches(parts):
        known = Remembered(shared.value, n)
        for whole in parts:
            for block in text_blocks(whole.column("text")):
                part = whole.slice(block.first, len(block.offsets) - 1)
                missing = part.column("text").is_null().to_numpy(zero_copy_only=False)
                found, same = best_of_block(block, known)
                every = [x for f, m in zip(found, missing, strict=True) if not m for x in f]
                ids = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum([len(x) for _, x in every])]).astype(np.int32),
                    pa.array(np.concatenate([np.zeros(0, np.int32), *(x for _, x in every)])),
                )
                ways = pa.StructArray.from_arrays([pa.array([s for s, _ in every], pa.float64()), ids], ["score", "ids"])
                ends = np.concatenate([[0], np.cumsum([0 if m else len(f) for f, m in zip(found, missing, strict=True)])]).astype(np.int32)
                nbest = pa.ListArray.from_arrays(pa.array(ends), ways, mask=pa.array(missing))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), nbest, pa.array(same, mask=missing)], [*names, "nbest", "restored"]
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.select(*names).mapInArrow(batches, f"{schema}, nbest {NBEST}, restored boolean")


def decode(ids, vocabulary: Vocabulary, spark: SparkSession):
    """Column of the texts that piece ids (array of int) stand for."""
    shared = spark.sparkContext.broadcast(piece_bytes(vocabulary))

    @F.pandas_udf("string")
    def back(rows: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else text_of(row, shared.value) for row in rows], dtype=object)

    return back(ids)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The best segmentations of every document, and whether the best one decodes to the same text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = encode(docs, read_vocabulary())
    return found.select("doc_id", F.size(F.col("nbest")[0]["ids"]).cast("long").alias("n_pieces"), "nbest", "restored")
