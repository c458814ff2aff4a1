"""Benchmark decontamination: find benchmark items inside documents.

A document is read through windows as long as each benchmark item. Window and item get a SimHash
of their word shingles. Each block of its bits has an index from the block's value to the items that nearly
agree with it there, and if the whole fingerprints lie within the search radius, at least one block does; so none
within it is missed. What the indexes bring up is verified by the exact similarity of the weighted shingles.

A window can only resemble an item if it shares a shingle with it, so windows are laid only
around shingles that some item has. This loses nothing and spares nearly all documents.

An item too short for a shingle is found wherever its exact words follow one another.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.words import Words, mixed, per_text, shingles_at, shingles_of, text_blocks, words_of

#: Window and item must share this much of their shingles, each weighted by how often it occurs.
SIMILAR = 0.75
SHINGLE = 5
#: Bits in which fingerprints may differ. At 75 % similarity they differ in 11 of 64 on average,
#: with a standard deviation of 3.
RADIUS = 24
#: Bit blocks of the fingerprint; one of them differs in at most RADIUS / BLOCKS bits.
BLOCKS = 8
#: Items that a task holds at once; more are searched for in further passes.
ITEMS = 20_000
#: Pairs of a window and an item that the indexes are asked for at once.
PAIRS = 1 << 20


class Items(NamedTuple):
    """Benchmark items: id, size in shingles and fingerprint; and all (shingle, item) in order of shingle.

    ``short`` has those of fewer words than a shingle: by number of words, their hashes in ascending order, and their places.
    """

    ids: list
    size: np.ndarray
    fingerprint: np.ndarray
    shingles: list[np.ndarray]
    shingle: np.ndarray
    item: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def signs(shingles: np.ndarray) -> np.ndarray:
    """Each shingle's vote, +1 or -1, on each of the 64 bits."""
    bits = np.unpackbits(mixed(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def fingerprint(votes: np.ndarray) -> np.ndarray:
    """SimHash from the summed votes: 8 bytes per row."""
    return np.packbits(votes > 0, axis=1)


def text_shingles(texts: pa.Array):
    """By block: index of the first text, all words, where each text's shingles begin, and all shingles in text order."""
    for block in text_blocks(texts):
        words = words_of(block)
        text, shingle = shingles_of(words, SHINGLE)
        yield block.first, words, np.searchsorted(text, np.arange(len(block.offsets))), shingle


def read_items(ids: list, texts: list) -> Items:
    """Items with a text of at least one word."""
    names, own, few = [], [], {}
    for first, words, ends, shingle in text_shingles(pa.array(texts, pa.string())):
        count = np.bincount(words.text, minlength=len(ends) - 1)
        for i in np.flatnonzero(count):
            if count[i] < SHINGLE:
                few.setdefault(int(count[i]), []).append((shingle[ends[i]], len(names)))
            names.append(ids[first + i])
            own.append(shingle[ends[i] : ends[i + 1]] if count[i] >= SHINGLE else shingle[:0])
    size = np.array([len(s) for s in own], np.int64)
    every = np.concatenate([np.zeros(0, np.uint64), *own])
    order = np.argsort(every, kind="stable")
    prints = [fingerprint(signs(s).sum(0, keepdims=True)) for s in own]
    short = {k: tuple(map(np.array, zip(*sorted(x), strict=True))) for k, x in few.items()}
    return Items(
        names, size, np.concatenate([np.zeros((0, BLOCKS), np.uint8), *prints]), own,
        every[order], np.repeat(np.arange(len(own)), size)[order], short,
    )


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared occurrences of shingles over all occurrences."""
    kinds, which = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = np.bincount(which[: len(a)], minlength=len(kinds)), np.bincount(which[len(a) :], minlength=len(kinds))
    return float(np.minimum(one, two).sum() / np.maximum(one, two).sum())


def block_indexes(fingerprints: np.ndarray) -> np.ndarray:
    """For each block and each value of it, which items differ from it there in at most RADIUS / BLOCKS bits."""
    values = np.arange(256, dtype=np.uint8)
    return np.bitwise_count(fingerprints.T[:, None, :] ^ values[None, :, None]) <= RADIUS // BLOCKS


def near_windows(shingles: np.ndarray, size: int, fingerprints: np.ndarray, indexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first shingle, item) of all windows of ``size`` within the search radius of an item."""
    votes = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(signs(shingles), axis=0, dtype=np.int32)])
    start = np.arange(max(1, len(shingles) - size + 1))
    windows = fingerprint(votes[np.minimum(start + size, len(shingles))] - votes[start])
    maybe = indexes[0][windows[:, 0]]
    for block in range(1, BLOCKS):
        maybe |= indexes[block][windows[:, block]]
    window, item = np.nonzero(maybe)
    near = np.bitwise_count(windows[window] ^ fingerprints[item]).sum(1) <= RADIUS
    return window[near], item[near]


def items_in(shingles: np.ndarray, hits: np.ndarray, items: Items) -> list[tuple[int, int, int, float]]:
    """(item, first word, last word + 1, similarity) of the best window for each item found in a text.

    ``hits`` are the places of shingles that some item has. Only stretches around them are read,
    a bounded number of windows at a time.
    """
    low, high = (np.searchsorted(items.shingle, shingles[hits], side) for side in ("left", "right"))
    present = np.unique(np.concatenate([items.item[a:b] for a, b in zip(low, high, strict=True)]))
    best: dict[int, tuple[float, int, int]] = {}
    for size in np.unique(items.size[present]).tolist():
        own = present[items.size[present] == size]
        indexes = block_indexes(items.fingerprint[own])
        cuts = np.flatnonzero(np.diff(hits) > size) + 1
        most = max(1, PAIRS // len(own))
        for first, last in zip(hits[np.append(0, cuts)].tolist(), hits[np.append(cuts - 1, -1)].tolist(), strict=True):
            # A window may reach past the text's end where the text is shorter than the item.
            final = max(0, min(last, len(shingles) - size))
            for begin in range(max(0, min(first - size + 1, final)), final + 1, most):
                end = min(begin + most - 1, final) + size
                for window, item in zip(*near_windows(shingles[begin:end], size, items.fingerprint[own], indexes), strict=True):
                    start, which = begin + int(window), int(own[item])
                    stop = min(start + size, len(shingles))
                    alike = weighted_similarity(shingles[start:stop], items.shingles[which])
                    if alike >= SIMILAR and (alike, -start) > best.get(which, (0.0, 0, 0))[:2]:
                        best[which] = alike, -start, stop
    return [(item, -start, stop + SHINGLE - 1, alike) for item, (alike, start, stop) in best.items()]


def short_items_in(words: Words, items: Items) -> list[tuple[int, int, int, int]]:
    """(text, item, first word, last word + 1) of the first place of each short item in each text."""
    out = []
    begins = per_text(words, int(words.text[-1]) + 1 if len(words.text) else 0)
    for size, (hashes, item) in items.short.items():
        at, own = shingles_at(words, size)
        low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
        seen = set()
        for k in np.flatnonzero(high > low).tolist():
            text = int(words.text[at[k]])
            for which in item[low[k] : high[k]].tolist():
                if (text, which) not in seen:
                    seen.add((text, which))
                    start = int(at[k] - begins[text])
                    out.append((text, which, start, start + size))
    return out


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item (item_id, text) found in a document: doc_id, item_id, first_word, end_word, similarity.

    One row per document and item, for the best window, words counted from 0. Case does not matter. Null and empty
    texts hold no item. An item of less than :data:`SHINGLE` words is found by its exact words. Documents without a row are clean. Repeated rows give repeated results.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    plain = F.lower(F.col("text").cast("string")).alias("text")
    docs = docs.select(F.col("doc_id").cast("long"), plain)
    known = benchmark.where("text is not null").select("item_id", plain).distinct()
    passes = max(1, -(-known.count() // ITEMS))
    found = None
    for k in range(passes):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        items = read_items([r["item_id"] for r in rows], [r["text"] for r in rows])
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def search(parts, shared=shared):
            items = shared.value
            seen = np.zeros(1 << 16, bool)
            seen[items.shingle >> np.uint64(48)] = True
            for part in parts:
                rows = []
                for first, words, ends, shingle in text_shingles(part.column("text")):
                    count = np.bincount(words.text, minlength=len(ends) - 1)
                    rows += [(first + i, item, start, end, 1.0) for i, item, start, end in short_items_in(words, items)]
                    maybe = np.flatnonzero(seen[shingle >> np.uint64(48)])
                    hit = maybe[np.isin(shingle[maybe], items.shingle)]
                    text = np.searchsorted(ends, hit, "right") - 1
                    for i in np.unique(text):
                        own = shingle[ends[i] : ends[i + 1]]
                        near = items_in(own, hit[text == i] - ends[i], items)
                        rows += [(first + i, item, start, min(end, count[i]), alike) for item, start, end, alike in near]
                at, item, start, end, similarity = zip(*rows, strict=True) if rows else ((),) * 5
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(at, pa.int64())),
                    pa.array([items.ids[i] for i in item], part.schema.field("kind").type),
                    pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(similarity, pa.float64()),
                ], ["doc_id", "item_id", "first_word", "end_word", "similarity"])

        own = docs.withColumn("kind", F.lit(None).cast(item_type)).mapInArrow(
            search, f"doc_id long, item_id {item_type}, first_word long, end_word long, similarity double"
        )
        found = own if found is None else found.union(own)
    return found


def document_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that the documents hold."""
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    return find_benchmark_items(read("documents"), read("benchmark"))
