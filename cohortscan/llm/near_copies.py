"""Near-duplicate documents: similarity sketches, banding and exact verification.

Each document's set of word shingles gets a sketch by rounds of hashed bin placement: a round
throws every shingle into one bin, later rounds fill only bins still empty, and the last rounds
aim at each bin in turn, so every coordinate fills and equals that of another set with the
probability of their Jaccard similarity. Documents that agree on a band of coordinates meet.

Meetings are verified on the full sets without ever listing the pairs of a group. First, all
that meet under a band are compared with one of them. Then only documents that are still in
different components although they met are compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.components import components
from cohortscan.llm.stored import stored
from cohortscan.llm.words import mixed, shingles_of, text_blocks, words_of

#: Documents are near copies if their shingle sets share this many per cent of their union.
SIMILAR = 75
#: Words in a shingle.
SHINGLE = 5
#: Bands of the sketch and coordinates in each: two sets at 75 % similarity share no band with
#: probability (1 - 0.75 ** 5) ** 40, about 2 in 100,000; closer ones are missed far less often.
BANDS, ROWS = 40, 5
#: Documents on each side of a block of comparisons, and shingles they have together, about.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20
#: Distinct shingles compared at once.
COLUMNS = 1 << 14


def shingle_sets(texts: pa.Array):
    """(first text, bounds, shingles) by block: each text's distinct shingles, ascending, lie between its bounds."""
    for block in text_blocks(texts):
        n = len(block.offsets) - 1
        text, shingle = shingles_of(words_of(block), SHINGLE)
        ends = np.searchsorted(text, np.arange(n + 1))
        sets = [np.unique(shingle[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield block.first, np.concatenate([[0], np.cumsum([len(s) for s in sets])]), np.concatenate(sets)


def sketches(bounds: np.ndarray, shingles: np.ndarray, size: int) -> np.ndarray:
    """One sketch of ``size`` coordinates per set; an empty set has zeros."""
    n = len(bounds) - 1
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(n * size, empty)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    for turn in range(2 * size):
        if not len(owner):
            break
        hashes = mixed(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = hashes % np.uint64(size) if turn < size else np.uint64(turn - size)
        at = owner * size + place.astype(np.int64)
        free = out[at] == empty
        np.minimum.at(out, at[free], mixed(hashes[free]) >> np.uint64(1))
        unfilled = (out.reshape(n, size) == empty).any(1)[owner]
        owner, shingles = owner[unfilled], shingles[unfilled]
    out[out == empty] = 0
    return out.reshape(n, size)


def fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles, a key that equal sets share, and its band keys."""

    def batches(parts):
        step = mixed(np.arange(1, ROWS + 1, dtype=np.uint64))
        for part in parts:
            for first, bounds, shingles in shingle_sets(part.column("text")):
                n = len(bounds) - 1
                coordinates = sketches(bounds, shingles, BANDS * ROWS).reshape(n, BANDS, ROWS)
                keys = mixed((coordinates * step).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                count = np.diff(bounds)
                totals = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (shingles, mixed(shingles))]
                whole = [(t[bounds[1:]] - t[bounds[:-1]]).view(np.int64) for t in totals]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").slice(first, n), pa.array(count), pa.array(whole[0]), pa.array(whole[1]),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "low", "high", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, "doc_id long, n_shingles long, low long, high long, bands array<long>"
    )


def alike_in_size(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each left size, which stretch of the ascending right sizes could still be near copies.

    Of two near copies, the smaller set has at least :data:`SIMILAR` per cent of the larger one's size.
    """
    return np.searchsorted(right, -(-left * SIMILAR // 100)), np.searchsorted(right, left * 100 // SIMILAR, "right")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every left and every right set alike in size, by bitwise comparison.

    The right sets come in order of size. Sets whose sizes rule near copies out count as having nothing in common.
    """
    low, high = alike_in_size(np.array([len(s) for s in left]), np.array([len(s) for s in right]))
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, len(both), COLUMNS):
        columns = both[first : first + COLUMNS]
        sides = []
        for sets in (left, right):
            bits = np.zeros((len(sets), -(-len(columns) // 64) * 64), bool)
            for i, own in enumerate(sets):
                own = own[np.searchsorted(own, columns[0]) : np.searchsorted(own, columns[-1], "right")]
                at = np.searchsorted(columns, own)
                bits[i, at[columns[at] == own]] = True
            sides.append(np.packbits(bits, axis=1).view(np.uint64))
        for i, own in enumerate(sides[0]):
            out[i, low[i] : high[i]] += np.bitwise_count(sides[1][low[i] : high[i]] & own).sum(1, dtype=np.int64)
    return out


def verified_links(table: pa.Table) -> pa.Table:
    """Links (a, b) between the left and the right documents of a block that lie in different components."""
    sets = [x[a:b] for _, ends, x in shingle_sets(table.column("text").combine_chunks()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    ids, part, left = (table.column(c).to_numpy() for c in ("doc_id", "part", "left"))
    size = np.array([len(s) for s in sets])
    one, two = np.flatnonzero(left), np.flatnonzero(~left)
    two = two[np.argsort(size[two], kind="stable")]
    a = b = np.zeros(0, np.int64)
    if len(one) and len(two):
        shared = shared_counts([sets[i] for i in one], [sets[i] for i in two])
        union = size[one][:, None] + size[two] - shared
        near = (100 * shared >= SIMILAR * union) & (part[one][:, None] != part[two])
        i, j = np.nonzero(near)
        a, b = ids[one[i]], ids[two[j]]
        if len(a):  # of a document's links into one component, the first says all
            _, keep = np.unique(np.column_stack([a, part[two[j]]]), axis=0, return_index=True)
            a, b = a[keep], b[keep]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def compare(meetings: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among ``meetings`` (place, doc_id, n_shingles, part, left, right): each place's left documents against its right ones.

    A place's sides are dealt over blocks of about :data:`BLOCK` documents each, or fewer if these are
    long, so no task holds more than two such blocks whatever the size of the group and its texts.
    """
    total = lambda side, n: F.sum(F.when(F.col(side), n).otherwise(0))
    blocks_of = lambda side: F.ceil(F.greatest(total(side, 1) / BLOCK, total(side, F.col("n_shingles")) / BLOCK_SHINGLES))
    sizes = meetings.groupBy("place").agg(blocks_of("left").alias("lefts"), blocks_of("right").alias("rights"))
    sized = meetings.join(stored(sizes, "place-sizes"), "place").where("lefts > 0 and rights > 0")
    own = F.xxhash64("doc_id")
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    one = sized.where("left").select(
        "place", "doc_id", "part", F.lit(True).alias("left"), F.pmod(own, "lefts").alias("i"), F.explode(every("rights")).alias("j")
    )
    two = sized.where("right").select(
        "place", "doc_id", "part", F.lit(False).alias("left"), F.explode(every("lefts")).alias("i"), F.pmod(own, "rights").alias("j")
    )
    blocks = stored(one.union(two), "blocks").join(texts, "doc_id")
    return blocks.groupBy("place", "i", "j").applyInArrow(verified_links, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """Near-copy groups of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links of at least :data:`SIMILAR` per cent
    lead to, and ``kept`` marks that document. A text without words (null, empty, blanks) is
    linked with nothing; one with fewer than five words is a single shingle. Rows that share a
    doc_id are one document. A row without doc_id stands alone and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    prints = stored(fingerprints(docs), "fingerprints")
    same = ["n_shingles", "low", "high"]
    firsts = stored(prints.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "equal-sets")
    members = stored(prints.join(firsts, same).where("doc_id is not null"), "members")

    buckets = members.where("doc_id = first").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    crowded = buckets.groupBy("band").agg(F.min("doc_id").alias("place"), F.count("*").alias("n")).where("n > 1")
    met = stored(buckets.join(stored(crowded.drop("n"), "crowded-bands"), "band"), "met")
    texts = stored(docs.join(met.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]), "met-texts")

    at_pivot = met.select("place", "doc_id", "n_shingles").distinct()
    pivot = F.col("doc_id") == F.col("place")
    stars = compare(at_pivot.select("*", F.col("doc_id").alias("part"), pivot.alias("left"), (~pivot).alias("right")), texts)
    stars = stored(stars, "star-links")

    parts = components(stars)
    sizes = parts.groupBy("component").agg(F.count("*").alias("size"))
    parts = stored(parts.join(sizes, "component"), "parts")
    placed = met.select("band", "doc_id", "n_shingles").join(parts, F.col("doc_id") == F.col("node"), "left").select(
        "band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("part"), F.coalesce("size", F.lit(1)).alias("size")
    )
    placed = stored(placed, "placed")
    largest = placed.groupBy("band").agg(
        F.max(F.struct("size", "part"))["part"].alias("place"), F.min("part").alias("low"), F.max("part").alias("high")
    )
    open_bands = stored(largest.where("low != high").select("band", "place"), "open-bands")
    apart = placed.join(open_bands, "band").select("place", "doc_id", "n_shingles", "part").distinct()
    rest = compare(apart.select("*", (F.col("part") != F.col("place")).alias("left"), F.lit(True).alias("right")), texts)

    copies = members.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    groups = components(stars.union(rest).union(copies))
    found = prints.select("doc_id", "n_shingles").join(groups, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
