"""Quality classifier: boosted trees over statistics of each document.

The statistics are gathered in one pass over the texts and stored; training joins them with the
labels, and scoring walks the flattened trees over batches of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.stored import stored
from cohortscan.llm.trees import FlatTrees, fit_trees, tree_scores
from cohortscan.llm.words import per_text, rows_by_block, text_blocks, words_of

#: A document scoring at least this much counts as good.
GOOD = 0.3

#: Byte classes whose share of a text is a statistic.
CLASSES = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "bang": b"!",
    "bar": b"|",
    "symbol": b"#$%&*@^~_+=<>\\/{}[]",
    "line": b"\n",
    "blank": b" \t",
}
_CLASS = np.zeros(256, np.uint8)
for _k, _bytes in enumerate(CLASSES.values(), 1):
    _CLASS[list(_bytes)] = _k


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: size, byte-class shares, word lengths and repetition; an empty text has zeros."""
    out = []
    for block in text_blocks(texts):
        n = len(block.offsets) - 1
        sizes = np.diff(block.offsets)
        text_of = np.repeat(np.arange(n), sizes)
        shares = np.bincount(text_of * 16 + _CLASS[block.data], minlength=16 * n).reshape(n, 16)[:, 1 : len(CLASSES) + 1]
        words = words_of(block)
        bounds = per_text(words, n)
        count = np.diff(bounds)
        most, kinds = np.zeros(n), np.zeros(n)
        for i in np.flatnonzero(count):
            _, repeats = np.unique(words.hash[bounds[i] : bounds[i + 1]], return_counts=True)
            most[i], kinds[i] = repeats.max(), len(repeats)
        again = np.zeros(len(words.text), bool)
        again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
        some = np.maximum(count, 1)
        long = np.bincount(words.text, words.length > 12, n)
        out.append(np.column_stack([
            np.log1p(sizes), np.log1p(count), shares / np.maximum(sizes, 1)[:, None],
            np.bincount(words.text, words.length, n) / some, long / some,
            most / some, kinds / some, np.bincount(words.text, again, n) / some,
        ]))
    return np.concatenate(out) if out else np.zeros((0, len(CLASSES) + 7))


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every document."""

    def batches(parts):
        for part in parts:
            features = statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(list(features), pa.list_(pa.float64()))], ["doc_id", "features"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, features array<double>"
    )


def fit_quality(features: DataFrame, labels: DataFrame) -> FlatTrees:
    """Trees learned from the documents that ``labels`` (doc_id, quality) covers; null labels are left out."""
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("label"))
    return fit_trees(stored(features.join(stored(known, "quality-labels"), "doc_id"), "quality-training"))


def score_quality(features: DataFrame, trees: FlatTrees) -> DataFrame:
    """``features`` with ``score``, the probability that the document is good."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(tree_scores(trees, np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return features.withColumn("score", score("features"))


def good_rows(docs: DataFrame, trees: FlatTrees) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores at least :data:`GOOD`, read and judged in one pass."""

    def batches(parts):
        for part, _ in rows_by_block(parts):
            yield part.filter(pa.array(tree_scores(trees, statistics(part.column("text"))) >= GOOD))

    return docs.mapInArrow(batches, docs.schema)


def held_out(buckets: int, bucket: int):
    """Whether a document belongs to the part kept from training: by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets == bucket


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 if the score is at least
    :data:`GOOD`). Null and empty texts are scored like any other. A repeated document keeps
    each of its rows.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    features = stored(document_statistics(docs), "quality-statistics")
    trees = fit_quality(features.where(~held_out(5, 0)), labels)
    return score_quality(features, trees).select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
