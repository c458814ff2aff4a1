"""Toxicity: boosted trees over lexicon, address, shouting and disguise rates, with calibrated scores.

A lexicon of word beginnings is learned from labelled documents, so it needs no word list and
covers any language the labels cover. Words are compared after undoing common disguises
(``st.upid``, ``1d1ot``). Dense features feed boosted trees, and isotonic regression on rows the
trees have not seen turns their scores into probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.quality import held_out
from cohortscan.llm.stored import stored
from cohortscan.llm.trees import fit_trees, tree_scores
from cohortscan.llm.words import LOWER, SPACE, Block, per_text, running_hash, span_hash, text_blocks, words_of

#: A document scoring at least this much counts as toxic.
TOXIC = 0.3
#: Labelled documents from which the lexicon is learned, at most.
LEXICON_DOCUMENTS = 20_000
#: Lengths in bytes of the word beginnings that can be terms, beside whole words.
BEGINNINGS = (4, 5, 6, 7, 8)

#: Ways to address a reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro"
)
#: Characters that stand in for a letter inside a word.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_UNMASKED = LOWER.copy()
for _from, _to in STAND_INS.items():
    _UNMASKED[ord(_from)] = ord(_to)
_STANDS_IN = _UNMASKED != LOWER


class Lexicon(NamedTuple):
    """Term hashes in ascending order, and how strongly each speaks for toxicity (log odds)."""

    term: np.ndarray
    weight: np.ndarray


def unmasked(block: Block) -> tuple[Block, np.ndarray]:
    """The block with letters and blanks only, stand-ins undone; and each text's count of disguised letters."""
    data = block.data
    letter = _LETTER[data]
    inner = np.zeros(len(data), bool)
    inner[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & ~SPACE[data[1:-1]]
    # The neighbours of a text's first and last byte belong to other texts.
    filled = np.diff(block.offsets) > 0
    inner[block.offsets[:-1][filled]] = inner[block.offsets[1:][filled] - 1] = False
    swap = inner & _STANDS_IN[data]
    keep = letter | SPACE[data] | swap
    moved = np.concatenate([[0], np.cumsum(keep)])
    masks = np.concatenate([[0], np.cumsum(inner)])
    plain = np.where(swap, _UNMASKED[data], LOWER[data])[keep]
    return Block(block.first, plain, moved[block.offsets]), np.diff(masks[block.offsets])


def terms_of(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """Hashes of each word and of its beginnings."""
    sums = running_hash(data)
    return [span_hash(sums, start, start + np.minimum(length, most)) for most in (*BEGINNINGS, 1 << 40)]


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Terms that toxic documents use far more often than others.

    A term has to occur in 2 % of the toxic documents, which bounds how many there are.
    Learned from at most :data:`LEXICON_DOCUMENTS` rows of ``labels`` (doc_id, toxic), chosen by
    a hash of their id; repeated texts count once. Each term counts once per document.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEXICON_DOCUMENTS)
    sample = docs.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    sample = stored(sample, "toxicity-sample")

    def count(parts):
        for part in parts:
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for block in text_blocks(part.column("text")):
                plain, _ = unmasked(block)
                words = words_of(plain)
                bounds = per_text(words, len(plain.offsets) - 1)
                terms = np.column_stack(terms_of(plain.data, words.start, words.length))
                own = [np.unique(terms[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                side = np.repeat(toxic[block.first : block.first + len(own)], [len(x) for x in own])
                kinds, at = np.unique(np.concatenate(own), return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(kinds.view(np.int64)),
                    pa.array(np.bincount(at, side, len(kinds)).astype(np.int64)),
                    pa.array(np.bincount(at, ~side, len(kinds)).astype(np.int64)),
                ], ["term", "toxic", "clean"])

    total = sample.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = total[0] or 0, total[1] - (total[0] or 0)
    weight = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("clean") + 0.5) / (good + 1))
    terms = (
        sample.mapInArrow(count, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= max(3, 0.02 * bad))
        .withColumn("weight", weight)
        .where("weight >= 2")
        .toPandas()
    )
    term = terms["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(term)
    return Lexicon(term[order], terms["weight"].to_numpy(float)[order])


def weights_of(terms: list[np.ndarray], lexicon: Lexicon) -> np.ndarray:
    """Each word's strongest weight, 0 for words outside the lexicon."""
    out = np.zeros(len(terms[0]))
    if len(lexicon.term):
        seen = np.zeros(1 << 16, bool)
        seen[lexicon.term >> np.uint64(48)] = True
        for hashes in terms:
            maybe = np.flatnonzero(seen[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(lexicon.term, hashes[maybe]), len(lexicon.term) - 1)
            out[maybe] = np.maximum(out[maybe], np.where(lexicon.term[at] == hashes[maybe], lexicon.weight[at], 0))
    return out


def toxicity_features(texts: pa.Array, lexicon: Lexicon, near: int = 5) -> np.ndarray:
    """One row per text; an empty text has zeros. ``near`` is the reach of second-person words, in words."""
    names = pa.array([SECOND_PERSON])
    second = np.sort(words_of(next(text_blocks(names))).hash)
    out = [np.zeros((0, 11))]
    for block in text_blocks(texts):
        n = len(block.offsets) - 1
        size = np.maximum(np.diff(block.offsets), 1)
        plain, masks = unmasked(block)
        words = words_of(plain)
        bounds = per_text(words, n)
        weight = weights_of(terms_of(plain.data, words.start, words.length), lexicon)
        hit = weight > 0
        addressed = np.isin(words.hash, second)
        calls = np.concatenate([[0], np.cumsum(addressed)])
        at = np.arange(len(hit))
        low = np.maximum(at - near, bounds[words.text])
        high = np.minimum(at + near + 1, bounds[words.text + 1])
        close = hit & (calls[high] > calls[low])
        some = np.maximum(np.diff(bounds), 1)
        strongest = np.zeros(n)
        np.maximum.at(strongest, words.text[hit], weight[hit])
        share = lambda member: np.diff(np.concatenate([[0], np.cumsum(member)])[block.offsets]) / size
        total = lambda values: np.bincount(words.text, values, n)
        out.append(np.column_stack([
            total(weight) / some, total(hit) / some, np.log1p(total(hit)), strongest,
            total(close) / some, total(addressed) / some,
            share((block.data >= 65) & (block.data <= 90)), share(block.data == 33),
            share((block.data > 32) & (block.data < 127) & ~_LETTER[block.data]),
            masks / some, np.log1p(np.diff(bounds)),
        ]))
    return np.concatenate(out)


def document_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``features`` of every document."""

    def batches(parts):
        for part in parts:
            rows = pa.array(list(toxicity_features(part.column("text"), lexicon)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), rows], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, features array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic).

    Null labels are left out and repeated ones count once, as toxic if any says so. Null texts
    count as empty and are scored too. A quarter of the labelled rows calibrates the scores.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = stored(known, "toxicity-labels")
    features = stored(document_features(docs, learn_lexicon(docs, known)), "toxicity-features")
    training = stored(features.join(known.withColumnRenamed("toxic", "label"), "doc_id"), "toxicity-training")
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    trees = fit_trees(training.where(~apart))

    @F.pandas_udf("double")
    def raw(rows: pd.Series) -> pd.Series:
        return pd.Series(tree_scores(trees, np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    marked = training.where(apart).select(raw("features").alias("raw"), F.col("label").cast("double"))
    edges, levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    if not marked.isEmpty():
        fitted = IsotonicRegression(featuresCol="raw").fit(marked)
        edges, levels = fitted.boundaries.toArray(), fitted.predictions.toArray()

    @F.pandas_udf("double")
    def calibrated(values: pd.Series) -> pd.Series:
        return pd.Series(np.interp(values, edges, levels))

    return features.select("doc_id", calibrated(raw("features")).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 if the score is at least
    :data:`TOXIC`); a repeated document keeps each of its rows.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(4, 2))
    return score_toxicity(docs, labels).select(
        "doc_id",
        held_out(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
