"""Language identification with a string kernel and ridge regression.

Two texts are as alike as the share of character n-grams (one to four bytes long) that both
contain: the blended-spectrum presence kernel. Its Nyström form compares a text with a few
landmark texts only, and one-versus-rest kernel ridge regression weighs those similarities per
language. The kernel is linear in the presence vectors, so landmarks and weights fold into one
matrix, and a batch of documents is scored by a single matrix product.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.quality import held_out
from cohortscan.llm.words import LOWER, text_blocks

#: Documents from which the classifier is fitted, about: shared evenly among the languages.
TRAINING_DOCUMENTS = 2_000
#: Landmark texts among them, at most.
LANDMARKS = 200
#: Longest n-gram in bytes, and the number of slots that n-grams are hashed to.
LONGEST = 4
SLOTS = 1 << 15
#: Ridge penalty.
RIDGE = 0.01
#: Texts compared at once.
ROWS = 64

_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray


def presence(texts: pa.Array):
    """Batches of at most :data:`ROWS` rows of zeros and ones: which n-grams each text contains."""
    for block in text_blocks(texts):
        data = _PLAIN[block.data].astype(np.uint32)
        for first in range(0, len(block.offsets) - 1, ROWS):
            offsets = block.offsets[first : first + ROWS + 1]
            part = data[offsets[0] : offsets[-1]]
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            out = np.zeros((len(offsets) - 1, SLOTS), np.float32)
            flat, code = out.reshape(-1), np.zeros(len(part), np.uint32)
            for n in range(1, LONGEST + 1):
                if len(part) < n:
                    break
                code = code[: len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1 :] + np.uint32(n)
                inside = row[: len(code)] == row[n - 1 :]
                slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(17)
                flat[(row[: len(code)] * SLOTS + slot)[inside]] = 1
            yield out


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows scaled to length 1, which makes the kernel of a text with itself 1."""
    return rows / np.sqrt(np.maximum(rows.sum(1, keepdims=True), 1))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """A model of the ``lang`` values of ``docs`` (doc_id, text, lang); rows without text or lang are left out.

    About :data:`TRAINING_DOCUMENTS` rows take part, picked per language by a hash of their id.
    """
    docs = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    each = max(1, TRAINING_DOCUMENTS // len(counts))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, each / n))])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.try_element_at(share, F.col("lang")) * 1_000_000)

    def pack(parts):
        for part in parts:
            bits = [np.packbits(row.astype(bool)).tobytes() for rows in presence(part.column("text")) for row in rows]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(bits, pa.binary())], ["lang", "bits"])

    found = chosen.select("lang", "text").mapInArrow(pack, "lang string, bits binary").toPandas()
    found = found.sort_values(["lang", "bits"], ignore_index=True)
    languages = sorted(set(found["lang"]))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    bits = np.stack([np.frombuffer(b, np.uint8) for b in found["bits"]])
    rows_of = lambda at: unit(np.unpackbits(bits[at], axis=1).astype(np.float32))
    landmarks = rows_of(np.unique(np.linspace(0, len(bits) - 1, LANDMARKS).astype(int)))
    kernel = np.concatenate([rows_of(slice(i, i + ROWS)) @ landmarks.T for i in range(0, len(bits), ROWS)]).astype(float)
    target = np.where(found["lang"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    own = (landmarks @ landmarks.T).astype(float)
    inner = kernel.T @ kernel + RIDGE * len(bits) / len(own) * own + 1e-6 * np.eye(len(own))
    return LanguageModel(languages, landmarks.T @ np.linalg.solve(inner, kernel.T @ target).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from its ``text``.

    The score is the winner's share of the languages' soft-max. A text that is null or has no
    letter is ``und`` with score 0, as is every text when the model knows no language. Columns of
    these two names are replaced.
    """
    languages = np.array([*model.languages, "und"])

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not model.languages or not len(texts):
            return pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0})
        margin = np.concatenate([unit(rows) @ model.weights for rows in presence(pa.array(texts, pa.string()))])
        odds = np.exp(3 * (margin - margin.max(1, keepdims=True)))
        return pd.DataFrame({"lang_pred": languages[margin.argmax(1)], "score": (1 / odds.sum(1)).astype(float)})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    nothing = F.struct(F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    out = docs.select(*kept, F.when(lettered, predict("text")).otherwise(nothing).alias("_found"))
    return out.select(*kept, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them.

    Returns doc_id, held_out, lang_pred and score; a repeated document keeps each of its rows.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(docs.where(~held_out(4, 2)))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"
    )
