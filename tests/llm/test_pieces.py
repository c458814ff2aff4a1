"""Piece segmentation against all segmentations of short made-up texts, and exact round trips."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortscan.llm.pieces import LONG, Remembered, best_of_block, decode, encode, forward, read_vocabulary, solve_words
from cohortscan.llm.words import text_blocks

VOCABULARY = read_vocabulary()


def all_segmentations(text: str):
    if not text:
        yield 0.0, ()
    for end in range(1, min(len(text), VOCABULARY.longest) + 1):
        piece = text[:end]
        if piece in VOCABULARY.ids:
            own = VOCABULARY.scores[piece], (VOCABULARY.ids[piece],)
        elif end == 1:
            raw = piece.encode()
            own = VOCABULARY.byte_score * len(raw), tuple(VOCABULARY.byte_ids[b] for b in raw)
        else:
            continue
        for score, ids in all_segmentations(text[end:]):
            yield own[0] + score, own[1] + ids


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="the in\n▁é☃", min_size=1, max_size=9))
def test_best_segmentations_equal_the_best_of_all(text):
    every = {ids: score for score, ids in all_segmentations(" " + text)}
    (block,) = text_blocks(pa.array([text]))
    ((found,), (same,)) = best_of_block(block, Remembered(VOCABULARY, 4))
    assert same
    assert [score for score, _ in found] == pytest.approx(sorted(every.values(), reverse=True)[:4])
    assert len({tuple(ids.tolist()) for _, ids in found}) == len(found)
    assert all(every[tuple(ids.tolist())] == pytest.approx(score) for score, ids in found)


def test_every_segmentation_decodes_to_its_text(spark):
    texts = [None, "", " ", "  two  blanks ", "line\nbreak\r\n\t", "▁ is no blank", "日本 ☃ \U0001f600", "long " * 20_000, "x" * 50_000, "a", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("nbest", F.lit(1)).withColumn("ids", F.lit("x"))
    found = encode(docs, VOCABULARY, 3)
    assert found.columns == ["doc_id", "text", "ids", "nbest", "restored"]
    assert [r.restored for r in found.orderBy("doc_id").collect()] == [None] + [True] * (len(texts) - 1)
    each = found.select("text", F.explode("nbest.ids").alias("one"))
    assert each.where(decode(F.col("one"), VOCABULARY, spark) != F.col("text")).count() == 0
    assert found.where("nbest is null").count() == 1
    assert encode(docs.limit(0), VOCABULARY).count() == 0


def test_words_solved_together_equal_words_solved_alone():
    words = [" the", " naïveté", "\n", " ☃☃☃x", "     ", "x" * (LONG + 9), " internationalisation", " 日本語テキスト", "a", " <s>", "\x00", " é" * LONG]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    found = solve_words(data, np.cumsum([0, *(len(w.encode()) for w in words)]), VOCABULARY)
    for k, word in enumerate(words):
        best, second, ids = forward(word, VOCABULARY)
        assert found.score[k] == pytest.approx(best[-1]) and found.loss[k] == pytest.approx(best[-1] - second)
        own = found.ids[found.bounds[k] : found.bounds[k + 1]].tolist()
        assert own == list(ids)


def test_remembered_words_give_the_same_results():
    texts = ["the quick brown fox", "the  quick fox jumps", "", "over the lazy dog\n", "the quick brown fox"]
    known, out = Remembered(VOCABULARY, 3), []
    for text in texts:
        for block in text_blocks(pa.array([text])):
            out += best_of_block(block, known)[0]
    (block,) = text_blocks(pa.array(texts))
    together, same = best_of_block(block, Remembered(VOCABULARY, 3))
    assert same.all() and len(np.unique(known.key)) == len(known.key)
    assert [[(s, ids.tolist()) for s, ids in x] for x in out] == [[(s, ids.tolist()) for s, ids in x] for x in together]
