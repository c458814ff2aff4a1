"""The ready-made corpus queries return the columns their readers rely on, checked against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from cohortscan.llm import class_model, language_id, near_copies, personal_data, pieces, quality, top_products, toxicity
from test_operators import plain_patterns


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def held_out(doc_id: int, buckets: int, bucket: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % buckets == bucket


@pytest.mark.parametrize(("query", "buckets", "bucket"), [(quality.document_quality, 5, 0), (toxicity.document_toxicity, 4, 2)])
def test_scores_and_predictions(spark, folder, documents, query, buckets, bucket):
    rows = query(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) and r.held_out == held_out(r.doc_id, buckets, bucket) for r in rows)


def test_languages(spark, folder, documents):
    rows = language_id.document_languages(spark, folder).collect()
    known = {r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang").distinct().collect()} | {"und"}
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    assert all(r.lang_pred in known and 0 <= r.score <= 1 and r.held_out == held_out(r.doc_id, 4, 2) for r in rows)


def test_personal_data_digests(spark, folder, documents):
    kinds = personal_data.KINDS
    for r in personal_data.document_personal_data(spark, folder).collect():
        found = plain_patterns(documents[r.doc_id] or "")
        assert [r[f"n_{k}"] for k in kinds] == [sum(kinds[x] == k for _, x, _ in found) for k in kinds]
        text = ",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in found)
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert set(filter(None, text.split(","))) <= set(r.spans.split(","))


def test_near_copy_columns(spark, folder, documents):
    rows = near_copies.document_copies(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    assert all(r.component_id <= r.doc_id and r.kept == (r.component_id == r.doc_id) for r in rows)


def test_neighbours_round_down_and_skip_unusable_vectors(spark, tmp_path):
    dice = np.random.default_rng(8)
    rows = [(i, dice.normal(0, 0.1, 6).tolist()) for i in range(201)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (400, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in table.where("vec_id < 300").collect()}
    expected = []
    for q in (0, 100, 200):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:10]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_products.embedding_neighbours(spark, str(tmp_path)).collect())) == expected


def test_likelihoods(spark, folder, documents):
    rows = class_model.document_likelihood(spark, folder).collect()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in documents.items()}
    training = [w for i, w in words.items() if not held_out(i, 7, 2)]
    assert {r.train_tokens for r in rows} == {sum(len(w) + 1 for w in training)}
    assert all(r.n_tokens == len(words[r.doc_id]) + 1 and r.held_out == held_out(r.doc_id, 7, 2) and r.score < 0 for r in rows)


def test_pieces_of_documents(spark, folder, documents):
    rows = pieces.document_pieces(spark, folder).collect()
    assert all(r.restored is (None if documents[r.doc_id] is None else True) for r in rows)
    assert all(documents[r.doc_id] is None or r.n_pieces == len(r.nbest[0].ids) for r in rows)
