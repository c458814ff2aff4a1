"""Training sequences, token alignment and whitening against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortscan.llm import alignment, packing, whitening
from cohortscan.llm.byte_pairs import read_byte_pairs

DOCS = "doc_id long, text string"
TEXTS = [
    None, "", " ", "a", "Two words", "Two words", "naïve façade — 日本語 ☃ \U0001f600\U0001f600", "▁ is no blank", "  tabs\t\tand\r\n\r\nlines  ",
    "<|endoftext|> is <s> a name </s>", "don't WE'LL 12345 ½ x²", "x" * 9_000, "word " * 5_000, " " * 1_100_000 + "end", "\x00\x7f​\xad", "12,5 % of all",
]


def odd_documents(spark):
    """All texts, one row without id, and further columns with clashing names."""
    rows = [*enumerate(TEXTS), (None, "no id"), (4, "Two words")]
    return spark.createDataFrame([(*r, "x", 1) for r in rows], f"{DOCS}, ids string, length int")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(tokenizer, text: str, special: bool) -> list[int]:
    tokenizer.encode_special_tokens = not special
    return tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="a b's\n\té1²日　\xa0\x85​!<|>endoftext", max_size=30), st.booleans())
def test_ids_equal_those_of_the_tokenizer_file(tokenizer, text, special):
    assert BYTE_PAIRS.encode(text, special).tolist() == ids_of(tokenizer, text, special)


BYTE_PAIRS = read_byte_pairs()


def test_sequences_hold_every_id_once_and_need_no_padding(spark, tokenizer, tmp_path):
    docs = odd_documents(spark)
    packed = packing.write_buckets(packing.sequences(docs, BYTE_PAIRS), f"{tmp_path}/buckets")
    rows = packed.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(len(r.ids) == r.length <= packing.LONGEST and r.length & (r.length - 1) == 0 for r in rows)
    assert {p.name for p in (tmp_path / "buckets").iterdir() if p.is_dir()} == {f"length={r.length}" for r in rows}
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        whole = [*ids_of(tokenizer, text or "", True), packing.END]
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        own = own[::2] if doc_id == 4 else own
        assert [i for r in own for i in r.ids] == whole and {r.doc_tokens for r in own} == {len(whole)}
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert len(own) == len(whole) // packing.LONGEST + (len(whole) % packing.LONGEST).bit_count()
    sums = {r.sequence_id: r.ids_crc32 for r in packing.with_checksums(packed).collect()}
    assert sums == {r.sequence_id: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows}
    assert packing.sequences(docs.limit(0), BYTE_PAIRS).count() == 0
    with pytest.raises(ValueError):
        packing.sequences(docs, BYTE_PAIRS, 1000)


def plain_groups(text: str | None, tokenizer, pieces) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Groups by comparing all ends."""
    if not text:
        return []
    values = {i: b for b, i in BYTE_PAIRS.ranks.items()}
    a = [(i, values[i]) for i in ids_of(tokenizer, " " + text, False)]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return []
    sides = []
    for tokens in (a, b):
        ends = np.cumsum([len(x) for _, x in tokens]).tolist()
        sides.append(list(zip(ends, (i for i, _ in tokens), strict=True)))
    both = sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]})
    cut = lambda side, low, high: tuple(i for e, i in side if low < e <= high)
    if len(both) * len(a) > 4e7:  # a long run of single tokens
        assert len(a) == len(b) == len(both)
        return [((x,), (y,)) for (x, _), (y, _) in zip(a, b, strict=True)]
    return [(cut(sides[0], low, high), cut(sides[1], low, high)) for low, high in zip([0, *both], both)]


@pytest.mark.parametrize("at_once", [1, 700, alignment.LINKS])
def test_alignment_equals_comparing_all_ends(spark, tokenizer, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "LINKS", at_once)
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    dice = random.Random(7)
    texts = [t for t in TEXTS if len(t or "") < 10_000] + ["".join(dice.choices("abcdehinorst  é1", k=400)) for _ in range(20)]
    spark.createDataFrame(list(enumerate(texts)), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in alignment.document_alignment(spark, str(tmp_path)).collect()}
    groups = {i: plain_groups(t, tokenizer, pieces) for i, t in enumerate(texts)}
    count = Counter((a[-1], b[-1]) for own in groups.values() for a, b in own)
    most: Counter = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    assert sum(not own for own in groups.values()) < 6
    for i, own in groups.items():
        linked = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        assert tuple(found[i]) == (
            i, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
            sum(count[x] == most[x[1]] for x in linked), sum(count[x] for x in linked),
            hashlib.sha256(text.encode()).hexdigest() if own else "",
        )


def test_alignment_of_odd_rows(spark):
    tokenizers = alignment.read_tokenizers()
    docs = odd_documents(spark)
    rows = alignment.align(docs, tokenizers).collect()
    assert len(rows) == len(TEXTS) + 2
    assert all(sum(r.a_sizes) == len(r.a_ids) and sum(r.b_sizes) == len(r.b_ids) and len(r.a_sizes) == len(r.b_sizes) for r in rows)
    assert alignment.align(docs.limit(0), tokenizers).count() == 0
    assert alignment.count_links(alignment.summarize(docs.limit(1), tokenizers)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60))), min_size=1, max_size=5))
def test_shared_cuts_are_all_common_ends(texts):
    a = [100 * i + x for i, (own, _) in enumerate(texts) for x in [*sorted(own), 99]]
    b = [100 * i + x for i, (_, own) in enumerate(texts) for x in [*sorted(own), 99]]
    bounds = np.cumsum([0, *(len(own) + 1 for own, _ in texts)])
    assert alignment.shared_cuts(np.array(a), np.array(b), bounds).tolist() == [x in set(b) for x in a]


def test_inertia_counts_and_leading_components():
    dice = np.random.default_rng(5)
    for n, repeated in ((1, 0), (2, 0), (7, 3), (40, 0), (64, 5)):
        turn = np.linalg.qr(dice.standard_normal((n, n)))[0]
        values = np.sort(dice.gamma(0.5, 100, n))[::-1]
        values[:repeated] = values[0]
        a = turn * values @ turn.T
        a = (a + a.T) / 2
        for shift in (0.5 * values[0], 1.5 * values[0], -1.0, *(values[:-1] + values[1:]) / 2):
            if np.abs(values - shift).min() > 1e-9 * values[0]:
                assert whitening.above(a, shift) == (values > shift).sum()
        found, vectors = whitening.leading(a, 8)
        assert found == pytest.approx(values[: len(found)], rel=1e-9) and len(found) == min(n, 8)
        assert vectors @ vectors.T == pytest.approx(np.eye(len(found)), abs=1e-12)
        assert a @ vectors.T == pytest.approx(vectors.T * found, abs=1e-9 * values[0])
    assert whitening.above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert len(whitening.leading(np.zeros((3, 3)), 8)[0]) == len(whitening.leading(np.zeros((0, 0)), 8)[0]) == 0


def write_embeddings(spark, folder, rows) -> str:
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitened_embeddings_equal_a_full_decomposition(spark, tmp_path):
    dice = np.random.default_rng(6)
    e = (dice.standard_normal((400, 12)) * np.arange(1, 13)).astype(np.float32)
    rows = [(i, x.tolist()) for i, x in enumerate(e)]
    odd = [(900, None), (901, [1.0, None] * 6), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    found = whitening.embedding_components(spark, write_embeddings(spark, tmp_path, rows + odd)).toPandas()
    x = np.floor(1024 * e.astype(float)) + 100_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 8 * 400 and set(found["n"]) == {400} and found["identity_error"].max() < 1e-9
    for c, own in found.groupby("component"):
        own = own.sort_values("vec_id")
        expected = (x - x.mean(0)) @ vectors[:, -c] / np.sqrt(values[-c])
        assert np.abs(own["whitened"].to_numpy()) == pytest.approx(np.abs(expected), abs=1e-8)
        assert own["explained"].to_numpy() == pytest.approx(values[-c] / values.sum())
        assert own["deviation"].tolist() == ((400 * x - x.sum(0)).astype(np.int64) ** 2).sum(1).tolist()


def test_whitening_of_few_equal_and_no_vectors(spark, tmp_path):
    for name, rows, components in (
        ("none", [(1, None)], 0), ("one", [(1, [1.0, 2.0])], 0), ("equal", [(1, [1.0]), (1, [1.0])], 0),
        ("two", [(1, [1.0, 2.0, 0.0]), (2, [3.0, 1.0, 0.0])], 1), ("lengths", [(1, [1.0]), (2, [3.0, 1.0]), (2, []), (3, [1.0, 1.0])], 2),
    ):
        found = whitening.embedding_components(spark, write_embeddings(spark, tmp_path / name, rows)).collect()
        assert len(found) == components * len(rows), name
        assert all(r.identity_error < 1e-9 for r in found)
