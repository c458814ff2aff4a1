"""Each corpus operator on small made-up rows, odd ones included, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from cohortscan.llm import class_model, decontamination, language_id, licenses, near_copies, personal_data, quality, top_products, toxicity
from cohortscan.llm.words import text_blocks, words_of

DOCS = "doc_id long, text string"
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ra ne si to lu".split()]


def prose(seed: int, n: int) -> list[str]:
    """Made-up words in a made-up order."""
    return random.Random(seed).choices(WORDS, k=n)


def odd_documents(spark):
    """Null, empty, blank and very long texts, a row without id, a repeated row and columns with clashing names."""
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "x"), (5, " ".join(prose(1, 30_000))), (None, "no id here"), (6, "one two"), (6, "one two")]
    columns = "n_shingles int, score string, spans string, key int, place int, digest string"
    return spark.createDataFrame([(*r, 1, "a", "b", 2, 3, "c") for r in rows], f"{DOCS}, {columns}")


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def groups_by_all_pairs(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {k: shingles(v) for k, v in texts.items()}
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and label[a] > label[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return label


def test_near_copies_equal_all_pairs(spark):
    """Chains of edits, where neighbours are alike but the ends are not, and unrelated texts."""
    texts: dict[int, str | None] = {0: None, 1: "", 2: "a b", 3: "A  b", 4: "a b c"}
    for family in range(4):
        current = prose(family, 120)
        for step in range(12):
            texts[100 * (family + 1) + step] = " ".join(current)
            current = current.copy()
            current[random.Random(step).randrange(120)] = f"edit{step}"
    found = near_copies.near_copies(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_all_pairs(texts)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_sizes_that_rule_near_copies_out():
    sizes = np.arange(1, 60)
    low, high = near_copies.alike_in_size(sizes, sizes)
    for a, x, y in zip(sizes.tolist(), low.tolist(), high.tolist(), strict=True):
        assert sizes[x:y].tolist() == [b for b in sizes.tolist() if 100 * min(a, b) >= 75 * max(a, b)]


@pytest.mark.parametrize(("documents", "held"), [(3, 1 << 20), (512, 500)])
def test_near_copies_in_small_blocks(spark, monkeypatch, documents, held):
    """Texts of very different lengths from one source, dealt over many blocks."""
    monkeypatch.setattr(near_copies, "BLOCK", documents)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", held)
    source = prose(3, 400)
    texts = {i: " ".join(source[: 40 + 9 * i]) for i in range(40)}
    found = near_copies.near_copies(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_all_pairs(texts)


def test_near_copies_compare_members_that_only_resemble_each_other(spark):
    """Many texts around one original, some too far from it but near to another text."""
    base, texts = prose(9, 100), {}
    for i in range(60):
        own, dice = base.copy(), random.Random(i)
        for _ in range(dice.randrange(9)):
            own[dice.randrange(0, 100, 7)] = f"w{dice.randrange(3)}"
        texts[i] = " ".join(own)
    found = near_copies.near_copies(spark.createDataFrame(list(texts.items()), DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_all_pairs(texts)


def test_near_copies_of_odd_rows(spark):
    rows = near_copies.near_copies(odd_documents(spark)).collect()
    assert len(rows) == 8
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, None: None}
    assert all(r.kept for r in rows)
    assert near_copies.near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_corpus_keeps_one_row_of_repeated_documents(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, "other words"), (None, "no id"), (None, "no id")]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], *rows[3:]], key=str)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_patterns(text: str) -> list[tuple[int, int, int]]:
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if fine[kind]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="a.@-_+1 02(9é", max_size=60))
def test_personal_data_patterns_equal_plain_expressions(text):
    assert personal_data.patterns(text) == plain_patterns(text)


def test_personal_data_spreads_to_repetitions(spark):
    """Made-up contacts: the second mention lacks what the patterns need."""
    text = "é write jane@example.org or jane (at) example.org, not 4111 1111 1111 1112"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], DOCS)
    field = personal_data.fit_field(docs)
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    assert [text[s.start : s.end] for s in rows[1].base_spans] == ["jane@example.org"]
    assert [text[s.start : s.end] for s in rows[1].spans] == ["jane@example.org", "jane (at) example.org"]
    assert rows[2].spans == rows[3].spans == []
    odd = odd_documents(spark)
    assert personal_data.find_personal_data(odd, field).count() == 8
    clean = personal_data.redact(docs, field).collect()
    assert clean[0].text == "é write <email> or <email>, not 4111 1111 1111 1112" and clean[1].text is None


def test_personal_data_spreads_to_every_repetition(spark):
    """Made-up phone numbers, in a corpus where bare numbers of ten digits are rarely personal."""
    others = [(i, f"order {2000000000 + 7919 * i} and {3000000000 + 6007 * i}") for i in range(100, 400)]
    full, bare = "+1 (017) 555-7713", "0175557713"
    texts = {n: " or ".join([full] + [bare] * n) for n in (1, 2, 3, 40)} | {50: f"{bare} or {bare} or {full} or {bare}"}
    docs = spark.createDataFrame([*others, *texts.items()], DOCS)
    field = personal_data.fit_field(spark.createDataFrame(others, DOCS))
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(docs, field).collect()}
    assert {n: found[n] for n in texts} == {n: ["phone"] * (n + 1 if n < 50 else 4) for n in texts}
    assert not any(found[i] for i, _ in others)


def test_licenses_ignore_case_punctuation_spelling_and_copyright_lines(spark):
    known = licenses.known_licenses(spark)
    mit = next(r.text for r in known.collect() if r.license_id == "MIT" and len(r.text) > 99)
    changed = mit.replace("MIT License", "the m.i.t. licence").replace("Copyright (c) <year> <copyright holders>", "(c) 1999 A. Person")
    changed = changed.upper().replace("THE M.I.T.", "MIT").replace("\n", "\r\n")
    docs = spark.createDataFrame([(1, changed), (2, mit + " not"), (3, None), (4, "!?"), (5, "LICENSED UNDER CC BY 4.0")], DOCS)
    found = {r.doc_id: r for r in licenses.match_licenses(docs, known).collect()}
    assert [found[i].license_id for i in range(1, 6)] == ["MIT", None, None, None, "CC-BY-4.0"]
    assert found[5].digest == hashlib.sha256(b"licensed under cc by 4 0").hexdigest()
    assert found[3].digest is None and found[4].digest is None
    assert licenses.match_licenses(odd_documents(spark), known).count() == 8


def test_licenses_on_one_line_and_within_texts(spark, tmp_path):
    """Made-up holders; a licence that follows its copyright notice on the same line, and notices inside other texts."""
    mit = next(r.text for r in licenses.known_licenses(spark).collect() if r.license_id == "MIT" and len(r.text) > 99)
    body = " ".join(mit[mit.index("Permission") :].split())
    known = spark.createDataFrame([("Own", body), ("Short", "Do as you like.\n\nBut ask."), ("MIT", "Released under the MIT License.")], "license_id string, text string")
    texts = [
        f"Copyright (c) 2020 A. Person All rights reserved. {body}", "Copyright (c) 2020 A. Person", f"{body} more",
        "Some text.\n(released under the mit licence.)\nMore.", f"Intro\n\n{body}\n\nDo as you like. But ask!", "Do as you like.", None, "",
    ]
    docs = spark.createDataFrame([*enumerate(texts), (None, body)], DOCS)
    found = {r.doc_id: r.license_id for r in licenses.match_licenses(docs, known).collect()}
    assert found == {None: "Own", 0: "Own"} | dict.fromkeys(range(1, 8))
    within = {r.doc_id: r.license_ids for r in licenses.notices_in(docs, known).collect()}
    assert within == {0: ["Own"], 3: ["MIT"], 4: ["Own", "Short"]}
    digest = lambda text: hashlib.sha256(" ".join(re.findall(r"[^\W_]+", text.lower())).encode()).hexdigest()
    plain = {digest(r.text.replace("licence", "license")): r.license_id for r in known.collect()}
    for i, text in enumerate(texts[3:6], 3):
        parts = {digest(x) for x in [*text.replace("licence", "license").split("\n"), *text.replace("licence", "license").split("\n\n")]}
        assert sorted({plain[d] for d in parts & set(plain)}) == within.get(i, [])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert licenses.document_licenses(spark, str(tmp_path)).count() == len(texts) + 1


def test_benchmark_items_equal_comparing_every_window(spark):
    """Items of several lengths, edited more and more, at the beginning, middle and end of texts."""
    items = {k: prose(60 + k, 8 + 9 * k) for k in range(5)}
    docs = {}
    for seed in range(60):
        dice = random.Random(seed)
        middle = list(items[seed % 5])
        for _ in range(dice.randrange(4)):
            middle[dice.randrange(len(middle))] = dice.choice(WORDS)
        docs[seed] = prose(seed + 200, dice.choice([0, 30])) + middle[dice.randrange(3) :] + prose(seed + 300, dice.choice([0, 30]))
    runs = lambda w: [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    expected = set()
    for d, text in docs.items():
        for k, item in items.items():
            own, all_runs = Counter(runs(item)), runs(text)
            size = sum(own.values())
            for i in range(max(1, len(all_runs) - size + 1)):
                window = Counter(all_runs[i : i + size])
                if (window & own).total() >= 0.75 * (window | own).total():
                    expected.add((d, k))
    found = decontamination.find_benchmark_items(
        spark.createDataFrame([(d, " ".join(w)) for d, w in docs.items()], DOCS),
        spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and 10 < len(expected) < 60


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark):
    item, edited = prose(20, 40), prose(20, 40)
    edited[3] = "other"
    far = [w if i % 4 else "x" for i, w in enumerate(item)]
    around = lambda middle, seed: " ".join(prose(seed, 300) + middle + prose(seed + 50, 300))
    docs = [(1, around(item, 1)), (2, around(edited, 2).upper()), (3, around(far, 3)), (4, around([], 4)), (5, None), (6, " ".join(item))]
    items = [(7, " ".join(item)), (8, "too short"), (9, None), (7, " ".join(item))]
    find = lambda rows, known: decontamination.find_benchmark_items(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(known, "item_id long, text string")
    ).collect()
    found = {r.doc_id: r for r in find(docs, items)}
    assert sorted(found) == [1, 2, 6] and all(r.item_id == 7 for r in found.values())
    assert (found[1].first_word, found[1].end_word, found[1].similarity) == (300, 340, 1.0)
    assert find(docs, []) == [] and find([], items) == []
    assert decontamination.find_benchmark_items(odd_documents(spark), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_short_benchmark_items_are_found_by_their_exact_words(spark):
    docs = [(1, "Too  short"), (2, "this is too short a text, too short"), (3, "too"), (4, "too\nshort now"), (5, "one two three four"), (6, "tooshort"), (7, "short too")]
    items = spark.createDataFrame([(8, "too short"), (9, "one two three four"), (10, "")], "item_id long, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, DOCS), items).collect()
    assert sorted(map(tuple, found)) == [(1, 8, 0, 2, 1.0), (2, 8, 2, 4, 1.0), (4, 8, 0, 2, 1.0), (5, 9, 0, 4, 1.0)]


@pytest.mark.parametrize("numbers", [13, 1 << 18])
def test_top_products_equal_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(top_products, "QUERIES", numbers)
    monkeypatch.setattr(top_products, "CANDIDATES", 60 * numbers)
    dice = np.random.default_rng(3)
    rows = [(i, dice.integers(-9, 9, 6).tolist()) for i in range(500)] + [(500, [1, 2]), (501, [0] * 6), (3, [1] * 6)]
    schema = "vec_id long, vector array<long>"
    vectors = spark.createDataFrame(rows, schema)
    queries = vectors.where("vec_id % 100 = 0")
    found = sorted(map(tuple, top_products.top_products(vectors, queries, 7).collect()))
    product = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    expected = []
    for q, own in rows:
        if q % 100 == 0:
            best = sorted((-product(own, v), i) for i, v in rows if i != q)[:7]
            expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert found == sorted(expected)
    few = spark.createDataFrame(rows[:3], schema)
    assert top_products.top_products(few, few, 10).count() == 6
    assert top_products.top_products(few.limit(0), few.limit(0), 10).count() == 0
    with pytest.raises(ValueError):
        top_products.top_products(spark.createDataFrame([(1, [1 << 27]), (2, [1])], schema), few)


def test_language_model_base_scores_and_gain(spark):
    """Two made-up languages that never mix: knowing the class before must help."""
    two = lambda i: " ".join(w if i % 2 else w[::-1] for w in prose(i, 60))
    rows = [(i, two(i)) for i in range(80)] + [(80, None), (81, "never seen before"), (81, "never seen before")]
    docs = spark.createDataFrame(rows, DOCS)
    training = docs.where("doc_id < 60")
    counts = class_model.count_words(training)
    model = class_model.fit_classes(training, counts)
    found = class_model.score_texts(docs, model).collect()
    count: dict[str | None, int] = {None: 60}
    for i, text in rows[:60]:
        for w in words(text):
            count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    assert (model.total, model.kinds, len(found)) == (total, len(count), len(rows))
    texts = dict(rows)
    for r in found:
        tokens = [*words(texts[r.doc_id]), None]
        base = sum(math.log10((count.get(w, 0) + 1) / (total + len(count) + 1)) for w in tokens)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in count for w in tokens))
        assert r.base_score == pytest.approx(base)
    later = [r for r in found if 60 <= r.doc_id < 80]
    assert sum(r.score for r in later) > sum(r.base_score for r in later) + 100
    none = docs.limit(0)
    empty = class_model.count_words(none)
    untrained = class_model.score_texts(docs, class_model.fit_classes(none, empty)).collect()
    assert len(untrained) == len(rows) and {(r.base_score, r.n_known) for r in untrained} == {(0.0, 0)}


def test_language_model_gives_every_word_a_class(spark, monkeypatch):
    """Two made-up languages that never mix, most of whose words are not exchanged."""
    monkeypatch.setattr(class_model, "CLUSTERED", 40)
    rows = [(i, " ".join(w if i % 2 else w[::-1] for w in prose(i, 60))) for i in range(120)]
    docs = spark.createDataFrame([*rows, (120, "never seen before"), (121, "")], DOCS)
    training = docs.where("doc_id < 100")
    model = class_model.fit_classes(training, class_model.count_words(training))
    hashed = {}
    for w in {w for _, text in rows for w in words(text)} | {"never", "seen", "before"}:
        (block,) = text_blocks(pa.array([w]))
        hashed[w] = int(words_of(block).hash.view(np.int64)[0])
    known = dict(zip(model.word.view(np.int64).tolist(), zip(model.group.tolist(), model.count.tolist(), strict=True), strict=True))
    known |= {r.word: (r.group, r.n) for r in model.others.collect()}
    assert len(known) == model.kinds - 1 == 100 and min(g for g, _ in known.values()) > 1
    found = {r.doc_id: r for r in class_model.score_texts(docs, model).collect()}
    for i, text in [*rows, (120, "never seen before"), (121, "")]:
        before, score = 0, 0.0
        for w in [*words(text), None]:
            group, n = (0, 100) if w is None else known.get(hashed[w], (1, 0))
            usual = (n + 1) / (model.total + model.kinds + 1)
            score += math.log10(class_model.MIX * model.link[before, group] * max(n, 1) + (1 - class_model.MIX) * usual)
            before = group
        assert found[i].score == pytest.approx(score)
    later = [found[i] for i in range(100, 120)]
    assert sum(r.score for r in later) > sum(r.base_score for r in later) + 200
    sizes = np.bincount([g for g, _ in known.values()], [n for _, n in known.values()], class_model.CLASSES + 2)
    sizes[0], sizes[1] = 100, 1
    assert (model.link * sizes).sum(1) == pytest.approx(1)


def test_language_identification_of_held_out_texts(spark):
    rows = [(i, " ".join(w[::-1] if i % 2 else w for w in prose(i, 40)), "ab"[i % 2]) for i in range(120)]
    docs = spark.createDataFrame([*rows, (200, None, "a"), (201, "12 !", None)], f"{DOCS}, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 80"))
    found = {r.doc_id: r for r in language_id.identify_language(docs.drop("lang"), model).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows[80:])
    assert found[200].lang_pred == found[201].lang_pred == "und"
    assert language_id.identify_language(odd_documents(spark), language_id.fit_languages(docs.limit(0))).count() == 8


def test_quality_and_toxicity_of_held_out_texts(spark):
    """Junk is made of symbols; the toxic word is made up, and disguised in some texts."""
    dice = random.Random(5)
    rows, labels = [], []
    for i in range(300):
        junk, toxic, text = i % 3 == 0, i % 5 == 0, prose(i, 50)
        if toxic:
            text[dice.randrange(50)] = dice.choice(["Grumblix", "grumbl1x", "grum.blix!"])
        rows.append((i, " ".join(w + "###" if junk else w for w in text)))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], DOCS)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    features = quality.document_statistics(docs)
    trees = quality.fit_quality(features, known.where("doc_id < 200"))
    good = {r.doc_id: r.score for r in quality.score_quality(features, trees).collect()}
    assert all((good[i] >= quality.GOOD) == bool(q) for i, q, _ in labels[200:])
    bad = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, known.where("doc_id < 200")).collect()}
    assert len(bad) == len(good) == 302 and all(0 <= s <= 1 for s in [*bad.values(), *good.values()])
    assert sum((bad[i] >= toxicity.TOXIC) == bool(t) for i, _, t in labels[200:]) >= 97
    nothing = known.limit(0)
    assert toxicity.score_toxicity(odd_documents(spark), nothing).count() == 8
    untrained = quality.fit_quality(features, nothing)
    assert quality.score_quality(quality.document_statistics(odd_documents(spark)), untrained).count() == 8


def test_toxicity_features_do_not_depend_on_neighbouring_texts():
    """Made-up texts that end in marks or begin with letters, which must not join across texts."""
    texts = ["Stop it!", "you there.", "", "a.b c", "$", "x", None, "grum.blix!", "end 5"]
    lexicon = toxicity.Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    together = toxicity.toxicity_features(pa.array(texts, pa.string()), lexicon)
    apart = np.concatenate([toxicity.toxicity_features(pa.array([t], pa.string()), lexicon) for t in texts])
    assert np.array_equal(together, apart)


def test_many_findings_in_one_text_take_time_in_proportion():
    text = "call +1 (017) 555-7713 or 0175557713, " * 40_000
    found = personal_data.patterns(text)
    start = time.process_time()
    assert len(personal_data.lookalikes(text, found)) == 40_000
    assert time.process_time() - start < 5
