"""Personal data in texts: exact patterns, widened by a skip-chain conditional random field.

Patterns find well-formed emails, IP addresses, card and phone numbers. The random field then
looks at everything in the document that resembles one (a phone number without its country code,
``jane (at) example.org``) and labels all of it together. Three kinds of potentials meet there:
how often things of that shape are personal data in the corpus, which label follows which, and
agreement between distant tokens that repeat each other, each linked to a finding of the patterns
if there is one. Loopy belief propagation settles the
labels of a batch of documents at once, as array operations over their edges.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.llm.words import rows_by_block

KINDS = ("email", "ip", "card", "phone")
#: How much likelier (in log odds) repeated tokens are to share a label than to differ.
AGREEMENT = 5.0
#: Lowest log potential of a label given a shape, so that repetitions can still overrule it.
FLOOR = -4.0
#: An addition to the patterns' findings needs at least this probability.
SURE = 0.5
#: Passes of belief propagation.
PASSES = 10

SPANS = "array<struct<kind:string,start:int,end:int>>"
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = re.compile(r" ?[(\[](?:at|AT)[)\]] ?")
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9])+")
_DIGITS = re.compile(r"[0-9]+")
_OTHER = len(KINDS)
_SHAPES = 21 * 16


class Field(NamedTuple):
    """Log potentials: of a label given a token's shape, and of a label next to another."""

    shape: np.ndarray
    chain: np.ndarray


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def local_start(text: str, at: int, least: int) -> int:
    while at > least and text[at - 1] in _LOCAL:
        at -= 1
    return at


def patterns(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every well-formed item, by start and kind."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = local_start(text, at, last)
        if start < at and (host := _HOST.match(text, at + 1)):
            last = host.end()
            out.append((start, 0, last))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def lookalikes(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what resembles personal data outside the patterns' findings; kind is still open."""
    starts = [s for s, _, _ in found]
    reach = list(accumulate((e for _, _, e in found), max))
    out = []
    for m in _AT.finditer(text):
        start, host = local_start(text, m.start(), 0), _HOST.match(text, m.end())
        if start < m.start() and host:
            out.append((start, _OTHER, host.end()))
    out += [(m.start(), _OTHER, m.end()) for m in _NUMBER.finditer(text) if m.end() - m.start() >= 7]
    before = lambda e: bisect_left(starts, e)
    return [x for x in out if not before(x[2]) or reach[before(x[2]) - 1] <= x[0]]


def shape_and_key(text: str, kind: int) -> tuple[int, str]:
    """A token's shape without the marks that patterns need, and what its repetitions share."""
    groups = _DIGITS.findall(text)
    if kind == 0 or "@" in text or _AT.search(text):
        return 0, _AT.sub("@", text).lower()
    if kind == 3 and len(groups) > 2 and len(groups[0]) <= 3:
        groups = groups[1:]
    digits = "".join(groups)
    wrong = len(digits) >= 12 and not passes_luhn(digits)
    return min(len(digits), 20) * 16 + min(len(groups), 7) + 8 * wrong, digits[-7:]


def tokens_of(texts: list[str | None]) -> pd.DataFrame:
    """All findings and lookalikes of a batch in reading order: row, start, kind, end, shape, key."""
    rows = []
    for i, text in enumerate(texts):
        if text:
            found = patterns(text)
            for start, kind, end in sorted(found + lookalikes(text, found)):
                rows.append((i, start, kind, end, *shape_and_key(text[start:end], kind)))
    return pd.DataFrame(rows, columns=["row", "start", "kind", "end", "shape", "key"])


def fit_field(docs: DataFrame) -> Field:
    """Potentials from counts over all of ``docs``: labels by shape, and labels of neighbours."""

    def count(parts):
        for part, _ in rows_by_block(parts):
            t = tokens_of(part.column("text").to_pylist())
            follows = (t["row"] == t["row"].shift()).to_numpy(bool)
            before = t["kind"].shift(fill_value=0).to_numpy()
            code = np.concatenate([t["shape"] * 8 + t["kind"], (_SHAPES + before[follows]) * 8 + t["kind"][follows]])
            kinds, n = np.unique(code.astype(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n)], ["code", "n"])

    counts = docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    seen = np.zeros((_SHAPES + _OTHER + 1) * 8)
    for code, n in counts.collect():
        seen[code] = n
    seen = seen.reshape(-1, 8)[:, : _OTHER + 1]
    shape = seen[:_SHAPES] + np.array([0.1] * _OTHER + [1.0])
    chain = seen[_SHAPES:] + 1
    expected = chain.sum(1, keepdims=True) * chain.sum(0, keepdims=True) / chain.sum()
    likely = np.log(shape / shape.sum(1, keepdims=True))
    return Field(np.maximum(likely, FLOOR), np.clip(np.log(chain / expected), -1, 1))


def settle(tokens: pd.DataFrame, field: Field) -> np.ndarray:
    """Label probabilities of each token, with the patterns' findings held fixed."""
    kind = tokens["kind"].to_numpy()
    own = field.shape[tokens["shape"].to_numpy()].copy()
    fixed = np.flatnonzero(kind != _OTHER)
    # Low enough that no number of repetitions can overrule a finding.
    own[fixed] = -1e9
    own[fixed, kind[fixed]] = 0.0
    at = np.arange(len(tokens))
    chain = at[1:][(tokens["row"].to_numpy()[1:] == tokens["row"].to_numpy()[:-1])]
    alike = tokens.assign(at=at, found=np.where(kind != _OTHER, at, np.nan)).groupby(["row", "key"])
    before = alike["found"].transform("min").fillna(alike["at"].shift()).to_numpy(float)
    again = np.flatnonzero((kind == _OTHER) & ~np.isnan(before))
    a = np.concatenate([chain - 1, before[again].astype(int)])
    b = np.concatenate([chain, again])
    agree = AGREEMENT * np.eye(_OTHER + 1)
    forward = np.concatenate([np.broadcast_to(field.chain, (len(chain), *agree.shape)), np.broadcast_to(agree, (len(again), *agree.shape))])
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    pair = np.concatenate([forward, forward.transpose(0, 2, 1)])
    back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
    messages = np.zeros((len(source), _OTHER + 1))
    belief = own
    for _ in range(PASSES if len(source) else 0):
        sent = (belief[source] - messages[back])[:, :, None] + pair
        top = sent.max(1)
        sent = top + np.log(np.exp(sent - top[:, None]).sum(1))
        messages = (messages + sent - sent.max(1, keepdims=True)) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
    odds = np.exp(belief - belief.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def findings(texts: list[str | None], field: Field) -> tuple[list[list[tuple]], list[list[tuple]]]:
    """(start, kind, end) of the patterns' findings in each text, and of these with the field's additions."""
    base, every = [[] for _ in texts], [[] for _ in texts]
    tokens = tokens_of(texts)
    if len(tokens):
        odds = settle(tokens, field)
        best = odds[:, :_OTHER].argmax(1)
        sure = odds[np.arange(len(odds)), best] >= SURE
        columns = (tokens[c].tolist() for c in ("row", "start", "kind", "end"))
        for row, start, kind, end, label, added in zip(*columns, best.tolist(), sure.tolist(), strict=True):
            if kind != _OTHER:
                base[row].append((start, kind, end))
            if kind != _OTHER or added:
                every[row].append((start, kind if kind != _OTHER else label, end))
    return [sorted(x) for x in base], [sorted(x) for x in every]


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``base_spans`` (the patterns' findings) and ``spans`` (these and the field's additions).

    Spans count code points from 0, the end exclusive, ordered by start and then by kind. A null
    or empty text has none. Columns of these two names are replaced.
    """
    kept = docs.drop("base_spans", "spans")
    names = [*kept.columns, "base_spans", "spans"]
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def batches(parts):
        for part, _ in rows_by_block(parts):
            both = findings(part.column("text").to_pylist(), field)
            named = [pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in rows], spans) for rows in both]
            yield pa.RecordBatch.from_arrays([*part.columns, *named], names)

    return kept.mapInArrow(batches, T.StructType([*kept.schema.fields, *T.StructType.fromDDL(f"base_spans {SPANS}, spans {SPANS}").fields]))


def redacted(text: str | None, found: list[tuple[int, int, int]]) -> str | None:
    """The text with the kind of each (start, kind, end) in angle brackets in its place; overlapping ones become one."""
    if not text or not found:
        return text
    parts, at = [], 0
    for start, kind, end in found:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind in angle brackets."""

    def batches(parts):
        for part, _ in rows_by_block(parts):
            texts = part.column("text").to_pylist()
            clean = pa.array(map(redacted, texts, findings(texts, field)[1]), part.schema.field("text").type)
            yield part.set_column(part.schema.get_field_index("text"), "text", clean)

    return docs.mapInArrow(batches, docs.schema)


def joined(spans):
    """Spans as text: ``kind:start:end``, comma-separated."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and a digest of the patterns' findings, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(joined(F.col("base_spans")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
