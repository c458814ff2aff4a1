"""Properties of the building blocks, checked on generated data against brute force."""

from __future__ import annotations

import datetime as dt
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortscan.functions.text import fold_key
from cohortscan.model import FILES_SCHEMA, months_back
from cohortscan.operators import bursts as B
from cohortscan.sources.codesets import codeset_table

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.date(2020, 3, 1)

days_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 40)), min_size=1, max_size=60, unique=True
)


def _days_df(spark, days):
    rows = [(p, BASE + dt.timedelta(days=o)) for p, o in days]
    return spark.createDataFrame(rows, "patid bigint, entry_date date")


@SETTINGS
@given(days=days_strategy)
def test_trailing_count_equals_pairs_plus_one(spark, days):
    df = _days_df(spark, days)
    n = {(r.patid, r.entry_date): r.n for r in B.trailing_active_days(df).collect()}
    pairs = B.preceding_day_pairs(df).groupBy("patid", "later_date").count().collect()
    by_pair = {(r.patid, r.later_date): r["count"] for r in pairs}
    brute = {}
    for p, o in days:
        brute[(p, BASE + dt.timedelta(days=o))] = sum(1 for q, x in days if q == p and o - 6 <= x <= o)
    assert n == brute
    for key, value in n.items():
        assert value == 1 + by_pair.get(key, 0)


@SETTINGS
@given(days=days_strategy)
def test_levels_never_rise(spark, days):
    df = _days_df(spark, days)
    levels = B.patient_burst_levels(df).collect()
    trailing = B.trailing_active_days(df).collect()
    for r in levels:
        assert r.h_3 >= r.h_4 >= r.h_5 >= r.h_6 >= r.h_7 >= 0
        ns = [t.n for t in trailing if t.patid == r.patid]
        assert [r.h_3, r.h_4, r.h_5, r.h_6, r.h_7] == [sum(n >= k for n in ns) for k in range(3, 8)]


@SETTINGS
@given(days=days_strategy)
def test_day_sets_equal_the_window(spark, days):
    df = _days_df(spark, days).unionByName(_days_df(spark, days[:3]))
    a = sorted(map(tuple, B.trailing_active_days(df).collect()))
    b = sorted(map(tuple, B.trailing_active_days_windowed(df).collect()))
    assert a == b


@SETTINGS
@given(days=days_strategy)
def test_episodes_brute_force(spark, days):
    got = {(r.patid, r.episode_start): (r.episode_end, r.days)
           for r in B.consultation_episodes(_days_df(spark, days)).collect()}
    expected = {}
    for p in {p for p, _ in days}:
        ds = sorted(o for q, o in days if q == p)
        start = prev = ds[0]
        count = 1
        for o in ds[1:]:
            if o - prev > 6:
                expected[(p, BASE + dt.timedelta(days=start))] = (BASE + dt.timedelta(days=prev), count)
                start, count = o, 0
            prev = o
            count += 1
        expected[(p, BASE + dt.timedelta(days=start))] = (BASE + dt.timedelta(days=prev), count)
    assert got == expected


@SETTINGS
@given(st.dates(min_value=dt.date(1901, 1, 1), max_value=dt.date(2099, 12, 31)))
def test_period_start_matches_python(spark, d):
    from cohortscan.functions.dates import period_start

    got = spark.range(1).select(period_start(F.lit(d)).alias("s")).first()["s"]
    assert got == months_back(d, 3)


def _python_fold(s: str) -> str:
    decomposed = unicodedata.normalize("NFD", s.lower())
    return "".join(c for c in decomposed if not unicodedata.combining(c)).rstrip(" ")


@SETTINGS
@given(st.lists(st.text(alphabet="aAeÉéèçÇñÑöØ ZZ019 ĝĜ́", max_size=8), min_size=1, max_size=20))
def test_fold_key_matches_unicode_rule(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r.k for r in df.select(fold_key("s").alias("k")).collect()]
    assert got == [_python_fold(w) for w in words]


code = st.text(alphabet="ABab12.0", min_size=1, max_size=8)


@SETTINGS
@given(st.lists(code, min_size=1, max_size=30))
def test_alias_expansion_is_idempotent(spark, codes):
    def load(lines):
        content = "\r\n".join(lines) + "\n"
        files = spark.createDataFrame([("demo-set.txt", content)], FILES_SCHEMA)
        return sorted(r.code for r in codeset_table(files).collect())

    once = load(codes)
    assert load(once) == once
    expected = set(codes) | {c[:5] for c in codes if len(c) == 7 and c.endswith("00")}
    assert set(once) == expected
