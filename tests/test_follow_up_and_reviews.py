"""Follow-up, search terms, reconciliation, review lists, feeds and outliers on tables worked out by hand. All content is made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cohortscan.model import EXTRACT_FILES_SCHEMA, FILES_SCHEMA, LIST_SIZES_SCHEMA, PATIENTS_SCHEMA, PRACTICE_DETAILS_SCHEMA, RECORDS_SCHEMA, Period
from cohortscan.operators.burst_codes import burst_day_codes, days_in_bursts
from cohortscan.operators.feeds import feed_gaps
from cohortscan.operators.follow_up import alert_follow_up
from cohortscan.operators.missing_codes import mentions_any, missing_codes
from cohortscan.plans import backfill as BF
from cohortscan.plans import rules as R
from cohortscan.plans.archive import reconcile_archive
from cohortscan.plans.outliers import practice_outliers
from cohortscan.plans.review import read_review_lists, review_lists, write_review_lists
from cohortscan.plans.suite import all_rule_hits
from cohortscan.sources.codesets import search_terms
from fixtures import CONSULT, edge_inputs

PERIOD = Period.ending("2020-05-01")
LOADED = dt.datetime(2020, 5, 2)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def records(spark, *rows):
    """(patid, date, code, rubric, value, load day) of records; the last ones may be left out."""
    full = []
    for patid, date, code, *rest in rows:
        rubric, value, loaded = [*rest, None, None, None][:3]
        full.append((patid, date and day(date), code, rubric, value, dt.datetime.fromisoformat(loaded) if loaded else LOADED))
    return spark.createDataFrame(full, RECORDS_SCHEMA)


def test_follow_up_skips_the_day_itself_and_repeats(spark):
    """Patient 1: low twice in a row, tested again; 2: only a consultation of the same day; 3: later entries that do not count."""
    flags = spark.createDataFrame([("M", True, False), ("F", False, True), ("B", True, True)], "code string, is_measured boolean, is_flagged boolean")
    rows = records(
        spark,
        (1, "2020-01-01", "M", None, 8.0), (1, "2020-01-01", "M", None, 8.0), (1, "2020-01-01", "M", None, 130.0),
        (1, "2020-01-05", "B", None, None), (1, "2020-01-09", "M", None, 12.0), (1, "2020-01-07", *CONSULT), (1, "2020-01-07", *CONSULT),
        (2, "2020-01-01", "F"), (2, "2020-01-01", *CONSULT), (2, "2020-01-01", "M", None, 120.0), (2, None, "M", None, 5.0),
        (3, "1900-01-01", "M", None, 5.0), (3, "2020-01-02", "M", None, 0.0), (3, "2020-01-03", "F"), (3, "2030-01-01", "M", None, 99.0),
        (3, "2020-01-04", "~ENCT", "Non-consultation"), (4, "2020-01-01", "M", None, 15.0), (4, "2020-01-02", *CONSULT),
    )
    found = {(r.patid, str(r.low_date)): tuple(r)[2:] for r in alert_follow_up(rows, flags).collect()}
    assert found == {
        (1, "2020-01-01"): (day("2020-01-09"), False, day("2020-01-07")),
        (1, "2020-01-05"): (day("2020-01-09"), False, day("2020-01-07")),
        (2, "2020-01-01"): (None, None, None),
        (3, "1900-01-01"): (day("2030-01-01"), True, None),
        (3, "2020-01-03"): (day("2030-01-01"), True, None),
        (3, "2030-01-01"): (None, None, None),
    }


def test_follow_up_reduces_records_before_it_orders_them(spark, data_dir):
    from cohortscan import jobs

    plan = jobs.low_haemoglobin_follow_up(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate [patid") < plan.index("Join LeftOuter")


TERMS = [
    ("some-codes-meta.json", '{"name": "x", "includeTerms": ["Blocked n*se", "a.b", "", null], "excludeTerms": ["FAMILY *history"]}'),
    ("some-codes.txt", "AAA1.00\nAAA2.\n"),
    ("other.json", '{"includeTerms": ["ÉTÉ"]}'),
    ("broken.json", "no JSON"),
    ("empty-meta.json", '{"includeTerms": []}'),
]


def test_search_terms_come_from_metadata(spark):
    found = {r.file_name: (r.codeset, r.include, r.exclude) for r in search_terms(spark.createDataFrame(TERMS, FILES_SCHEMA)).collect()}
    assert found == {
        "some-codes-meta.json": ("SomeCodes", ["Blocked n*se", "a.b"], ["FAMILY *history"]),
        "other.json": ("Other", ["ÉTÉ"], []), "broken.json": ("Broken", [], []), "empty-meta.json": ("Empty", [], []),
    }


@pytest.mark.parametrize(("text", "term", "expected"), [
    ("a blocked NOSE", "blocked n*se", True), ("blocked nse", "blocked n*se", True), ("blocked n se", "blocked n*se", False),
    ("axb", "a.b", False), ("été", "ÉTÉ", True), (None, "*", False), ("", "*", True), ("(x) [y]", "(X) [", True), ("a\\Eb", "\\e", True),
])
def test_terms_match_anywhere_with_wildcards(spark, text, term, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(mentions_any("t", [term])).first()[0] is expected
    assert df.select(mentions_any("t", [])).first()[0] is False


def test_missing_codes_respect_excluded_terms_and_listed_codes(spark):
    from cohortscan.sources.codesets import codeset_table

    files = spark.createDataFrame(TERMS, FILES_SCHEMA)
    rows = records(
        spark,
        (1, "2020-01-01", "AAA1.00", "Blocked nose"), (1, "2020-01-01", "AAA1.", "Blocked nose"), (1, "2020-01-01", "aaa1.", "Blocked nose"),
        (1, None, "NEW", "blocked nase"), (1, None, "NEW", "blocked nase"), (2, "2020-01-01", "NEW", "Blocked nose"), (3, "2020-01-01", "NEW", "Blocked nose"),
        (3, "2020-01-01", "NEW", "Blocked nose, family history"), (3, "2020-01-01", "NEW", "blocked nose, family  history"), (3, None, None, "blocked nose"),
        (4, "2020-01-01", "AAA1.00", "l'été à.b"), (4, "2020-01-01", "X", None),
    )
    found = missing_codes(rows, search_terms(files), codeset_table(files)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("Other", "AAA1.00", "l'été à.b", 1, 1), ("SomeCodes", "NEW", "Blocked nose", 5, 3), ("SomeCodes", "aaa1.", "Blocked nose", 1, 1),
    ]
    assert missing_codes(rows, search_terms(files.limit(0)), codeset_table(files)).count() == 0


def test_feed_gaps_of_ties_folded_codes_and_silent_practices(spark):
    patients = spark.createDataFrame([(1, "P1"), (1, "P1"), (2, "p1 "), (3, "P2"), (4, "P3"), (5, None)], PATIENTS_SCHEMA)
    details = spark.createDataFrame([(p, p, "E") for p in ("P1", "p2", "P3", "P4")], PRACTICE_DETAILS_SCHEMA)
    rows = records(
        spark,
        *[(1, None, "X", None, None, d) for d in ("2020-01-01 23:59:59", "2020-01-04", "2020-01-04", "2020-01-10")],
        (2, None, "X", None, None, "2020-01-07"), (3, None, "X", None, None, "1969-12-31"), (3, None, "X", None, None, "2063-05-05"),
        (5, None, "X", None, None, "2063-05-09 01:00"),
    )
    found = {r.practice_id: tuple(r)[1:] for r in feed_gaps(rows, patients, details).collect()}
    latest = day("2063-05-09")
    assert found == {
        "P1": (4, day("2020-01-01"), day("2020-01-10"), 3, day("2020-01-01"), (latest - day("2020-01-10")).days),
        "p2": (2, day("1969-12-31"), day("2063-05-05"), (day("2063-05-05") - day("1969-12-31")).days, day("1969-12-31"), 4),
        "P3": (0, None, None, None, None, None),
        "P4": (0, None, None, None, None, None),
    }
    assert [r.silent_days for r in feed_gaps(rows.limit(0), patients, details).collect()] == [None] * 4


def test_burst_days_reach_back_a_week_from_each_hit(spark):
    """Patient 1: days 1, 4, 7 make a hit on the 7th, the 8th is a hit of 4, 7, 8, the 20th stands alone; patient 2 has no burst."""
    days = [(1, f"2020-03-{d:02}") for d in (1, 4, 7, 8, 20)] + [(2, "2020-03-01"), (2, "2020-03-02")]
    coded = [(1, "2020-03-04", "C"), (1, "2020-03-04", "C"), (1, "2020-03-20", "C"), (2, "2020-03-01", "C"), (2, "2020-03-02", "D"), (1, "2020-03-05", "E"), (1, "2020-03-04", None)]
    rows = records(spark, *[(*d, *CONSULT) for d in days], *coded)
    assert {(r.patid, r.entry_date.day): r.in_burst for r in days_in_bursts(rows, PERIOD).collect()} == {
        (1, 1): True, (1, 4): True, (1, 7): True, (1, 8): True, (1, 20): False, (2, 1): False, (2, 2): False,
    }
    found = {r.read_code: tuple(r)[1:] for r in burst_day_codes(rows, PERIOD).collect()}
    assert found == {"~ENCT": (1, 4, 3, 1.0, 1.0, 1.0), "C": (1, 1, 2, 0.25, pytest.approx(2 / 3), pytest.approx(0.375))}
    one = burst_day_codes(records(spark, *[(1, f"2020-03-0{d}", *CONSULT) for d in (1, 2, 3)]), PERIOD).collect()
    assert [tuple(r) for r in one] == [("~ENCT", 1, 3, 0, 1.0, None, None)]


def test_outliers_include_practices_without_flagged_patients(spark):
    patients = spark.createDataFrame([(i, "P1") for i in range(40)] + [(0, "P1"), (1, "p2 ")], PATIENTS_SCHEMA)
    sizes = spark.createDataFrame([("p1", 100), ("P2", 10_000), ("P3", 10_000), ("P4", 0)], LIST_SIZES_SCHEMA)
    hits = spark.createDataFrame([("a", i) for i in range(40)] + [("a", 0), ("a", 99)], "rule string, patid long")
    found = {(r.rule, r.practice_id): r for r in practice_outliers(hits, patients, sizes, ("a", "b")).collect()}
    assert sorted(found) == [(rule, p) for rule in "ab" for p in ("P2", "P3", "p1")]
    assert [found["a", p].flagged for p in ("p1", "P2", "P3")] == [40, 1, 0]
    overall = 41 / 20_100
    assert found["a", "P3"].z == pytest.approx(-overall / (overall * (1 - overall) / 10_000) ** 0.5)
    assert [found["a", p].outlier for p in ("p1", "P2", "P3")] == ["high", "low", "low"]
    assert {(found["b", p].z, found["b", p].outlier) for p in ("p1", "P2", "P3")} == {(None, "none")}


def test_review_lists_hold_only_their_own_patients(spark, tmp_path):
    inputs = edge_inputs(spark, patients=[(1, "G1"), (1, "G1"), (1, "g1"), (2, "G1"), (3, None), (5, "G3"), (6, "G4"), (8, "G9")])
    lists = review_lists(inputs, PERIOD)
    write_review_lists(lists, f"{tmp_path}/lists")
    rows = read_review_lists(spark, f"{tmp_path}/lists").collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, lists.collect()))
    assert {p.name for p in (tmp_path / "lists").iterdir() if p.is_dir()} == {"practice=G1", "practice=g1", "practice=G3"}
    assert {(r.gpcode, r.patid) for r in rows} == {("G1", 1), ("g1", 1), ("G1", 2), ("G3", 5)}
    only = read_review_lists(spark, f"{tmp_path}/lists", "g1")
    assert {r.patid for r in only.collect()} == {1} and only.count() == sum(r.patid == 1 and r.gpcode == "G1" for r in rows)
    hits = {(r.patid, r.rule) for r in all_rule_hits(inputs, PERIOD).collect()}
    met = {}
    for r in rows:
        assert r.patient_rules == sorted(rule for p, rule in hits if p == r.patid) and r.hit_rules == sorted(r.hit_rules)
        met.setdefault(r.patid, set()).update(r.hit_rules)
    assert all(met[r.patid] == set(r.patient_rules) for r in rows)
    second = [r for r in rows if r.patid == 2]
    assert len(second) == 9 and sum(r.code_value == 8 and r.hit_rules == [R.LOW_HAEMOGLOBIN] for r in second) == 2
    assert {(str(r.entry_date), r.read_code) for r in second if R.NEW_DRUG_ALLERGY in r.hit_rules} == {("2020-03-05", "AAA1.00"), ("2020-03-05", "AAA2.11")}
    assert [str(r.entry_date) for r in second if R.REPEAT_CONSULTATIONS in r.hit_rules] == ["2020-03-07"] * 2


def extract(number: str, date: str, *lines: str, run: int = 1) -> tuple[str, str]:
    header = "System,PracticeCode, PracticeName, ListSize, Events, Patients"
    return f"archive/run-{run}/trigger-{number}-name.txt", "\n".join([f"Report date: {date}", header, *lines])


def test_archive_reconciliation_gives_every_status(spark):
    """Low haemoglobin on 2020-05-01 counts G1 (7, 2), G2 (2, 1) and G3 (1, 1)."""
    inputs = edge_inputs(spark)
    today = {r.gpcode: (r.events, r.patients) for r in R.low_haemoglobin_report(inputs, PERIOD).collect()}
    g1 = today["G1"]
    files = [
        extract("006", "2020-05-01", f"S,G1,Alpha,1000,{g1[0]},{g1[1]}", "S,G2,Beta,500,99,1", "S,G9,None,1,1,1", "S,G3,A, B,1,1,1", "x,y"),
        extract("006", "2020-05-01", "S,G1,Alpha,1000,many,1", run=2),
        extract("001", "2020-05-01"), extract("004", "2020-05-01", "S,G1,Alpha,1,1,1"), extract("003", "no date", "S,G1,Alpha,1,1,1"),
        ("archive/run-3/trigger-006-short.txt", "short"),
    ]
    found = reconcile_archive(spark.createDataFrame(files, EXTRACT_FILES_SCHEMA), inputs).collect()
    own = {(r.practice_code, r.row_no): (r.status, r.archived_events, r.recomputed_events) for r in found if r.path == files[0][0]}
    assert own == {
        ("G1", 3): ("equal", g1[0], g1[0]), ("G2", 4): ("different", 99, today["G2"][0]), ("G9", 5): ("archive_only", 1, None),
        ("G3", 6): ("malformed", None, today["G3"][0]),
    }
    second = {(r.practice_code, r.row_no): (r.status, r.archived_patients, r.recomputed_patients) for r in found if r.path == files[1][0]}
    assert second == {("G1", 3): ("different", 1, g1[1])} | {(p, None): ("recomputed_only", None, today[p][1]) for p in today if p != "G1"}
    bursts = {r.gpcode: (r.events_3, r.patients_3) for r in R.consultation_burst_report(inputs, PERIOD).collect()}
    assert {r.practice_code: (r.recomputed_events, r.recomputed_patients) for r in found if r.path == files[2][0]} == bursts
    assert {r.path for r in found} == {f[0] for f in files[:3]} and {str(r.report_date) for r in found} == {"2020-05-01"}
    assert reconcile_archive(spark.createDataFrame(files[3:], EXTRACT_FILES_SCHEMA), inputs).count() == 0


def test_back_filled_haemoglobin_reads_only_dates_of_its_periods(spark, data_dir):
    from cohortscan import jobs

    inputs = jobs.inputs(spark, f"{data_dir}/sf0.001")
    dates = BF.monthly_report_dates(spark, day("2019-01-01"), day("2019-06-01"))
    plan = BF.low_haemoglobin_backfill(inputs, dates)._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"DataFilters: \[[^\]]*entry_date#\d+ > 2018-10-01\), \(entry_date#\d+ <= 2019-06-01", plan)
    counted = plan.index("HashAggregate(keys=[patid")
    assert plan.index("HashAggregate(keys=[report_date") < counted
    assert dates.agg(F.count("*")).first()[0] == 6


def test_burst_back_fill_expands_burst_days_not_patients(spark):
    """Daily report dates: plans stay as small as for two dates, and each date's levels are those of its own period."""
    inputs = edge_inputs(spark)
    few, many = (BF.monthly_report_dates(spark, day("2020-04-01"), day("2020-05-01")), spark.sql("SELECT explode(sequence(DATE'2020-02-25', DATE'2020-06-10')) AS report_date"))
    size = lambda dates: BF.burst_levels_by_date(inputs, dates)._jdf.queryExecution().optimizedPlan().toString().count("struct(report_date")
    assert size(few) == size(many) == 0
    found = {}
    for r in BF.burst_levels_by_date(inputs, many).collect():
        found.setdefault(r.report_date, set()).add((r.patid, *[r[f"h_{k}"] for k in (3, 4, 5, 6, 7)]))
    assert found
    for d in ("2020-03-10", "2020-05-01", "2020-05-31", "2020-06-01", "2020-06-05", "2020-06-07"):
        alone = {(r.patid, *[r[f"h_{k}"] for k in (3, 4, 5, 6, 7)]) for r in R.burst_levels(inputs, Period.ending(d)).collect()}
        assert found.get(day(d), set()) == alone
