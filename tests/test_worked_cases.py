"""Small invented tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from cohortscan.model import RECORDS_SCHEMA, Period
from cohortscan.operators import codematch as M
from cohortscan.operators import profiles as P
from cohortscan.operators.practice import code_mismatches, practices_without_list_size
from cohortscan.operators.preceding_codes import codes_before_event
from cohortscan.plans import rules as R
from cohortscan.plans import suite as S
from cohortscan.plans.inflation import count_inflation
from fixtures import edge_inputs

DAY, LOADED = dt.date(2020, 3, 1), dt.datetime(2020, 3, 2)


def records(spark, *rows):
    """(patid, read_code, loaded_at) of otherwise equal records."""
    return spark.createDataFrame([(p, DAY, code, "note", None, loaded) for p, code, loaded in rows], RECORDS_SCHEMA)


def codes(spark, *rows):
    return spark.createDataFrame([(*r, None) for r in rows], "codeset string, code string, label string")


def test_duplicate_groups_count_copies_and_load_times(spark):
    later = dt.datetime(2021, 1, 1)
    rows = records(spark, (1, "A", LOADED), (1, "A", LOADED), (1, "A", later), (2, "A", LOADED), (2, "B", LOADED), (3, None, LOADED), (3, None, LOADED))
    found = P.duplicate_record_groups(rows).collect()
    assert sorted((r.patid, r.copies, r.loads) for r in found) == [(1, 3, 2), (3, 2, 1)]


def test_case_variants_leave_out_codes_that_match(spark):
    rows = records(spark, (1, "abc1.", LOADED), (1, "abc1.", LOADED), (2, "abc1.", LOADED), (2, "ABC1.", LOADED), (3, "other", LOADED), (3, None, LOADED))
    found = M.code_case_variants(rows, codes(spark, ("S", "ABC1."), ("T", "ABC1."), ("T", "abc1."))).collect()
    assert [tuple(r) for r in found] == [("abc1.", "S", "ABC1.", 3, 2)]


def test_coverage_counts_codes_records_and_patients(spark):
    rows = records(spark, (1, "A", LOADED), (1, "A", LOADED), (1, "B", LOADED), (2, "A", LOADED), (2, "z", LOADED))
    found = M.codeset_coverage(rows, codes(spark, ("S", "A"), ("S", "B"), ("S", "C"), ("T", "D"))).collect()
    assert sorted(tuple(r) for r in found) == [("S", 3, 2, 1, 4, 2), ("T", 1, 0, 1, 0, 0)]


def test_system_totals_tell_a_missing_system_from_the_total(spark):
    schema = "rule string, report_date date, ehr string, gpcode string, practice_name string, practice_list_size long, level int, events long, patients long"
    rows = [("r", DAY, "E", "p", "", 1, 3, 5, 2), ("r", DAY, "E", "p", "", 1, 4, 3, 1), ("r", DAY, None, "q", "", 1, 3, 1, 1), ("s", DAY, "E", "p", "", 1, None, 7, 7)]
    found = S.ehr_system_totals(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r) for r in found} == {
        ("r", "E", False, 1, 5, 2), ("r", None, False, 1, 1, 1), ("r", None, True, 2, 6, 3), ("s", "E", False, 1, 7, 7), ("s", None, True, 1, 7, 7),
    }


def test_restatement_counts_late_rows_apart(spark):
    """Patient 1 has a hit in time and a late one, patient 2 only a late one; practice r has no details."""
    end = dt.date(2020, 5, 1)
    in_time, late = dt.datetime(2020, 5, 1, 23, 59), dt.datetime(2020, 5, 2)
    sets = codes(spark, (R.HAEMOGLOBIN_LEVEL, "M"), (R.HAEMOGLOBIN_VERY_LOW, "F"))
    inputs = R.Inputs(
        records=records(spark, (1, "F", in_time), (1, "F", late), (2, "F", late), (3, "F", in_time), (1, "M", in_time)),
        patients=spark.createDataFrame([(1, "p"), (2, "q"), (3, "r")], "patid long, gpcode string"),
        practice_details=spark.createDataFrame([("p", "P", "E"), ("Q ", "Q", "E")], "practice_id string, practice_name string, ehr string"),
        practice_list_sizes=spark.createDataFrame([("p", 9)], "practice_id string, practice_list_size long"),
        codesets=sets,
    )
    found = S.low_haemoglobin_restatement(inputs, Period.ending(end)).collect()
    assert {tuple(r) for r in found} == {("p", 1, 2, 1, 1, True), ("q", 0, 1, 0, 1, True)}


def test_practices_that_fold_alike_count_once(spark):
    """Two details rows and two list sizes differ from the patients' code only in case."""
    details = [("P1", "One", "E"), ("p1", "Two", "E")]
    inputs = edge_inputs(spark, patients=[(1, "P1"), (2, "P1")], details=details, sizes=[("p1", 7), ("P1 ", 8)])
    report = R.low_haemoglobin_report(inputs, Period.ending("2020-05-01")).collect()
    assert len(report) == 2
    wide = S.practice_report_all_rules(inputs, Period.ending("2020-05-01")).collect()
    assert [(r.gpcode, r.haemoglobin_events, r.haemoglobin_patients) for r in wide] == [("P1", report[0].events, report[0].patients)]
    restated = S.low_haemoglobin_restatement(inputs, Period.ending("2020-05-01")).collect()
    assert [(r.events_now, r.patients_now) for r in restated] == [(report[0].events, report[0].patients)]
    missing = practices_without_list_size(inputs.practice_details, inputs.practice_list_sizes).collect()
    assert [tuple(r) for r in missing] == [("P1", "One", 8)]


def test_value_profile_puts_band_edges_in_the_gaps(spark):
    values = [None, float("-1"), 0.0, 0.1, 9.9, 10.0, 20.0, 20.1, 99.9, 99.9, 100.0, 130.0]
    rows = spark.createDataFrame([(i // 2, DAY, "M", "note", v, LOADED) for i, v in enumerate(values)], RECORDS_SCHEMA)
    found = {r.bucket: (r.rows, r.patients) for r in P.haemoglobin_value_profile(rows).collect()}
    assert found == {"null": (1, 1), "le_0": (2, 2), "low_0_10": (2, 2), "mid_10_20": (2, 2), "low_20_100": (3, 2), "ge_100": (2, 1)}


def test_lag_profile_counts_calendar_days(spark):
    lags = [-3, 0, 0, 1, 2, 3, 7, 8, 365, 366]
    rows = [(1, DAY, "M", None, None, dt.datetime(2020, 3, 1, 23, 59) + dt.timedelta(days=lag)) for lag in lags]
    found = {r.bucket: (r.rows, r.max_lag) for r in P.load_lag_profile(spark.createDataFrame([*rows, (1, None, "M", None, None, LOADED)], RECORDS_SCHEMA)).collect()}
    assert found == {
        "negative": (1, -3), "0": (2, 0), "1-2": (2, 2), "3-7": (2, 7), "8-30": (1, 8), "31-90": (0, None), "91-365": (1, 365), "over_365": (1, 366),
    }


def test_practice_codes_match_exactly_folded_or_not_at_all(spark):
    patients = spark.createDataFrame([(1, "P1"), (2, "P1"), (3, "p2 "), (4, "P3"), (5, None)], "patid long, gpcode string")
    details = spark.createDataFrame([("P1", "", ""), ("P2", "", "")], "practice_id string, practice_name string, ehr string")
    sizes = spark.createDataFrame([("p1", 1), ("P2", 1)], "practice_id string, practice_list_size long")
    found = {r.gpcode: tuple(r)[1:] for r in code_mismatches(patients, details, sizes).collect()}
    assert found == {"P1": ("exact", "folded", 2), "p2 ": ("folded", "folded", 1), "P3": ("none", "none", 1), None: ("none", "none", 1)}


def test_wide_report_has_zeros_where_a_rule_lists_no_practice(spark):
    inputs = edge_inputs(spark)
    period = Period.ending("2020-05-01")
    found = {r.gpcode: r for r in S.practice_report_all_rules(inputs, period).collect()}
    for name, report, events in (
        ("burst", R.consultation_burst_report, "events_3"), ("allergy", R.new_allergy_report, "events"), ("haemoglobin", R.low_haemoglobin_report, "events"),
    ):
        counts = {r.gpcode: r[events] for r in report(inputs, period).collect()}
        assert {code: r[f"{name}_events"] for code, r in found.items()} == {code: counts.get(code, 0) for code in found}
    assert found["G3"].burst_events == 0 and found["G3"].haemoglobin_events > 0


def test_count_inflation_names_each_cause(spark):
    """Patient 1 is listed twice at P; its low value came twice, in one form of text; its allergy code has two forms."""
    end, late = dt.date(2020, 5, 1), dt.datetime(2021, 1, 1)
    record = lambda patid, date, code, value=None, loaded=LOADED: (patid, dt.date.fromisoformat(date), code, None, value, loaded)
    sets = codes(spark, (R.HAEMOGLOBIN_LEVEL, "M"), (R.HAEMOGLOBIN_VERY_LOW, "F"), (R.DRUG_ALLERGY, "AAA1.00"), (R.DRUG_ALLERGY, "AAA1."), (R.DRUG_ALLERGY, "BBB1.00"), (R.DRUG_ALLERGY, "BBB1."))
    rows = [
        record(1, "2020-03-01", "M", 8.0), record(1, "2020-03-01", "M", 8.0, late), record(1, "2020-03-02", "M", 8.0), record(2, "2020-03-01", "F"),
        record(1, "2020-03-01", "AAA1.00"), record(1, "2020-03-05", "AAA1."), record(2, "2020-03-05", "BBB1.00"), record(2, "2010-01-01", "BBB1."),
    ]
    inputs = edge_inputs(spark, patients=[(1, "P"), (1, "P"), (2, "P"), (2, None)], records=rows)
    found = {r.rule: tuple(r)[2:] for r in count_inflation(replace(inputs, codesets=sets), Period.ending(end)).collect()}
    # events, distinct records, distinct registrations, merged codes, all together, without patient 1
    assert found == {R.LOW_HAEMOGLOBIN: (7, 5, 4, 7, 3, 1), R.NEW_DRUG_ALLERGY: (5, 5, 3, 2, 1, 1)}


def test_codes_before_an_event_against_the_calendar(spark):
    """Patient 1 gets C ten days before the allergy, 2 on its day and 3 ninety-one days after; D comes after it twice."""
    event = dt.date(2020, 6, 1)
    row = lambda patid, shift, code: (patid, event + dt.timedelta(days=shift), code, None, None, LOADED)
    rows = [row(p, 0, "A") for p in (1, 2, 3)] + [row(1, 5, "A"), row(1, -10, "C"), row(1, 3, "C"), row(2, 0, "C"), row(3, 91, "C")]
    rows += [row(1, 1, "D"), row(2, 90, "D"), row(3, -90, "D"), row(4, -1, "D"), (1, None, "E", None, None, LOADED), row(4, -1, "E")]
    found = codes_before_event(spark.createDataFrame(rows, RECORDS_SCHEMA), spark.createDataFrame([("A",)], "code string")).collect()
    # D: of all pairs of a date and an event, 2 dates lie before the three events and 2 after them.
    assert {r.read_code: tuple(r)[1:] for r in found} == {"C": (1, 0, None, None, None), "D": (1, 2, 0.5, 1.0, 0.5)}
