"""The three rules and their reports on invented tables with one case per edge."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortscan.model import Period, months_back
from cohortscan.plans import rules as R
from fixtures import DETAILS, PATIENTS, SIZES, edge_inputs, record_rows

PERIOD = Period.ending("2020-05-01")


def test_record_count():
    assert len(record_rows()) == 64


def test_ladder_report(spark):
    rows = [tuple(r) for r in R.consultation_burst_report(edge_inputs(spark), PERIOD).collect()]
    assert rows == [
        ("SysA", "G1", "Alpha", 1000, 6, 2, 4, 1, 3, 1, 2, 1, 1, 1),
        ("SysB", "G2", "Beta", 500, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_burst_hits_before_joins(spark):
    from cohortscan.operators.bursts import bursts

    assert bursts(edge_inputs(spark).records, PERIOD).count() == 10


def test_first_occurrence_report(spark):
    rows = [tuple(r) for r in R.new_allergy_report(edge_inputs(spark), PERIOD).collect()]
    # ordered by the details id, which sorts 'G3' before 'g2'
    assert rows == [
        ("SysA", "G1", "Alpha", 1000, 3, 2),
        ("SysA", "G3", "Gamma", None, 1, 1),
        ("SysB", "G2", "Beta", 500, 1, 1),
    ]


def test_threshold_report(spark):
    rows = [tuple(r) for r in R.low_haemoglobin_report(edge_inputs(spark), PERIOD).collect()]
    assert rows == [
        ("SysA", "G1", "Alpha", 1000, 6, 2),
        ("SysA", "G3", "Gamma", None, 1, 1),
        ("SysB", "G2", "Beta", 500, 3, 1),
    ]


def test_repeated_registration_inflates_counts(spark):
    inputs = edge_inputs(spark, patients=PATIENTS + [(2, "G1")])
    rows = {r["gpcode"]: (r["events"], r["patients"]) for r in R.low_haemoglobin_report(inputs, PERIOD).collect()}
    assert rows["G1"] == (8, 3)


def test_prefix_tests_are_case_sensitive(spark):
    recs = [r if r[3] != "Third party consultation" else r[:3] + ("third party consultation",) + r[4:]
            for r in record_rows()]
    report = R.consultation_burst_report(edge_inputs(spark, records=recs), PERIOD)
    g4 = [tuple(r) for r in report.where("gpcode = 'G4'").collect()]
    assert g4 == [("SysB", "G4", "Delta", 200, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0)]


def test_accent_and_trailing_blank_folding(spark):
    details = [d if d[0] != "g2" else ("ĝ2 ", d[1], d[2]) for d in DETAILS]
    sizes = [s if s[0] != "g2" else ("ĝ2 ", s[1]) for s in SIZES]
    base = R.low_haemoglobin_report(edge_inputs(spark), PERIOD).collect()
    folded = R.low_haemoglobin_report(edge_inputs(spark, details=details, sizes=sizes), PERIOD).collect()
    assert {tuple(r) for r in base} == {tuple(r) for r in folded}


def test_missing_codeset_raises(spark):
    inputs = edge_inputs(spark)
    with pytest.raises(ValueError, match="BlockedNose"):
        R.first_occurrence_report(inputs, PERIOD, R.BLOCKED_NOSE).collect()


@pytest.mark.parametrize(
    "report_date,start",
    [
        ("2020-05-01", "2020-02-01"),
        ("2020-02-29", "2019-11-29"),
        ("2020-05-31", "2020-03-02"),
        ("2021-05-31", "2021-03-03"),
        ("2020-07-31", "2020-05-01"),
        ("2020-12-31", "2020-10-01"),
    ],
)
def test_period_start(spark, report_date, start):
    from pyspark.sql import functions as F

    from cohortscan.functions.dates import period_start

    d = dt.date.fromisoformat(report_date)
    assert months_back(d, 3) == dt.date.fromisoformat(start)
    got = spark.range(1).select(period_start(F.lit(d)).alias("s")).first()["s"]
    assert got == dt.date.fromisoformat(start)
