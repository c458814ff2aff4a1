"""Small invented tables with one case per edge of the rules. All content is made up.

Report date 2020-05-01, so the period is (2020-02-01, 2020-05-01]. Patient 99 is unregistered,
details spell practice ``g2`` in lower case while patients use ``G2``, G3 has no list size, G4
has no hits and G5 has no details.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import SparkSession

from cohortscan.model import (
    FILES_SCHEMA,
    LIST_SIZES_SCHEMA,
    PATIENTS_SCHEMA,
    PRACTICE_DETAILS_SCHEMA,
    RECORDS_SCHEMA,
)
from cohortscan.plans.rules import Inputs
from cohortscan.sources.codesets import codeset_table

PATIENTS = [(1, "G1"), (2, "G1"), (3, "G2"), (4, "G2"), (5, "G3"), (6, "G4"), (7, "G5")]
DETAILS = [("G1", "Alpha", "SysA"), ("g2", "Beta", "SysB"), ("G3", "Gamma", "SysA"), ("G4", "Delta", "SysB")]
SIZES = [("G1", 1000), ("g2", 500), ("G4", 200)]

CONSULT = ("~ENCT", "Surgery Consultation")
# (patients, dates, code, rubric, values): each combination is one record row.
RECORD_SPECS = [
    ("1", "2020-03-01 2020-03-02 2020-03-03 2020-03-04 2020-03-05 2020-03-06 2020-03-07", *CONSULT, ""),
    ("2", "2020-03-01 2020-03-04 2020-03-07 2020-03-07", *CONSULT, ""),
    ("3", "2020-03-01 2020-03-04 2020-03-08", *CONSULT, ""),
    ("4", "2020-04-29 2020-04-30 2020-05-01 2020-05-02", *CONSULT, ""),
    ("6", "2020-02-01 2020-02-02 2020-02-03", *CONSULT, ""),
    ("5 7 99", "2020-03-01 2020-03-02 2020-03-03", *CONSULT, ""),
    ("6", "2020-02-04", "~ENCT", "Non-consultation data", ""),
    ("6", "2020-02-05", "~ENCT", "Third party consultation", ""),
    ("6", "2020-02-06", "~ENCT", None, ""),
    ("6", "2020-02-07", "~ENCT", "Administration", ""),
    ("1", "2019-06-01 2020-03-01", "AAA1.00", None, ""),
    ("1", "2020-03-01", "AAA1.", None, ""),
    ("2", "2020-03-05 2020-04-01", "AAA1.00", None, ""),
    ("2", "2020-03-05", "AAA2.11", None, ""),
    ("3", "2020-03-05", "AAA2.", None, ""),
    ("3", "2020-02-01", "AAA1.00", None, ""),
    ("4", "2020-05-01", "AAA1.00", None, ""),
    ("5", "2020-03-01", "AAA2.11", None, ""),
    ("6", "2020-03-01", "aaa1.00", None, ""),
    ("1", "2020-03-01", "MMM1.00", None, "-1 0 0.1 9.9 10 15 20 20.1 99.9 100 null"),
    ("2", "2020-03-02", "MMM1.", None, "8 8"),
    ("3", "2020-03-03", "MMM4.00", None, "null 5"),
    ("3", "2020-03-03", "MMM4.", None, "140"),
    ("4", "2020-02-01 2020-05-02", "MMM1.00", None, "5"),
    ("5", "2020-05-01", "MMM1.00", None, "95"),
]

# Code-set files: the first-occurrence set, and the measured and flag sets of the threshold rule.
CODESET_FILES = [
    ("drug-allergy.txt", "AAA1.00\r\nAAA2.11\r\n"),
    ("drug-allergy-meta.json", '{"name": "Drug allergy"}'),
    ("haemoglobin-level.txt", "MMM1.00\nMMM4.00\n"),
    ("haemoglobin-very-low.txt", "MMM4.00\n"),
]


def _value(v: str):
    return None if v in ("", "null") else float(v)


def record_rows() -> list[tuple]:
    rows = []
    for pats, dates, code, rubric, values in RECORD_SPECS:
        for p, d, v in itertools.product(pats.split(), dates.split(), values.split() or [""]):
            day = dt.date.fromisoformat(d)
            loaded = dt.datetime(day.year, day.month, day.day, 9) + dt.timedelta(days=1)
            rows.append((int(p), day, code, rubric, _value(v), loaded))
    return rows


def edge_inputs(spark: SparkSession, patients=None, details=None, sizes=None, records=None) -> Inputs:
    files = spark.createDataFrame(CODESET_FILES, FILES_SCHEMA)
    return Inputs(
        records=spark.createDataFrame(records or record_rows(), RECORDS_SCHEMA),
        patients=spark.createDataFrame(patients or PATIENTS, PATIENTS_SCHEMA),
        practice_details=spark.createDataFrame(details or DETAILS, PRACTICE_DETAILS_SCHEMA),
        practice_list_sizes=spark.createDataFrame(sizes or SIZES, LIST_SIZES_SCHEMA),
        codesets=codeset_table(files),
    )
