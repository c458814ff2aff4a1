"""Every query with reference SQL returns exactly what the SQL states, on real and odd tables."""

from __future__ import annotations

import pytest

from cohortscan import jobs
from cohortscan.reference_sql import reference_sql
from conftest import duck_for, same_multiset

SQL = reference_sql()
NAMES = sorted(SQL)
ORDERED = {"low_haemoglobin_report", "new_allergy_report", "consultation_burst_report", "blocked_nose_first_report"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder).collect()
    expected = duck.execute(SQL[name]).fetchall()
    if name in ORDERED:
        assert [tuple(r) for r in got] == expected
    else:
        assert same_multiset(got, expected)


def test_some_queries_are_not_empty(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    for name in ["threshold_hits", "burst_hits", "first_occurrence_hits", "low_haemoglobin_report"]:
        assert getattr(jobs, name)(spark, folder).count() > 0, name
