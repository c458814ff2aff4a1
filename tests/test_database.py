"""Records read from a database are conformed to the records schema, or rejected."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortscan.sources.database import conform_records


def test_conform_keeps_values_and_casts_types(spark):
    # made-up rows shaped like a database table with upper-case column names and loose types
    df = spark.createDataFrame(
        [(1, "2020-03-01", "ABC1.00", "  Surgery consultation é", "9.5", "2020-03-02 10:00:00"),
         (2, None, None, None, None, "2020-03-03 11:00:00")],
        "PATID int, ENTRY_DATE string, READ_CODE string, RUBRIC string, CODE_VALUE string, LOADED_AT string",
    )
    rows = conform_records(df).collect()
    assert rows[0].patid == 1 and rows[0].entry_date == dt.date(2020, 3, 1)
    assert rows[0].rubric == "  Surgery consultation é" and rows[0].code_value == 9.5
    assert rows[1].entry_date is None and rows[1].read_code is None


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "X")], "patid bigint, read_code string")
    with pytest.raises(ValueError, match="entry_date"):
        conform_records(df)
