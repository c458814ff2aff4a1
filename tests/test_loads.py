"""Landed loads, their compaction, and reports kept current, on small made-up records."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cohortscan.model import RECORDS_SCHEMA, Period
from cohortscan.plans import history as H
from cohortscan.plans import incremental as I
from cohortscan.plans import landed as L
from cohortscan.plans import suite as S
from conftest import same_multiset
from fixtures import CONSULT, edge_inputs, record_rows


def rows(spark, *dates, code="X", patid=1):
    day = lambda d: d and dt.date.fromisoformat(d)
    return spark.createDataFrame([(patid, day(d), code, None, float(i), dt.datetime(2020, 1, 1)) for i, d in enumerate(dates)], RECORDS_SCHEMA)


def months(spark, path):
    return {str(r.entry_month)[:7]: (r.rows, r.loads, r.files) for r in L.month_files(L.landed_rows(spark, path)).collect()}


def test_compaction_merges_files_and_changes_no_row(spark, tmp_path):
    path = str(tmp_path / "landed")
    L.add_load(rows(spark, "2020-01-01", "2020-01-01", "2020-02-29", None), path, "one")
    L.add_load(rows(spark, "2020-01-31", "1900-01-01"), path, "two")
    L.add_load(rows(spark, "2020-01-05", code=None), path, "three")
    assert months(spark, path) == {"2020-01": (3, 2, 2), "2020-02": (1, 1, 1), "1900-01": (1, 1, 1)}
    began_before = L.read_landed(spark, path)
    held = began_before.collect()
    L.compact(spark, path)
    merged = {"2020-01": (3, 2, 1), "2020-02": (1, 1, 1), "1900-01": (1, 1, 1)}
    assert months(spark, path) == merged
    assert same_multiset(began_before.collect(), held) and same_multiset(L.read_landed(spark, path).collect(), held)
    commits = len(list((tmp_path / "landed" / "commits").glob("*.parquet")))
    L.compact(spark, path)
    assert months(spark, path) == merged and len(list((tmp_path / "landed" / "commits").glob("*.parquet"))) == commits
    L.add_load(rows(spark, "2020-01-07"), path, "four")
    assert months(spark, path)["2020-01"] == (4, 3, 2)


def test_months_get_no_more_files_than_their_rows_need(spark, tmp_path):
    path = str(tmp_path / "landed")
    for load in range(5):
        L.add_load(rows(spark, *["2020-01-01"] * 20, patid=load), path, str(load))
    L.compact(spark, path, rows_per_file=40)
    (found,) = months(spark, path).values()
    assert found[:2] == (100, 5) and found[2] <= 3


def test_replaced_files_are_not_read(spark, tmp_path):
    """The text written over the replaced files is made up for the test; a reader that opened them would fail."""
    path = str(tmp_path / "landed")
    L.add_load(rows(spark, "2020-01-01", "2020-02-01"), path, "one")
    L.add_load(rows(spark, "2020-01-02", "2020-03-01"), path, "two")
    old = list((tmp_path / "landed" / "rows").glob("part=*/entry_month=2020-01-01/*.parquet"))
    held = L.read_landed(spark, path).collect()
    L.compact(spark, path)
    for file in old:
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        file.write_text("not a table" * 9)
    assert len(old) == 2 and same_multiset(L.read_landed(spark, path).collect(), held)
    assert months(spark, path) == {"2020-01": (2, 2, 1), "2020-02": (1, 1, 1), "2020-03": (1, 1, 1)}


def test_months_of_a_load_come_from_its_folders(spark, tmp_path):
    """Loads are not read again to commit them, also those with far dates, repeated rows or none that is landed."""
    path = str(tmp_path / "landed")
    dated = lambda *dates: rows(spark, *dates).withColumns({"load": F.lit("a"), "entry_month": F.trunc("entry_date", "month")})
    written = L._write(dated("0001-01-05", "2020-02-29", "2020-02-29", "9999-12-31"), path)
    assert {str(r.entry_month) for r in written.collect()} == {"0001-01-01", "2020-02-01", "9999-12-01"}
    assert "FileScan" not in written._jdf.queryExecution().executedPlan().toString()
    L.add_load(rows(spark, None, None), path, "none")
    assert months(spark, path) == {}
    L.compact(spark, path)
    L.add_load(rows(spark, "0001-01-05", "0001-01-05"), path, "far")
    assert months(spark, path) == {"0001-01": (2, 1, 1)}


def test_loads_added_during_a_compaction_are_kept_once(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "landed")
    for load in ("a", "b"):
        L.add_load(rows(spark, "2020-01-01"), path, load)
    count = L.month_files

    def add_first(landed):
        monkeypatch.setattr(L, "month_files", count)
        L.add_load(rows(spark, "2020-01-01"), path, "meanwhile")
        return count(landed)

    monkeypatch.setattr(L, "month_files", add_first)
    L.compact(spark, path)
    assert months(spark, path) == {"2020-01": (3, 3, 2)}


def test_stopped_compaction_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "landed")
    for load in ("a", "b"):
        L.add_load(rows(spark, "2020-01-01"), path, load)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(L, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            L.compact(spark, path)
    assert months(spark, path) == {"2020-01": (2, 2, 2)}
    L.compact(spark, path)
    assert months(spark, path) == {"2020-01": (2, 2, 1)}


def test_reports_kept_current_equal_full_runs(spark, tmp_path):
    """The second load brings an older allergy code, a day that completes a burst, and a new patient's low value."""
    path, day = str(tmp_path / "reports"), dt.date(2020, 5, 1)
    first = record_rows()
    loaded = dt.datetime(2021, 1, 1)
    second = [
        (2, dt.date(2019, 1, 1), "AAA1.00", None, None, loaded), (3, dt.date(2020, 3, 7), *CONSULT, None, loaded),
        (5, dt.date(2020, 3, 9), "MMM1.00", None, 7.0, loaded), (5, dt.date(2020, 3, 9), "MMM1.00", None, 7.0, loaded),
    ]
    inputs = edge_inputs(spark, sizes=[("G1", 1000), ("g2", 500), ("G3", 5), ("G4", 200)])
    dates = spark.createDataFrame([(dt.date(2020, 4, 1),), (day,)], "report_date date")

    def load(number, new, so_far, arrived):
        records = spark.createDataFrame(so_far, RECORDS_SCHEMA)
        I.update_reports(spark.createDataFrame(new, RECORDS_SCHEMA), replace(inputs, records=records), dates, path, number, arrived)
        expected = [r for d in (dt.date(2020, 4, 1), day) for r in S.rule_suite(replace(inputs, records=records), Period.ending(d)).collect()]
        found = I.current_reports(spark, path).collect()
        assert same_multiset([tuple(r)[:9] for r in found], expected)
        return found

    before = load(0, first, first, dt.date(2020, 6, 1))
    assert all((r.first_events, r.first_patients, r.changed_by) == (r.events, r.patients, None) for r in before)
    after = load(1, second, first + second, dt.date(2021, 1, 1))
    old = {(r.rule, r.report_date, r.gpcode, r.level): (r.events, r.patients) for r in before}
    for r in after:
        was = old.get((r.rule, r.report_date, r.gpcode, r.level), (0, 0))
        assert (r.first_events, r.first_patients) == was
        assert r.changed_by == (dt.date(2021, 1, 1) if (r.events, r.patients) != was else None)
    changed = {(r.rule, r.gpcode, r.level): r.events - r.first_events for r in after if r.changed_by and r.report_date == day}
    assert changed == {
        ("new_drug_allergy", "G1", None): -1, ("low_haemoglobin", "G3", None): 2, ("repeat_consultations", "G2", 3): 2,
    }
    assert same_multiset(load(1, second, first + second, dt.date(2022, 2, 2)), after)
    touched = spark.read.parquet(f"{path}/patients/batch_id=1")
    assert {r.patid for r in touched.collect()} == {2, 3, 5}
    assert not H.has_runs(spark, f"{path}/nothing")


def test_later_loads_read_only_their_own_records(spark, tmp_path):
    """The second load would fail if it read the records that arrived before it; its own touch a patient who has some."""
    path, dates = str(tmp_path / "reports"), spark.createDataFrame([(dt.date(2020, 5, 1),)], "report_date date")
    first, inputs = record_rows(), edge_inputs(spark)
    second = [(3, dt.date(2020, 3, 7), *CONSULT, None, dt.datetime(2021, 1, 1)), (6, None, None, None, None, dt.datetime(2021, 1, 1))]
    frame = lambda rows: spark.createDataFrame(rows, RECORDS_SCHEMA)
    unreadable = frame(first).withColumn("read_code", F.raise_error(F.lit("read again")).cast("string"))
    I.update_reports(frame(first), replace(inputs, records=frame(first)), dates, path, 0, dt.date(2020, 6, 1))
    I.update_reports(frame(second), replace(inputs, records=unreadable), dates, path, 1, dt.date(2021, 1, 1))
    expected = S.rule_suite(replace(inputs, records=frame(first + second)), Period.ending("2020-05-01")).collect()
    assert same_multiset([tuple(r)[:9] for r in I.current_reports(spark, path).collect()], expected)


def test_counts_are_added_up_once_for_all_rules(spark):
    counts = spark.createDataFrame([(1, [("low_haemoglobin", dt.date(2020, 5, 1), None, 2)])], I.PATIENT_COUNTS)
    plan = I.reports_of(counts, edge_inputs(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate inline") == 1


def test_loads_match_patients_only_with_records_that_count(spark):
    """Records of other codes, here made up to be most of them, are dropped before the shuffle by patient."""
    other = [(2, dt.date(2020, 3, 1), "ZZZ", "Consultation", 1.0, dt.datetime(2021, 1, 1))] * 50
    inputs = edge_inputs(spark)
    records = spark.createDataFrame([*record_rows(), *other], RECORDS_SCHEMA)
    touched = spark.createDataFrame([(2,), (3,)], "patid bigint")
    found = I.counted_records(replace(inputs, records=records), touched)
    assert {r.patid for r in found.collect()} == {2, 3} and found.where("read_code = 'ZZZ'").isEmpty()
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Filter (") < plan.index("Join LeftOuter")
