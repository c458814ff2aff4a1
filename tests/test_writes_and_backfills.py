"""Jobs that write: history merges, partitioned copies and back-fills over many dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortscan import jobs
from cohortscan.model import Period
from cohortscan.plans import backfill as BF
from cohortscan.plans import history as H
from cohortscan.plans import layout as L
from cohortscan.plans import rules as R
from cohortscan.plans import suite as S
from conftest import same_multiset


def test_history_merge_replaces_only_its_date(spark, data_dir, tmp_path):
    i = jobs.inputs(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path / "history")
    dates = [dt.date(2020, 2, 1), dt.date(2020, 3, 1), dt.date(2020, 2, 1)]
    runs = {}
    for d in dates:
        run = S.rule_suite(i, Period.ending(d))
        runs[d] = run.collect()
        H.merge_suite(run, path, [d])
    got = H.read_history(spark, path).collect()
    expected = runs[dt.date(2020, 2, 1)] + runs[dt.date(2020, 3, 1)]
    assert same_multiset(got, expected)


SUITE_ROW = "rule string, report_date date, ehr string, gpcode string, practice_name string, practice_list_size long, level int, events long, patients long"


def test_rerun_without_rows_clears_its_date_and_stopped_run_changes_nothing(spark, tmp_path):
    path, one, two = str(tmp_path / "history"), dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    rows = lambda *r: spark.createDataFrame([(rule, day, "e", "p", "n", 9, None, n, n) for rule, day, n in r], SUITE_ROW)
    held = lambda: sorted((r.rule, r.report_date, r.events) for r in H.read_history(spark, path).collect())
    H.merge_suite(rows(), path, [one])
    assert held() == []
    H.merge_suite(rows(("a", one, 1), ("b", one, 2)), path, [one])
    H.merge_suite(rows(("a", two, 3)), path, [two])
    H.merge_suite(rows(("a", one, 4)), path, [one])
    assert held() == [("a", one, 4), ("a", two, 3)]
    H.write_rows(rows(("a", one, 5)), path, H.SUITE_FOLDERS)
    assert held() == [("a", one, 4), ("a", two, 3)]
    H.merge_suite(rows(), path, [two])
    assert held() == [("a", one, 4)]
    assert {p.parent.name for p in (tmp_path / "history").glob("rows/run=*/rule=*/report_date=*")} == {"rule=a", "rule=b"}


def test_reports_write_an_extract_that_reads_back(spark, data_dir, monkeypatch, tmp_path):
    from cohortscan.plans import extracts_out as X

    monkeypatch.setattr(jobs, "new_output_dir", lambda _, name: str(tmp_path / name))
    report = jobs.new_allergy_report(spark, f"{data_dir}/sf0.01")
    cells = X.read_back_cells(spark, str(tmp_path / "report_new_drug_allergy" / "extract"))
    assert report.count() > 0
    assert same_multiset(cells.collect(), X.report_cells(report, R.NEW_DRUG_ALLERGY).collect())


def test_extract_of_a_wide_report_keeps_every_column(spark, tmp_path):
    from cohortscan.plans import extracts_out as X

    report = spark.createDataFrame([("p, 1", *range(17))], "gpcode string, " + ", ".join(f"n{i} int" for i in range(17)))
    X.write_extracts(X.extract_lines(report, "wide", dt.date(2020, 1, 1)), str(tmp_path))
    cells = X.read_back_cells(spark, str(tmp_path)).collect()
    assert {r.column: r.value for r in cells} == {"gpcode": "p, 1", **{f"n{i}": str(i) for i in range(17)}}


def test_report_date_defaults_to_today(spark, data_dir, monkeypatch):
    from cohortscan import model

    monkeypatch.setattr(model, "today_utc", lambda: dt.date(2020, 5, 1))
    i = jobs.inputs(spark, f"{data_dir}/sf0.01")
    assert R.low_haemoglobin_report(i).collect() == R.low_haemoglobin_report(i, Period.ending("2020-05-01")).collect()
    assert S.rule_suite(i).agg(F.max("report_date")).first()[0] == dt.date(2020, 5, 1)


def test_burst_trend_shows_a_fall_to_zero(spark):
    days = [dt.date(2020, m, 1) for m in (1, 2, 3, 4)]
    report = spark.createDataFrame([("p", days[1], 5, 2), ("q", days[3], 1, 1)], "gpcode string, report_date date, events_3 long, patients_3 long")
    trend = BF.burst_trend(report, spark.createDataFrame([(d,) for d in days], "report_date date"))
    assert sorted((r.gpcode, r.report_date, r.events_3, r.prev_report_date, r.events_3_change) for r in trend.collect()) == [
        ("p", days[1], 5, None, None), ("p", days[2], 0, days[1], -5), ("p", days[3], 0, days[2], 0), ("q", days[3], 1, None, None),
    ]


def test_partitioned_copy_has_few_files_whatever_the_number_of_tasks(spark, data_dir, tmp_path):
    records = jobs.Tables(spark, f"{data_dir}/sf0.001").records().repartition(40)
    L.write_by_entry_month(records, str(tmp_path))
    folders = [f for f in tmp_path.iterdir() if f.is_dir()]
    assert folders and all(len(list(f.glob("*.parquet"))) <= 2 for f in folders)


def test_partitioned_copy_round_trip(spark, data_dir, tmp_path):
    records = jobs.Tables(spark, f"{data_dir}/odd").records()
    path = str(tmp_path / "by_month")
    L.write_by_entry_month(records, path)
    L.write_by_entry_month(records, path)
    back = L.read_by_entry_month(spark, path)
    assert same_multiset(back.drop("entry_month").collect(), records.collect())
    assert back.where(F.col("entry_date").isNull() != F.col("entry_month").isNull()).count() == 0
    period = Period.ending("2020-05-01")
    subset = L.records_in_period(spark, path, period)
    plan = subset._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "entry_month" in plan
    assert subset.count() == records.where(
        (F.col("entry_date") > F.lit(period.start)) & (F.col("entry_date") <= F.lit(period.end))
    ).count()


def test_backfill_equals_single_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    i = jobs.inputs(spark, folder)
    dates = [dt.date(2019, 3, 1), dt.date(2020, 5, 1), dt.date(2021, 1, 1)]
    report_dates = spark.createDataFrame([(d,) for d in dates], "report_date date")
    burst = BF.burst_report_backfill(i, report_dates).collect()
    allergy = BF.first_occurrence_backfill(i, report_dates).collect()
    low = BF.low_haemoglobin_backfill(i, report_dates).collect()
    for d in dates:
        p = Period.ending(d)
        assert [tuple(r)[1:] for r in burst if r.report_date == d] == [
            tuple(r) for r in R.consultation_burst_report(i, p).collect()
        ]
        assert same_multiset([tuple(r)[1:] for r in allergy if r.report_date == d],
                             R.new_allergy_report(i, p).collect())
        assert same_multiset([tuple(r)[1:] for r in low if r.report_date == d],
                             R.low_haemoglobin_report(i, p).collect())


def test_monthly_report_dates():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    dates = [r.report_date for r in BF.monthly_report_dates(spark, BF.BACKFILL_FIRST, BF.BACKFILL_LAST).collect()]
    assert len(dates) == 94 and dates[0] == dt.date(2016, 4, 1) and dates[-1] == dt.date(2024, 1, 1)


def test_validation_quarantine_counts(spark, data_dir):
    from cohortscan.operators import profiles as P

    t = jobs.Tables(spark, f"{data_dir}/odd")
    flagged = P.validation_flags(t.records(), t.patients())
    summary = {r.reason: r.rows for r in P.validation_summary(flagged).collect()}
    quarantined = P.quarantine(flagged)
    for reason, rows in summary.items():
        assert quarantined.where(F.array_contains("reasons", reason)).count() == rows


def test_suite_takes_any_rules(spark, data_dir):
    i = jobs.inputs(spark, f"{data_dir}/sf0.01")
    period = Period.ending("2020-05-01")
    rule = R.first_occurrence_rule("new_blocked_nose", R.BLOCKED_NOSE)
    suite = S.rule_suite(i, period, [rule]).collect()
    report = R.first_occurrence_report(i, period, R.BLOCKED_NOSE).collect()
    assert [(r.gpcode, r.events, r.patients) for r in suite] == [(r.gpcode, r.events, r.patients) for r in report]
    assert {r.rule for r in suite} == {"new_blocked_nose"} and all(r.level is None for r in suite)


def test_report_csv_reads_back(spark, data_dir, tmp_path):
    from cohortscan.plans.extracts_out import write_report_csv

    i = jobs.inputs(spark, f"{data_dir}/sf0.01")
    report = R.new_allergy_report(i, Period.ending("2020-05-01"))
    path = str(tmp_path / "csv")
    write_report_csv(report, path)
    back = spark.read.option("header", True).option("escape", '"').schema(report.schema).csv(path)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()]


def test_quarantine_summary_equals_direct_summary(spark, data_dir):
    from cohortscan.operators import profiles as P

    t = jobs.Tables(spark, f"{data_dir}/odd")
    flagged = P.validation_flags(t.records(), t.patients())
    direct = sorted(map(tuple, P.validation_summary(flagged).collect()))
    via = sorted(map(tuple, P.quarantine_summary(P.quarantine(flagged)).collect()))
    assert direct == via
