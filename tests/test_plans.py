"""Physical plans: no Python in the hot path, no pairwise joins, filters reach the scan."""

from __future__ import annotations

import datetime as dt

from cohortscan import jobs
from cohortscan.plans import backfill as BF
from cohortscan.plans import rules as R
from cohortscan.plans.review import review_lists


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_or_cartesian_joins(spark, data_dir):
    inputs, period = jobs.inputs(spark, f"{data_dir}/sf0.001"), jobs.audit_period()
    dates = BF.monthly_report_dates(spark, dt.date(2020, 1, 1), dt.date(2020, 5, 1))
    for report in [
        R.consultation_burst_report(inputs, period), R.new_allergy_report(inputs, period), R.low_haemoglobin_report(inputs, period),
        BF.burst_report_backfill(inputs, dates), BF.low_haemoglobin_backfill(inputs, dates), review_lists(inputs, period),
        jobs.preceding_day_pairs(spark, f"{data_dir}/sf0.001"), jobs.top_consulters_per_practice(spark, f"{data_dir}/sf0.001"),
    ]:
        plan = _plan(report)
        assert "records.parquet" in plan
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_period_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.threshold_hits(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters" in plan and "GreaterThan(entry_date" in plan and "LessThanOrEqual(entry_date" in plan
    assert "code_value" in plan and "rubric" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_burst_report_shuffles_patient_days_once(spark, data_dir):
    df = R.consultation_burst_report(jobs.inputs(spark, f"{data_dir}/sf0.001"), jobs.audit_period())
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "Window" not in plan and "Expand" not in plan
    assert plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 1


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.top_consulters_per_practice(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_episodes_and_pairs_work_inside_day_sets(spark, data_dir):
    for name in ["consultation_episodes", "preceding_day_pairs"]:
        plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
        assert "Window" not in plan and "Join" not in plan, name
