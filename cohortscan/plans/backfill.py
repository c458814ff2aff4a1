"""Back-fills: a rule's report recomputed for many report dates in a single Spark job.

Rather than one job per date, every dated row is assigned to each report date whose period
holds it (at most three monthly dates for three-month periods), and the rule then groups by
report date as well. The assignment is an equi-join on the month plus a range filter, so it
never compares every row with every date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscan.functions.dates import in_period, period_start
from cohortscan.functions.predicates import HAEMOGLOBIN_BANDS
from cohortscan.model import BURST_LEVELS, GROUP_REPORT_COLUMNS, LADDER_REPORT_COLUMNS, Period
from cohortscan.operators import bursts as B
from cohortscan.operators.first_occurrence import first_code_dates
from cohortscan.operators.practice import (
    attach_details,
    attach_details_and_sizes,
    hits_per_patient,
    ladder_counts,
    practice_counts,
)
from cohortscan.operators.sizing import broadcast_if_bounded
from cohortscan.operators.threshold import threshold_rows
from cohortscan.plans import rules as R

# Monthly report dates of the full history back-fill: the first of each month in this range.
BACKFILL_FIRST = dt.date(2016, 4, 1)
BACKFILL_LAST = dt.date(2024, 1, 1)


def monthly_report_dates(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per first-of-month report date from ``first`` to ``last`` inclusive."""
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(months).alias("report_date"))


def report_periods(report_dates: DataFrame, months: int = 3) -> DataFrame:
    """Each report date with its period start and the months its period touches."""
    start = period_start("report_date", months)
    touched = F.sequence(
        F.trunc(F.date_add(start, 1), "MM"), F.trunc("report_date", "MM"), F.expr("INTERVAL 1 MONTH")
    )
    return report_dates.select(
        "report_date", start.alias("_start"), F.explode(touched).alias("_month")
    )


def assign_report_dates(df: DataFrame, date_col: str, report_dates: DataFrame, months: int = 3) -> DataFrame:
    """Rows of ``df`` repeated once per report date whose period holds ``date_col``."""
    periods = broadcast_if_bounded(report_periods(report_dates, months))
    keyed = df.withColumn("_month", F.trunc(date_col, "MM"))
    joined = keyed.join(periods, "_month", "inner")
    d = F.col(date_col)
    return joined.where((d > F.col("_start")) & (d <= F.col("report_date"))).drop("_month", "_start")


def overall_period(report_dates: DataFrame) -> Period:
    """From the start of the first report date's period to the last report date."""
    ends = report_dates.agg(F.min(period_start("report_date")), F.max("report_date")).first()
    if ends[0] is None:
        raise ValueError("a back-fill needs at least one report date")
    return Period(*ends)


def _group_report(counts: DataFrame, inputs: R.Inputs) -> DataFrame:
    report = attach_details(
        counts.where(F.col("events") > 0), inputs.practice_details, inputs.practice_list_sizes
    )
    return report.orderBy("report_date", "practice_id", "gpcode").select("report_date", *GROUP_REPORT_COLUMNS)


def burst_levels_by_date(inputs: R.Inputs, report_dates: DataFrame) -> DataFrame:
    """(report_date, patid, h_3 ... h_7) of patients with a burst; each period filters before its window.

    Each patient's consultation days are gathered once, from records within the overall range of
    the periods. Only days that end a burst are assigned to report dates. A day counts at a level in
    the periods that hold the whole run of days it takes.
    """
    dates = report_dates.distinct()
    sets = B.day_sets(B.consultation_rows(inputs.records, overall_period(dates)))
    dated = assign_report_dates(B.burst_ends_of_sets(sets), "entry_date", dates)
    start = period_start("report_date")
    held = dated.where(F.col(f"from_{min(BURST_LEVELS)}") > start)
    return held.groupBy("report_date", "patid").agg(*[F.count_if(F.col(f"from_{k}") > start).alias(f"h_{k}") for k in BURST_LEVELS])


def burst_report_backfill(inputs: R.Inputs, report_dates: DataFrame) -> DataFrame:
    """The repeat consultation report for every report date."""
    counts = ladder_counts(burst_levels_by_date(inputs, report_dates), inputs.patients, by=("report_date",))
    report = attach_details_and_sizes(
        counts.where(F.col("events_3") > 0), inputs.practice_details, inputs.practice_list_sizes
    )
    return report.orderBy("report_date", "gpcode").select("report_date", *LADDER_REPORT_COLUMNS)


def first_occurrences_by_date(inputs: R.Inputs, report_dates: DataFrame, codeset: str = R.DRUG_ALLERGY) -> DataFrame:
    """(report_date, patid, hits) of patients with new codes; first dates are over all history.

    They are brought together by patient before report dates repeat them.
    """
    firsts = first_code_dates(inputs.records, inputs.codes(codeset), inputs.size(codeset))
    return hits_per_patient(assign_report_dates(firsts.repartition("patid"), "first_date", report_dates), ("report_date",))


def first_occurrence_backfill(inputs: R.Inputs, report_dates: DataFrame, codeset: str = R.DRUG_ALLERGY) -> DataFrame:
    """The first-occurrence report for every report date."""
    return _report_of(first_occurrences_by_date(inputs, report_dates, codeset), inputs)


def _report_of(per_patient: DataFrame, inputs: R.Inputs) -> DataFrame:
    """The report of (report_date, patid, hits)."""
    return _group_report(practice_counts(per_patient, inputs.patients, {"hits": ("events", "patients")}, ("report_date",)), inputs)


def low_haemoglobin_by_date(
    inputs: R.Inputs,
    report_dates: DataFrame,
    bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS,
) -> DataFrame:
    """(report_date, patid, hits) of patients with low results; a hit counts in each period holding it.

    Only records within the overall range of the periods are read. Hits are counted per patient and
    day and brought together by patient before report dates are assigned, so overlapping periods repeat
    counts instead of records, and none of the repeats is shuffled.
    """
    flags = R.low_haemoglobin_flags(inputs)
    bound = inputs.size(R.HAEMOGLOBIN_LEVEL, R.HAEMOGLOBIN_VERY_LOW)
    rows = threshold_rows(inputs.records.where(in_period("entry_date", overall_period(report_dates))), flags, bands, bound)
    days = rows.groupBy("patid", "entry_date").agg(F.count(F.lit(1)).alias("n")).repartition("patid")
    dated = assign_report_dates(days, "entry_date", report_dates)
    return dated.groupBy("report_date", "patid").agg(F.sum("n").alias("hits"))


def low_haemoglobin_backfill(
    inputs: R.Inputs,
    report_dates: DataFrame,
    bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS,
) -> DataFrame:
    """The low haemoglobin report for every report date."""
    return _report_of(low_haemoglobin_by_date(inputs, report_dates, bands), inputs)


def burst_trend(backfill: DataFrame, report_dates: DataFrame) -> DataFrame:
    """Per practice and report date: level-3 burst events, patients, and the change from the
    report date before.

    Every report date from a practice's first report on has a row, with zeros where the practice
    had no bursts, so a fall to zero shows. A practice's window holds one row per report date.
    """
    counts = backfill.groupBy("gpcode", "report_date").agg(
        F.max("events_3").alias("events_3"), F.max("patients_3").alias("patients_3")
    )
    dates = report_dates.agg(F.collect_set("report_date").alias("dates"))
    firsts = counts.groupBy("gpcode").agg(F.min("report_date").alias("first")).crossJoin(F.broadcast(dates))
    each = firsts.select("gpcode", F.explode(F.filter("dates", lambda d: d >= F.col("first"))).alias("report_date"))
    w = Window.partitionBy("gpcode").orderBy("report_date")
    return each.join(counts, ["gpcode", "report_date"], "left").na.fill(0, ["events_3", "patients_3"]).select(
        "gpcode", "report_date", "events_3", "patients_3",
        F.lag("report_date").over(w).alias("prev_report_date"),
        (F.col("events_3") - F.lag("events_3").over(w)).alias("events_3_change"),
    )
