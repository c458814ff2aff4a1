"""The rule suite: every rule for one report date, gathered into long and wide tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.dates import in_period
from cohortscan.model import Period
from cohortscan.operators import bursts as B
from cohortscan.operators.codematch import codeset_membership
from cohortscan.operators.first_occurrence import first_occurrence_hits
from cohortscan.operators.practice import attach_details, attach_registrations, practice_counts
from cohortscan.operators.threshold import threshold_rows
from cohortscan.plans import rules as R

SUITE_COLUMNS = [
    "rule", "report_date", "ehr", "gpcode", "practice_name", "practice_list_size",
    "level", "events", "patients",
]


def all_rule_hits(inputs: R.Inputs, period: Period) -> DataFrame:
    """The hits of all three rules in one long table: (rule, patid, hit_date, read_code)."""
    burst = B.bursts(inputs.records, period).select(
        F.lit(R.REPEAT_CONSULTATIONS).alias("rule"), "patid",
        F.col("entry_date").alias("hit_date"), F.lit("~ENCT").alias("read_code"),
    )
    allergy = R.new_code_hits(inputs, period).select(
        F.lit(R.NEW_DRUG_ALLERGY).alias("rule"), "patid",
        F.col("first_date").alias("hit_date"), "read_code",
    )
    low = R.low_haemoglobin_hits(inputs, period).select(
        F.lit(R.LOW_HAEMOGLOBIN).alias("rule"), "patid",
        F.col("entry_date").alias("hit_date"), "read_code",
    )
    return burst.unionByName(allergy).unionByName(low)


def patients_flagged_by_several_rules(hits: DataFrame, min_rules: int = 2) -> DataFrame:
    """Patients with hits from at least ``min_rules`` distinct rules."""
    per = hits.groupBy("patid", "rule").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("patid").agg(
        F.array_sort(F.collect_list("rule")).alias("rules"),
        F.sum("n").alias("hits"),
    )
    return out.select(
        "patid", "rules", F.size("rules").cast("int").alias("rule_count"), "hits"
    ).where(F.col("rule_count") >= min_rules)


def rule_suite(
    inputs: R.Inputs, period: Period | None = None, rules: Sequence[R.Rule] = R.DEFAULT_RULES
) -> DataFrame:
    """Every rule's report for one date in one long table, one row per practice and level.

    A burst ladder gives a row per level 3 to 7; the others a row with null level. Each report
    is computed from the unfiltered inputs, so one rule's period never narrows another's. Without
    a period, it is the three months that end today (UTC).
    """
    period = period or Period.ending()
    d = F.lit(period.report_date)
    parts = []
    for rule in rules:
        report = rule.report(inputs, period)
        if rule.ladder:
            report = R.ladder_long(report)
            level = F.col("level").cast("int")
        else:
            level = F.lit(None).cast("int")
        parts.append(
            report.select(
                F.lit(rule.name).alias("rule"), d.alias("report_date"),
                "ehr", "gpcode", "practice_name", "practice_list_size",
                level.alias("level"), "events", "patients",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def ehr_system_totals(suite: DataFrame) -> DataFrame:
    """Per (rule, record system) and per rule overall: practices, events and patients.

    Only level 3 of the burst rule is counted, as its higher levels are subsets of it.
    """
    base = suite.where(F.col("level").isNull() | (F.col("level") == 3))
    counts = [F.count(F.lit(1)).alias("practices"), F.sum("events").alias("events"), F.sum("patients").alias("patients")]
    sums = base.groupingSets([["rule", "ehr"], ["rule"]], "rule", "ehr").agg(F.grouping("ehr").alias("_total"), *counts)
    return sums.select("rule", "ehr", (F.col("_total") == 1).alias("is_total"), "practices", "events", "patients")


def practice_report_all_rules(inputs: R.Inputs, period: Period) -> DataFrame:
    """One wide row per practice code listed by any report, with each rule's counts.

    Descriptive columns come from the first report listing the code, in the order allergy,
    haemoglobin, burst; counts absent from a report are 0. A code that a report lists twice, as
    two practices' details match it, counts once.
    """
    burst = R.consultation_burst_report(inputs, period).select(
        "gpcode", "ehr", "practice_name", "practice_list_size",
        F.col("events_3").alias("events"), F.col("patients_3").alias("patients"), F.lit(3).alias("_order"),
        F.lit("burst").alias("_rule"),
    )
    allergy = R.new_allergy_report(inputs, period).select(
        "gpcode", "ehr", "practice_name", "practice_list_size", "events", "patients",
        F.lit(1).alias("_order"), F.lit("allergy").alias("_rule"),
    )
    low = R.low_haemoglobin_report(inputs, period).select(
        "gpcode", "ehr", "practice_name", "practice_list_size", "events", "patients",
        F.lit(2).alias("_order"), F.lit("haemoglobin").alias("_rule"),
    )
    rows = burst.unionByName(allergy).unionByName(low)

    def total(rule: str, col: str) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("_rule") == rule, F.col(col))), F.lit(0)).cast("bigint")

    described = F.struct("ehr", "practice_name", "practice_list_size")
    first = F.min_by(described, F.struct("_order", described))
    out = rows.groupBy("gpcode").agg(
        first.alias("_d"),
        total("burst", "events").alias("burst_events"),
        total("burst", "patients").alias("burst_patients"),
        total("allergy", "events").alias("allergy_events"),
        total("allergy", "patients").alias("allergy_patients"),
        total("haemoglobin", "events").alias("haemoglobin_events"),
        total("haemoglobin", "patients").alias("haemoglobin_patients"),
    )
    return out.select(
        "gpcode", "_d.ehr", "_d.practice_name", "_d.practice_list_size",
        "burst_events", "burst_patients", "allergy_events", "allergy_patients",
        "haemoglobin_events", "haemoglobin_patients",
    )


def rates_per_thousand(report: DataFrame) -> DataFrame:
    """Events and patients per thousand registered patients; null without a positive size."""
    size = F.col("practice_list_size")
    ok = size.isNotNull() & (size != 0)
    return report.select(
        "gpcode", "practice_list_size", "events", "patients",
        F.when(ok, F.col("events") * 1000.0 / size).alias("events_per_1000"),
        F.when(ok, F.col("patients") * 1000.0 / size).alias("patients_per_1000"),
    )


def low_haemoglobin_restatement(inputs: R.Inputs, period: Period) -> DataFrame:
    """Low haemoglobin counts per gpcode as known on the report date versus with all rows.

    One pass over the records: a patient's hits are counted twice, all of them and those loaded
    before the day after the report date began.
    """
    flags = R.low_haemoglobin_flags(inputs)
    bound = inputs.size(R.HAEMOGLOBIN_LEVEL, R.HAEMOGLOBIN_VERY_LOW)
    hits = threshold_rows(inputs.records.where(in_period("entry_date", period)), flags, known_rows=bound)
    midnight = F.lit(f"{period.report_date + dt.timedelta(days=1)} 00:00:00").cast("timestamp_ntz")
    per_patient = hits.groupBy("patid").agg(
        F.count_if(F.col("loaded_at") < midnight).alias("as_of"), F.count(F.lit(1)).alias("now")
    )
    measures = {"as_of": ("events_as_of", "patients_as_of"), "now": ("events_now", "patients_now")}
    counts = practice_counts(per_patient, inputs.patients, measures)
    report = attach_details(counts, inputs.practice_details, inputs.practice_list_sizes)
    columns = ["events_as_of", "events_now", "patients_as_of", "patients_now"]
    # A code that matches two practices' details has two equal rows.
    out = report.groupBy("gpcode").agg(*[F.max(c).alias(c) for c in columns])
    changed = (F.col("events_as_of") != F.col("events_now")) | (F.col("patients_as_of") != F.col("patients_now"))
    return out.withColumn("changed", changed)


def first_occurrence_all_sets(inputs: R.Inputs, period: Period) -> DataFrame:
    """First-ever codes in the period for every code set, per (codeset, exact gpcode)."""
    members = codeset_membership(
        inputs.records.where(F.col("entry_date").isNotNull()), inputs.codesets, sum(inputs.codeset_sizes.values())
    )
    firsts = members.groupBy("codeset", "patid", "read_code").agg(F.min("entry_date").alias("first_date"))
    hits = first_occurrence_hits(firsts, period)
    per_patient = hits.groupBy("codeset", "patid").agg(F.count(F.lit(1)).alias("hits"))
    counts = practice_counts(per_patient, inputs.patients, {"hits": ("events", "patients")}, ("codeset",))
    return counts.where(F.col("events") > 0)


def codeset_usage_by_practice(inputs: R.Inputs, period: Period) -> DataFrame:
    """Records and distinct patients in the period carrying codes of each set, per exact gpcode."""
    members = codeset_membership(
        inputs.records.where(in_period("entry_date", period)), inputs.codesets, sum(inputs.codeset_sizes.values())
    )
    per_patient = members.groupBy("codeset", "patid").agg(F.count(F.lit(1)).alias("n"))
    joined = attach_registrations(per_patient, inputs.patients)
    return joined.groupBy("codeset", "gpcode").agg(
        F.sum("n").alias("records"), F.count_distinct("patid").alias("patients")
    )
