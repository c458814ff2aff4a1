"""Ready-to-run jobs over a folder of the audit's input tables.

Every job takes ``(spark, folder)``, where ``folder`` holds ``records.parquet``,
``patients.parquet``, ``practice_details.parquet``, ``practice_list_sizes.parquet``,
``codeset_files.parquet`` and ``extract_files.parquet``, and returns a DataFrame. Jobs that
evaluate a rule for one report date use :data:`AUDIT_REPORT_DATE`, the date of the audit's
recorded run, so that results stay comparable from run to run; the functions in
:mod:`cohortscan.plans` take any date (and default to today in UTC where a date is optional).
Jobs that write output put it under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.dates import in_period, period_start
from cohortscan.model import Period, Tables
from cohortscan.operators import approx as A
from cohortscan.operators import bursts as B
from cohortscan.operators import burst_codes as BC
from cohortscan.operators import codematch as M
from cohortscan.operators import feeds as FD
from cohortscan.operators import first_occurrence as FO
from cohortscan.operators import follow_up as FU
from cohortscan.operators import missing_codes as MC
from cohortscan.operators import practice as PR
from cohortscan.operators import preceding_codes as PC
from cohortscan.operators import profiles as P
from cohortscan.operators import threshold as TH
from cohortscan.operators.codematch import match_codes
from cohortscan.plans import archive as AR
from cohortscan.plans import backfill as BF
from cohortscan.plans import extracts_out as X
from cohortscan.plans import history as H
from cohortscan.plans import inflation as IN
from cohortscan.plans import layout as L
from cohortscan.plans import outliers as OU
from cohortscan.plans import review as RV
from cohortscan.plans import rules as R
from cohortscan.plans import suite as S
from cohortscan.sources import codesets as C
from cohortscan.sources import extracts as E
from cohortscan.storage import new_output_dir

# Report date of the audit's recorded run; its period is (2020-02-01, 2020-05-01].
AUDIT_REPORT_DATE = dt.date(2020, 5, 1)


def audit_period() -> Period:
    return Period.ending(AUDIT_REPORT_DATE)


def inputs(spark: SparkSession, folder: str) -> R.Inputs:
    """All rule inputs of a folder, with the code table parsed from its code-set files."""
    t = Tables(spark, folder)
    return R.Inputs(
        records=t.records(),
        patients=t.patients(),
        practice_details=t.practice_details(),
        practice_list_sizes=t.practice_list_sizes(),
        codesets=C.codeset_table(t.codeset_files()),
    )


# --- rule reports -----------------------------------------------------------------------


def _published(report: DataFrame, rule: str) -> DataFrame:
    """The report as stored, in its order, after writing it as a text extract as well."""
    path = new_output_dir(report.sparkSession, f"report_{rule}")
    stored = X.store_report(report, f"{path}/table")
    X.write_extracts(X.extract_lines(stored, rule, AUDIT_REPORT_DATE), f"{path}/extract")
    return stored


def low_haemoglobin_report(spark: SparkSession, folder: str) -> DataFrame:
    """Low haemoglobin report: per practice, results in an alert band or flagged very low."""
    return _published(R.low_haemoglobin_report(inputs(spark, folder), audit_period()), R.LOW_HAEMOGLOBIN)


def new_allergy_report(spark: SparkSession, folder: str) -> DataFrame:
    """New drug allergy report: per practice, allergy codes recorded for the first time ever."""
    return _published(R.new_allergy_report(inputs(spark, folder), audit_period()), R.NEW_DRUG_ALLERGY)


def consultation_burst_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat consultation report: per practice, burst days at levels 3 to 7 out of 7."""
    return _published(R.consultation_burst_report(inputs(spark, folder), audit_period()), R.REPEAT_CONSULTATIONS)


def blocked_nose_first_report(spark: SparkSession, folder: str) -> DataFrame:
    """The first-occurrence rule run with the blocked-nose code set."""
    return R.first_occurrence_report(inputs(spark, folder), audit_period(), R.BLOCKED_NOSE)


def ladder_report_long(spark: SparkSession, folder: str) -> DataFrame:
    """The repeat consultation report as one row per practice and burst level."""
    return R.ladder_long(R.consultation_burst_report(inputs(spark, folder), audit_period()))


# --- code sets --------------------------------------------------------------------------


def codeset_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Code lines of every code-set file, with line number, code and label."""
    return C.codeset_lines(Tables(spark, folder).codeset_files())


def codeset_names(spark: SparkSession, folder: str) -> DataFrame:
    """The set name derived from each code-set file name."""
    return C.codeset_names(Tables(spark, folder).codeset_files())


def codeset_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Stem aliases each set gains from its 7-character codes ending in 00."""
    return C.codeset_aliases(Tables(spark, folder).codeset_files())


def codeset_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the code-set files into one code table, write it, and return the written table."""
    path = new_output_dir(spark, "codeset_table")
    C.write_codeset_table(C.codeset_table(Tables(spark, folder).codeset_files()), path)
    return spark.read.parquet(path).select("codeset", "code", "label")


def codeset_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Every record whose code belongs to a set, tagged with the set, over all history."""
    i = inputs(spark, folder)
    return M.codeset_membership(i.records, i.codesets, sum(i.codeset_sizes.values()))


def codeset_flag_table(spark: SparkSession, folder: str) -> DataFrame:
    """Haemoglobin codes flagged as measured, very-low flag, or both."""
    return R.low_haemoglobin_flags(inputs(spark, folder))


def codeset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per code set, how many of its codes ever occur in the records, and how often."""
    i = inputs(spark, folder)
    return M.codeset_coverage(i.records, i.codesets, sum(i.codeset_sizes.values()))


def code_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Record codes that match a set code only when case is ignored."""
    i = inputs(spark, folder)
    return M.code_case_variants(i.records, i.codesets)


def codeset_missing_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that each set lacks although its own search terms find their records."""
    i = inputs(spark, folder)
    terms = C.search_terms(Tables(spark, folder).codeset_files())
    return MC.missing_codes(i.records, terms, i.codesets, sum(i.codeset_sizes.values()))


# --- low haemoglobin --------------------------------------------------------------------


def threshold_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Low haemoglobin hits in the audit period."""
    return R.low_haemoglobin_hits(inputs(spark, folder), audit_period())


def _measured(spark: SparkSession, folder: str) -> DataFrame:
    i = inputs(spark, folder)
    return match_codes(i.records, i.codes(R.HAEMOGLOBIN_LEVEL), known_rows=i.size(R.HAEMOGLOBIN_LEVEL))


def value_band_records(spark: SparkSession, folder: str) -> DataFrame:
    """Haemoglobin measurements of any date inside an alert band, with the band named."""
    i = inputs(spark, folder)
    return TH.value_band_records(
        i.records, i.codes(R.HAEMOGLOBIN_LEVEL), known_rows=i.size(R.HAEMOGLOBIN_LEVEL)
    )


def haemoglobin_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Haemoglobin measurement values over the alert bands and the gaps between them."""
    return P.haemoglobin_value_profile(_measured(spark, folder))


def approx_haemoglobin_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched 5th, 50th and 95th percentiles of haemoglobin values per measurement code."""
    return A.approx_value_quantiles(_measured(spark, folder))


def hits_with_practice(spark: SparkSession, folder: str) -> DataFrame:
    """Each low haemoglobin hit with the practice of each registration row of its patient."""
    i = inputs(spark, folder)
    hits = R.low_haemoglobin_hits(i, audit_period())
    return hits.join(i.patients, "patid", "inner").select("patid", "entry_date", "read_code", "gpcode")


def affected_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Registration rows of patients with a low haemoglobin hit, with their hit count."""
    i = inputs(spark, folder)
    per = PR.hits_per_patient(R.low_haemoglobin_hits(i, audit_period()))
    return PR.attach_registrations(per, i.patients).select("patid", "gpcode", "hits")


def practice_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Low haemoglobin hits per exact practice code, through each registration row."""
    i = inputs(spark, folder)
    counts = PR.single_counts(R.low_haemoglobin_hits(i, audit_period()), i.patients)
    return counts.select("gpcode", "events")


def practice_patient_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Registration rows per exact practice code whose patient had a low haemoglobin hit."""
    i = inputs(spark, folder)
    counts = PR.single_counts(R.low_haemoglobin_hits(i, audit_period()), i.patients)
    return counts.select("gpcode", "patients")


def practice_rates_per_thousand(spark: SparkSession, folder: str) -> DataFrame:
    """Low haemoglobin events and patients per thousand registered patients of each practice."""
    return S.rates_per_thousand(low_haemoglobin_report(spark, folder))


def low_haemoglobin_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Every low haemoglobin day of all history with the patient's next test and next consultation."""
    i = inputs(spark, folder)
    return FU.alert_follow_up(i.records, R.low_haemoglobin_flags(i), known_rows=i.size(R.HAEMOGLOBIN_LEVEL, R.HAEMOGLOBIN_VERY_LOW))


def report_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """The low haemoglobin report as known on its date versus with every row loaded since."""
    return S.low_haemoglobin_restatement(inputs(spark, folder), audit_period())


# --- consultations ----------------------------------------------------------------------


def period_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct entry date as a report date, with the start of its three-month period."""
    dates = Tables(spark, folder).records().where(F.col("entry_date").isNotNull())
    d = dates.select(F.col("entry_date").alias("report_date")).distinct()
    return d.select("report_date", period_start("report_date").alias("period_start"))


def period_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose entry date lies in the audit period."""
    return Tables(spark, folder).records().where(in_period("entry_date", audit_period()))


def consultation_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that are consultations, over all history."""
    return B.consultation_records(Tables(spark, folder).records())


def consultation_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patient consultation days in the audit period."""
    return B.consultation_days(Tables(spark, folder).records(), audit_period())


def preceding_day_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a patient's consultation days one to six days apart."""
    return B.preceding_day_pairs(_consultation_rows(spark, folder))


def _consultation_rows(spark: SparkSession, folder: str) -> DataFrame:
    return B.consultation_rows(Tables(spark, folder).records(), audit_period())


def trailing_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each consultation day with the patient's consultation days in the week ending on it."""
    return B.trailing_active_days(_consultation_rows(spark, folder))


def burst_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Consultation days ending a seven-day window with at least three consultation days."""
    return B.burst_hits(trailing_active_days(spark, folder))


def patient_burst_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, burst days at each level from three to seven days out of seven."""
    return B.patient_burst_levels(_consultation_rows(spark, folder))


def burst_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact practice code, burst events and affected registrations at each level."""
    counts = PR.ladder_counts(patient_burst_levels(spark, folder), Tables(spark, folder).patients())
    return counts.where(F.col("events_3") > 0)


def consultation_days_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: consultation days, first and last day, and densest seven-day window."""
    return B.consultation_days_per_patient(trailing_active_days(spark, folder))


def consultation_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of a patient's consultation days at most six days apart, over all history."""
    return B.consultation_episodes(B.consultation_days(Tables(spark, folder).records(), None))


def burst_day_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes on consultation days inside bursts against those on other consultation days."""
    return BC.burst_day_codes(Tables(spark, folder).records(), audit_period())


def burst_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Burst hits and patients for window lengths 3, 7, 14 and 28 days and levels 2 to 7."""
    return B.burst_window_sweep(_consultation_rows(spark, folder))


def top_consulters_per_practice(spark: SparkSession, folder: str) -> DataFrame:
    """The ten patients of each practice code with the most consultation days in the period."""
    days = consultation_days(spark, folder).groupBy("patid").agg(F.count(F.lit(1)).alias("days"))
    listed = Tables(spark, folder).patients().where(F.col("gpcode").isNotNull()).distinct()
    joined = listed.join(days, "patid", "inner")
    ranked = A.top_per_group(joined, "gpcode", [F.desc("days"), F.asc("patid")], 10)
    return ranked.select("gpcode", F.col("rank").cast("int").alias("rank"), "patid", "days")


# --- first occurrences ------------------------------------------------------------------


def first_code_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest date in all history of each drug-allergy code for each patient."""
    i = inputs(spark, folder)
    return FO.first_code_dates(i.records, i.codes(R.DRUG_ALLERGY), i.size(R.DRUG_ALLERGY))


def first_occurrence_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Drug-allergy codes whose first-ever date lies in the audit period."""
    return R.new_code_hits(inputs(spark, folder), audit_period())


def codes_before_first_allergy(spark: SparkSession, folder: str) -> DataFrame:
    """Codes that patients first get in the 90 days before their first drug-allergy code rather than after it."""
    i = inputs(spark, folder)
    return PC.codes_before_event(i.records, i.codes(R.DRUG_ALLERGY), known_rows=i.size(R.DRUG_ALLERGY))


def first_occurrence_all_sets(spark: SparkSession, folder: str) -> DataFrame:
    """First-ever codes in the period for every code set, per set and practice code."""
    return S.first_occurrence_all_sets(inputs(spark, folder), audit_period())


def codeset_usage_by_practice(spark: SparkSession, folder: str) -> DataFrame:
    """Records and patients in the period carrying each set's codes, per practice code."""
    return S.codeset_usage_by_practice(inputs(spark, folder), audit_period())


# --- practices and data quality ---------------------------------------------------------


def practice_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Practices with name, record system and the list size of the exactly equal id."""
    t = Tables(spark, folder)
    return PR.practice_dimension(t.practice_details(), t.practice_list_sizes())


def practice_collated_match(spark: SparkSession, folder: str) -> DataFrame:
    """Practice codes of patients matched to practice details ignoring case, accents and trailing blanks."""
    t = Tables(spark, folder)
    return PR.collated_match(t.patients(), t.practice_details())


def practice_code_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Practice codes of patients classed as exact, folded or unmatched against each practice table."""
    t = Tables(spark, folder)
    return PR.code_mismatches(t.patients(), t.practice_details(), t.practice_list_sizes())


def practices_without_list_size(spark: SparkSession, folder: str) -> DataFrame:
    """Practices with no exactly matching list size, and the size a folded match would give."""
    t = Tables(spark, folder)
    return PR.practices_without_list_size(t.practice_details(), t.practice_list_sizes())


def practice_feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How long each practice's records stopped arriving."""
    t = Tables(spark, folder)
    return FD.feed_gaps(t.records(), t.patients(), t.practice_details())


def records_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and patients failing each validity rule; failing rows go to a quarantine table."""
    t = Tables(spark, folder)
    flagged = P.validation_flags(t.records(), t.patients())
    path = new_output_dir(spark, "records_quarantine")
    P.quarantine(flagged).write.mode("overwrite").parquet(path)
    return P.quarantine_summary(spark.read.parquet(path))


def duplicate_record_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of records repeating the same clinical content, with copies and load times."""
    return P.duplicate_record_groups(Tables(spark, folder).records())


def unregistered_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with records but no registration row."""
    t = Tables(spark, folder)
    return P.unregistered_patient_records(t.records(), t.patients())


def patient_registration_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients registered more than once, by repeated rows or at several practices."""
    return P.patient_registration_conflicts(Tables(spark, folder).patients())


def load_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after their entry date records are loaded, by bucket."""
    return P.load_lag_profile(Tables(spark, folder).records())


def approx_patients_per_practice(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per practice code with a record in the audit period."""
    t = Tables(spark, folder)
    return A.approx_patients_per_practice(t.records(), t.patients(), audit_period())


def approx_top_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent record codes with their row counts."""
    return A.top_codes(Tables(spark, folder).records(), 20)


# --- the rule suite ---------------------------------------------------------------------


def all_rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The hits of all three rules for the audit date in one long table."""
    return S.all_rule_hits(inputs(spark, folder), audit_period())


def patients_flagged_by_several_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Patients hit by at least two of the three rules for the audit date."""
    return S.patients_flagged_by_several_rules(all_rule_hits(spark, folder))


def rule_suite_run(spark: SparkSession, folder: str) -> DataFrame:
    """All three rule reports for the audit date, written as that date's run and read back."""
    path = new_output_dir(spark, "rule_suite")
    H.merge_suite(S.rule_suite(inputs(spark, folder), audit_period()), path, [AUDIT_REPORT_DATE])
    return H.read_history(spark, path)


def ehr_system_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of each rule's report per record system and overall."""
    return S.ehr_system_totals(S.rule_suite(inputs(spark, folder), audit_period()))


def practice_report_all_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per practice with events and patients of all three rules."""
    return S.practice_report_all_rules(inputs(spark, folder), audit_period())


def practice_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule, practices whose share of flagged patients stands out for their list size."""
    i = inputs(spark, folder)
    return OU.practice_outliers(S.all_rule_hits(i, audit_period()), i.patients, i.practice_list_sizes)


def practice_review_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each practice's flagged patients with their records of the period, written one folder per practice."""
    path = new_output_dir(spark, "review_lists")
    RV.write_review_lists(RV.review_lists(inputs(spark, folder), audit_period()), path)
    return RV.read_review_lists(spark, path)


def report_count_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each practice's events comes from repeated records, registrations, code forms or one patient."""
    return IN.count_inflation(inputs(spark, folder), audit_period())


# Report dates of the history merge: three months, then the last one rerun.
HISTORY_RUN_DATES = (
    dt.date(2020, 2, 1),
    dt.date(2020, 3, 1),
    dt.date(2020, 4, 1),
    dt.date(2020, 5, 1),
    dt.date(2020, 4, 1),
)


def report_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge suite runs for several dates, one date rerun, into a history table; return it."""
    path = new_output_dir(spark, "report_history")
    i = inputs(spark, folder)
    for day in HISTORY_RUN_DATES:
        H.merge_suite(S.rule_suite(i, Period.ending(day)), path, [day])
    return H.read_history(spark, path)


# --- back-fills -------------------------------------------------------------------------


def _backfill(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    path = new_output_dir(spark, name)
    H.merge_run(report, path, [r["report_date"] for r in _report_dates(spark).collect()])
    return H.read_runs(spark, path, report.schema)


def _report_dates(spark: SparkSession) -> DataFrame:
    return BF.monthly_report_dates(spark, BF.BACKFILL_FIRST, BF.BACKFILL_LAST)


def burst_report_monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The repeat consultation report for every month of the history, one partition per date."""
    report = BF.burst_report_backfill(inputs(spark, folder), _report_dates(spark))
    return _backfill(spark, report, "burst_backfill")


def practice_burst_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each practice's monthly level-3 burst events over the history and the monthly change."""
    dates = _report_dates(spark)
    return BF.burst_trend(BF.burst_report_backfill(inputs(spark, folder), dates), dates)


def allergy_report_monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The new drug allergy report for every month of the history."""
    report = BF.first_occurrence_backfill(inputs(spark, folder), _report_dates(spark))
    return _backfill(spark, report, "allergy_backfill")


def haemoglobin_report_monthly_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The low haemoglobin report for every month of the history."""
    report = BF.low_haemoglobin_backfill(inputs(spark, folder), _report_dates(spark))
    return _backfill(spark, report, "haemoglobin_backfill")


# --- extracts ---------------------------------------------------------------------------


def _three_reports(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    i = inputs(spark, folder)
    p = audit_period()
    return [
        (R.REPEAT_CONSULTATIONS, R.consultation_burst_report(i, p)),
        (R.NEW_DRUG_ALLERGY, R.new_allergy_report(i, p)),
        (R.LOW_HAEMOGLOBIN, R.low_haemoglobin_report(i, p)),
    ]


def _all_extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    out = None
    for rule, report in _three_reports(spark, folder):
        lines = X.extract_lines(report, rule, AUDIT_REPORT_DATE)
        out = lines if out is None else out.unionByName(lines)
    return out


def report_extract_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write each rule's extract for the audit date as a text file; return its lines."""
    path = new_output_dir(spark, "extracts")
    X.write_extracts(_all_extract_lines(spark, folder), path)
    return X.read_back_lines(spark, path)


def report_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three extracts, read them back with quoting honoured, and return every cell."""
    path = new_output_dir(spark, "extracts")
    X.write_extracts(_all_extract_lines(spark, folder), path)
    return X.read_back_cells(spark, path)


def extract_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Rule, report date, trimmed headers and data rows of each usable archived extract."""
    return E.extract_headers(Tables(spark, folder).extract_files()).select(
        "path", "rule", "report_date", "headers", "data_rows"
    )


def extract_row_check(spark: SparkSession, folder: str) -> DataFrame:
    """Archived extract files skipped and lines dropped or malformed, with the reason."""
    return E.extract_row_check(Tables(spark, folder).extract_files())


def extract_archive_load(spark: SparkSession, folder: str) -> DataFrame:
    """Archived extracts as long cells; malformed rows are written to a quarantine table."""
    files = Tables(spark, folder).extract_files()
    E.malformed_rows(files).write.mode("overwrite").parquet(new_output_dir(spark, "extract_quarantine"))
    return E.extract_cells(files)


def extract_archive_latest(spark: SparkSession, folder: str) -> DataFrame:
    """For each rule, the latest archived extract and its well-formed and malformed rows."""
    return E.extract_archive_latest(Tables(spark, folder).extract_files())


def extract_compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived practice row's first count against the previous report of its rule."""
    scratch = new_output_dir(spark, "extract_rows_by_range")
    return E.extract_compare_runs(Tables(spark, folder).extract_files(), scratch)


def archive_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Archived reports beside the same reports recomputed from all records of today."""
    return AR.reconcile_archive(Tables(spark, folder).extract_files(), inputs(spark, folder))


# --- layout -----------------------------------------------------------------------------


def records_partitioned_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the records partitioned by entry month and read the copy back."""
    path = new_output_dir(spark, "records_by_month")
    L.write_by_entry_month(Tables(spark, folder).records(), path)
    return L.read_by_entry_month(spark, path)
