"""How much of each practice's reported events comes from repeats rather than from what happened to patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.dates import in_period
from cohortscan.model import RECORD_COLUMNS, Period
from cohortscan.operators import bursts as B
from cohortscan.operators.first_occurrence import first_code_dates
from cohortscan.operators.threshold import threshold_rows
from cohortscan.plans import rules as R

# What tells records apart: repeats may differ in when they were loaded.
CONTENT = [c for c in RECORD_COLUMNS if c != "loaded_at"]


def patient_counts(inputs: R.Inputs, period: Period) -> DataFrame:
    """(rule, patid, hits, distinct_records, merged_codes, clean): each patient's hits, counted with and without repeats.

    Merging takes a 7-character code ending in '00' and its first five characters for one code.
    """
    n = F.count(F.lit(1))
    bursts = B.bursts(inputs.records, period).groupBy("patid").agg(n.alias("hits"))
    bursts = bursts.select("patid", "hits", *[F.col("hits").alias(c) for c in ("distinct_records", "merged_codes", "clean")])

    firsts = first_code_dates(inputs.records, inputs.codes(R.DRUG_ALLERGY), inputs.size(R.DRUG_ALLERGY))
    code = F.col("read_code")
    stem = F.when((F.length(code) == 7) & code.endswith("00"), code.substr(1, 5)).otherwise(code)
    fresh = F.count_if(in_period("first_date", period))
    per_stem = firsts.groupBy("patid", stem.alias("stem")).agg(fresh.alias("hits"), F.min("first_date").alias("first_date"))
    allergy = per_stem.groupBy("patid").agg(F.sum("hits").alias("hits"), fresh.alias("merged_codes")).where("hits > 0")
    allergy = allergy.select("patid", "hits", F.col("hits").alias("distinct_records"), "merged_codes", F.col("merged_codes").alias("clean"))

    bound = inputs.size(R.HAEMOGLOBIN_LEVEL, R.HAEMOGLOBIN_VERY_LOW)
    rows = threshold_rows(inputs.records.where(in_period("entry_date", period)), R.low_haemoglobin_flags(inputs), known_rows=bound)
    low = rows.groupBy(*CONTENT).agg(n.alias("copies")).groupBy("patid").agg(F.sum("copies").alias("hits"), n.alias("distinct_records"))
    low = low.select("patid", "hits", "distinct_records", F.col("hits").alias("merged_codes"), F.col("distinct_records").alias("clean"))

    named = [x.withColumn("rule", F.lit(rule)) for x, rule in ((bursts, R.REPEAT_CONSULTATIONS), (allergy, R.NEW_DRUG_ALLERGY), (low, R.LOW_HAEMOGLOBIN))]
    return named[0].unionByName(named[1]).unionByName(named[2])


def count_inflation(inputs: R.Inputs, period: Period) -> DataFrame:
    """Per rule and exact practice code, its events and what is left of them without each cause of repeats.

    ``distinct_records`` counts records that differ at most in their load time once,
    ``distinct_registrations`` equal registrations once and ``merged_codes`` the two forms of a code
    once; ``clean_events`` does all three. ``without_top_patient`` leaves out the patient with most events.

    Hits are counted per patient, and registrations per patient and practice, before they meet.
    """
    listed = inputs.patients.where(F.col("gpcode").isNotNull()).groupBy("patid", "gpcode").agg(F.count(F.lit(1)).alias("times"))
    both = patient_counts(inputs, period).join(listed, "patid")
    events = F.col("hits") * F.col("times")
    return both.groupBy("rule", "gpcode").agg(
        F.sum(events).alias("events"),
        F.sum(F.col("distinct_records") * F.col("times")).alias("distinct_records"),
        F.sum("hits").alias("distinct_registrations"),
        F.sum(F.col("merged_codes") * F.col("times")).alias("merged_codes"),
        F.sum("clean").alias("clean_events"),
        (F.sum(events) - F.max(events)).alias("without_top_patient"),
    )
