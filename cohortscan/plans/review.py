"""Review lists: for each practice, its flagged patients with everything recorded for them in the period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.functions.dates import in_period
from cohortscan.functions.predicates import ENCOUNTER_CODE, is_consultation
from cohortscan.model import Period
from cohortscan.operators.threshold import marked_rows
from cohortscan.plans import rules as R
from cohortscan.plans.suite import all_rule_hits

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("gpcode", T.StringType()),
        T.StructField("patid", T.LongType()),
        T.StructField("patient_rules", T.ArrayType(T.StringType())),
        T.StructField("entry_date", T.DateType()),
        T.StructField("read_code", T.StringType()),
        T.StructField("rubric", T.StringType()),
        T.StructField("code_value", T.DoubleType()),
        T.StructField("hit_rules", T.ArrayType(T.StringType())),
    ]
)


def review_lists(inputs: R.Inputs, period: Period) -> DataFrame:
    """Per practice code and flagged patient, each of the patient's records in the period.

    ``patient_rules`` names the rules the patient was flagged by and ``hit_rules`` those that the
    record itself met, both ascending. Repeated registrations count once, repeated records stay,
    and a patient listed at two practices is in both lists.

    Each patient's hits are gathered into one row, at most one entry per rule, day and code, so the
    records meet them in a single join, where adaptive execution splits a patient with many records.
    """
    hits = all_rule_hits(inputs, period)
    # A low value shows on the record itself; other rules need the day and code of the hit.
    own = F.col("rule") != R.LOW_HAEMOGLOBIN
    hit = F.struct("rule", F.when(own, F.col("hit_date")).alias("day"), F.when(own, F.col("read_code")).alias("code"))
    flagged = hits.groupBy("patid").agg(F.collect_set(hit).alias("_hits"))
    listed = inputs.patients.where(F.col("gpcode").isNotNull()).select("gpcode", "patid").distinct().join(flagged, "patid")

    bound = inputs.size(R.HAEMOGLOBIN_LEVEL, R.HAEMOGLOBIN_VERY_LOW)
    rows = marked_rows(inputs.records.where(in_period("entry_date", period)), R.low_haemoglobin_flags(inputs), known_rows=bound)
    met = lambda rule, code: F.exists(
        "_hits", lambda h: (h["rule"] == rule) & (h["day"] == F.col("entry_date")) & (h["code"] == code)
    )
    hit_rules = F.array_compact(F.array(
        F.when(F.col("low"), F.lit(R.LOW_HAEMOGLOBIN)),
        F.when(met(R.NEW_DRUG_ALLERGY, F.col("read_code")), F.lit(R.NEW_DRUG_ALLERGY)),
        F.when(is_consultation() & met(R.REPEAT_CONSULTATIONS, F.lit(ENCOUNTER_CODE)), F.lit(R.REPEAT_CONSULTATIONS)),
    ))
    rules = F.array_sort(F.array_distinct(F.transform("_hits", lambda h: h["rule"])))
    return rows.join(listed, "patid").select(
        "gpcode", "patid", rules.alias("patient_rules"), "entry_date", "read_code", "rubric", "code_value", hit_rules.alias("hit_rules")
    )


def write_review_lists(lists: DataFrame, path: str) -> None:
    """Write each practice's list to a folder of its own, ``practice=CODE``.

    Rows are brought together by practice, and adaptive execution splits a large practice over tasks.
    """
    lists.withColumn("practice", F.col("gpcode")).hint("rebalance", "practice").write.partitionBy("practice").parquet(path)


def read_review_lists(spark: SparkSession, path: str, practice: str | None = None) -> DataFrame:
    """All written lists, or the folder of one practice alone."""
    stored = T.StructType([*REVIEW_SCHEMA.fields, T.StructField("practice", T.StringType())])
    rows = spark.read.schema(stored).parquet(path)
    if practice is not None:
        rows = rows.where(F.col("practice") == practice)
    return rows.select(*REVIEW_SCHEMA.fieldNames())
