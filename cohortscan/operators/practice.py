"""From per-patient hits to per-practice counts, and the practice dimension they are shown with.

Hits are first reduced to one row per patient, then joined to the registrations, so the
patient join never multiplies event rows and a patient with many hits adds one row to the
shuffle. Every registration row counts: a patient listed twice adds their hits twice, the way
the audit's reports have always counted. Practice codes are matched to the practice tables
ignoring case, accents and trailing blanks only after the counts are reduced to one row per
practice code, so the folded join runs on small tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.text import fold_key
from cohortscan.model import BURST_LEVELS


def hits_per_patient(hits: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(*by, patid, hits): hit rows per patient."""
    return hits.groupBy(*by, "patid").agg(F.count(F.lit(1)).alias("hits"))


def attach_registrations(per_patient: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per (per-patient row, registration row) of the same patient; unlisted drop out."""
    return per_patient.join(patients.select("patid", "gpcode"), "patid", "inner")


def practice_counts(
    per_patient: DataFrame,
    patients: DataFrame,
    measures: Mapping[str, tuple[str, str]],
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Per (*by, gpcode): for each ``name -> (events_col, patients_col)``, sums and counts.

    ``events_col`` gets the sum of the patient's count column over registration rows and
    ``patients_col`` the number of registration rows whose count is positive. gpcode is
    compared exactly, and null forms its own group.
    """
    joined = attach_registrations(per_patient, patients)
    aggs: list[Column] = []
    for name, (events_col, patients_col) in measures.items():
        aggs.append(F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(events_col))
        aggs.append(F.count_if(F.col(name) > 0).cast("bigint").alias(patients_col))
    return joined.groupBy(*by, "gpcode").agg(*aggs)


def single_counts(hits: DataFrame, patients: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (*by, gpcode): events = hit rows through each registration, patients = registrations hit."""
    return practice_counts(
        hits_per_patient(hits, by), patients, {"hits": ("events", "patients")}, by
    )


def ladder_counts(levels_per_patient: DataFrame, patients: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (*by, gpcode): events_k and patients_k for each burst level k."""
    measures = {f"h_{k}": (f"events_{k}", f"patients_{k}") for k in BURST_LEVELS}
    return practice_counts(levels_per_patient, patients, measures, by)


def practice_dimension(details: DataFrame, sizes: DataFrame) -> DataFrame:
    """Practice details with the list size of the exactly equal id, else null."""
    return details.join(sizes, "practice_id", "left").select(
        "practice_id", "practice_name", "ehr", "practice_list_size"
    )


def attach_details(counts: DataFrame, details: DataFrame, sizes: DataFrame) -> DataFrame:
    """Counts joined to practice details by folded code; list size by exact details id.

    One row per pair of a details row and a counted gpcode that fold to the same key; gpcodes
    without details drop out and a practice without an exactly matching size keeps a null one.
    """
    dim = practice_dimension(details, sizes).withColumn("_k", fold_key("practice_id"))
    keyed = counts.where(F.col("gpcode").isNotNull()).withColumn("_k", fold_key("gpcode"))
    return keyed.join(dim, "_k", "inner").drop("_k")


def attach_details_and_sizes(counts: DataFrame, details: DataFrame, sizes: DataFrame) -> DataFrame:
    """Counts joined by folded code to both a details row and a sizes row; lacking either drops."""
    d = details.withColumn("_k", fold_key("practice_id")).drop("practice_id")
    s = sizes.withColumn("_k", fold_key("practice_id")).drop("practice_id")
    keyed = counts.where(F.col("gpcode").isNotNull()).withColumn("_k", fold_key("gpcode"))
    return keyed.join(d, "_k", "inner").join(s, "_k", "inner").drop("_k")


def collated_match(patients: DataFrame, details: DataFrame) -> DataFrame:
    """Each distinct non-null gpcode with every details row matching it when folded.

    A gpcode without a match keeps one row with null practice fields; patient_rows counts the
    registration rows with that exact gpcode.
    """
    codes = patients.where(F.col("gpcode").isNotNull()).groupBy("gpcode").agg(
        F.count(F.lit(1)).alias("patient_rows")
    )
    keyed = codes.withColumn("_k", fold_key("gpcode"))
    d = details.withColumn("_k", fold_key("practice_id"))
    return keyed.join(d, "_k", "left").select(
        "gpcode", "practice_id", "practice_name", "ehr", "patient_rows"
    )


def code_mismatches(patients: DataFrame, details: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each distinct gpcode (null included) classed 'exact', 'folded' or 'none' against each table."""
    codes = patients.groupBy("gpcode").agg(F.count(F.lit(1)).alias("patient_rows"))
    out = codes.withColumn("_k", fold_key("gpcode"))
    for prefix, ids in (("d", details), ("s", sizes)):
        exact = ids.select(F.col("practice_id").alias("gpcode"), F.lit(True).alias(f"_{prefix}_exact"))
        folded = ids.select(fold_key("practice_id").alias("_k"), F.lit(True).alias(f"_{prefix}_folded"))
        out = out.join(exact.distinct(), "gpcode", "left").join(folded.distinct(), "_k", "left")

    def label(prefix: str) -> Column:
        return (
            F.when(F.col("gpcode").isNull(), "none")
            .when(F.col(f"_{prefix}_exact"), "exact")
            .when(F.col(f"_{prefix}_folded"), "folded")
            .otherwise("none")
        )

    return out.select(
        "gpcode", label("d").alias("details_match"), label("s").alias("size_match"), "patient_rows"
    )


def practices_without_list_size(details: DataFrame, sizes: DataFrame) -> DataFrame:
    """Details rows with no exactly equal sizes id, and the size a folded match would give.

    If several sizes match, that of the smallest id is given.
    """
    missing = details.join(sizes.select("practice_id"), "practice_id", "left_anti")
    folded = sizes.groupBy(fold_key("practice_id").alias("_k")).agg(
        F.min_by("practice_list_size", "practice_id").alias("folded_size")
    )
    return missing.withColumn("_k", fold_key("practice_id")).join(folded, "_k", "left").select(
        "practice_id", "practice_name", "folded_size"
    )
