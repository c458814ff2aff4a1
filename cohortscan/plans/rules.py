"""The three audit rules and their per-practice reports.

- repeat consultations: patients who consulted on at least 3 (up to 7) days out of 7;
- new drug allergy: a drug-allergy code recorded for the first time ever;
- low haemoglobin: a haemoglobin result in an alert band, or a very-low flag code.

Each rule is evaluated on its own inputs: the consultation rule filters by period before its
window, the first-occurrence rule only after its all-history minimum, so no rule shares a
period-filtered scan with another.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.predicates import HAEMOGLOBIN_BANDS
from cohortscan.model import BURST_LEVELS, GROUP_REPORT_COLUMNS, LADDER_REPORT_COLUMNS, Period
from cohortscan.operators import bursts as B
from cohortscan.operators.codematch import flag_table
from cohortscan.operators.first_occurrence import first_code_dates, first_occurrence_hits
from cohortscan.operators.practice import (
    attach_details,
    attach_details_and_sizes,
    ladder_counts,
    single_counts,
)
from cohortscan.operators.threshold import threshold_hits
from cohortscan.sources.codesets import codes_of

# Rule names used in gathered outputs and extract file names.
REPEAT_CONSULTATIONS = "repeat_consultations"
NEW_DRUG_ALLERGY = "new_drug_allergy"
LOW_HAEMOGLOBIN = "low_haemoglobin"

# Code sets the rules name, as derived from their file names.
DRUG_ALLERGY = "DrugAllergy"
HAEMOGLOBIN_LEVEL = "HaemoglobinLevel"
HAEMOGLOBIN_VERY_LOW = "HaemoglobinVeryLow"
BLOCKED_NOSE = "BlockedNose"


@dataclass(frozen=True)
class Inputs:
    """The DataFrames a rule report reads."""

    records: DataFrame
    patients: DataFrame
    practice_details: DataFrame
    practice_list_sizes: DataFrame
    codesets: DataFrame | None = None

    @cached_property
    def codeset_sizes(self) -> dict[str, int]:
        """Distinct codes per set, collected once: one row per code file, never per record."""
        if self.codesets is None:
            return {}
        rows = self.codesets.groupBy("codeset").agg(F.count_distinct("code").alias("n")).collect()
        return {r["codeset"]: r["n"] for r in rows}

    def require(self, names: Iterable[str]) -> None:
        """Raise if a named set has no file."""
        missing = sorted(set(names) - set(self.codeset_sizes))
        if missing:
            raise ValueError(f"code set(s) without a file: {', '.join(missing)}")

    def codes(self, name: str) -> DataFrame:
        """The distinct codes of a set; raises if the set has no file."""
        self.require([name])
        return codes_of(self.codesets, name)

    def size(self, *names: str) -> int:
        """Codes in the named sets together, an upper bound on any table built from them."""
        self.require(names)
        return sum(self.codeset_sizes[n] for n in set(names))


# --- hits -------------------------------------------------------------------------------


def burst_levels(inputs: Inputs, period: Period, levels: Sequence[int] = BURST_LEVELS) -> DataFrame:
    """Per patient with a burst, h_k for each level: the consultation rule before any join."""
    return B.patient_burst_levels(B.consultation_rows(inputs.records, period), levels)


def new_code_hits(inputs: Inputs, period: Period, codeset: str = DRUG_ALLERGY) -> DataFrame:
    """(patid, read_code, first_date) of codes of ``codeset`` first recorded in the period."""
    firsts = first_code_dates(inputs.records, inputs.codes(codeset), inputs.size(codeset))
    return first_occurrence_hits(firsts, period)


def low_haemoglobin_flags(inputs: Inputs) -> DataFrame:
    """One row per haemoglobin code: whether it is measured, a very-low flag, or both."""
    inputs.require([HAEMOGLOBIN_LEVEL, HAEMOGLOBIN_VERY_LOW])
    return flag_table(inputs.codesets, HAEMOGLOBIN_LEVEL, HAEMOGLOBIN_VERY_LOW)


def low_haemoglobin_hits(
    inputs: Inputs, period: Period, bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS
) -> DataFrame:
    """Rows in the period with a measured value in a band or a flag code; repeats each count."""
    flags = low_haemoglobin_flags(inputs)
    bound = inputs.size(HAEMOGLOBIN_LEVEL, HAEMOGLOBIN_VERY_LOW)
    return threshold_hits(inputs.records, flags, period, bands, bound)


# --- reports ----------------------------------------------------------------------------
# Without a period, a report covers the three months that end today (UTC).


def group_report(counts: DataFrame, inputs: Inputs) -> DataFrame:
    """Single-count report: practices with events, ordered by the details practice id."""
    report = attach_details(
        counts.where(F.col("events") > 0), inputs.practice_details, inputs.practice_list_sizes
    )
    return report.orderBy("practice_id", "gpcode").select(*GROUP_REPORT_COLUMNS)


def ladder_report(counts: DataFrame, inputs: Inputs) -> DataFrame:
    """Wide burst report: practices with level-3 events that have both details and a size."""
    report = attach_details_and_sizes(
        counts.where(F.col("events_3") > 0), inputs.practice_details, inputs.practice_list_sizes
    )
    return report.orderBy("gpcode").select(*LADDER_REPORT_COLUMNS)


def consultation_burst_report(inputs: Inputs, period: Period | None = None) -> DataFrame:
    """Per practice, burst days and patients at each level from 3 to 7 days out of 7."""
    return ladder_report(ladder_counts(burst_levels(inputs, period or Period.ending()), inputs.patients), inputs)


def first_occurrence_report(inputs: Inputs, period: Period, codeset: str) -> DataFrame:
    """Per practice, codes of ``codeset`` recorded for the first time ever within the period."""
    return group_report(single_counts(new_code_hits(inputs, period, codeset), inputs.patients), inputs)


def new_allergy_report(inputs: Inputs, period: Period | None = None) -> DataFrame:
    """Per practice, drug-allergy codes first recorded within the period, and their patients."""
    return first_occurrence_report(inputs, period or Period.ending(), DRUG_ALLERGY)


def low_haemoglobin_report(
    inputs: Inputs, period: Period | None = None, bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS
) -> DataFrame:
    """Per practice, low haemoglobin results in the period and the patients who had them."""
    hits = low_haemoglobin_hits(inputs, period or Period.ending(), bands)
    return group_report(single_counts(hits, inputs.patients), inputs)


def sort_report(report: DataFrame, *by: str) -> DataFrame:
    """A report re-ordered by the given columns, such as ``'practice_name'`` or ``'events'``."""
    return report.orderBy(*by)


@dataclass(frozen=True)
class Rule:
    """A named rule: its report function of (inputs, period) and whether it is a burst ladder."""

    name: str
    report: object
    ladder: bool = False


def first_occurrence_rule(name: str, codeset: str) -> Rule:
    """A first-occurrence rule over any code set, such as new blocked-nose codes."""
    return Rule(name, lambda inputs, period: first_occurrence_report(inputs, period, codeset))


# The audit's three rules, in report order.
DEFAULT_RULES = (
    Rule(REPEAT_CONSULTATIONS, lambda inputs, period: consultation_burst_report(inputs, period), ladder=True),
    Rule(NEW_DRUG_ALLERGY, lambda inputs, period: new_allergy_report(inputs, period)),
    Rule(LOW_HAEMOGLOBIN, lambda inputs, period: low_haemoglobin_report(inputs, period)),
)


def ladder_long(report: DataFrame, levels: Sequence[int] = BURST_LEVELS) -> DataFrame:
    """The wide burst report as one row per practice and level, zeros kept."""
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("level"),
                F.col(f"events_{k}").alias("events"),
                F.col(f"patients_{k}").alias("patients"),
            )
            for k in levels
        ]
    )
    return report.select("ehr", "gpcode", "practice_name", "practice_list_size", F.inline(rows))
