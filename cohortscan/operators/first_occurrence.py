"""First-ever occurrence of a code for a patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.dates import in_period
from cohortscan.model import Period
from cohortscan.operators.codematch import match_codes


def first_code_dates(records: DataFrame, codes: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Earliest non-null entry_date in all history per (patid, read_code) of the set.

    No date filter applies before the minimum; placeholder dates count as dates. The grouping
    is partially aggregated in each scan task, so a patient holding a large share of all rows
    sends one row per code per task through the shuffle.
    """
    matched = match_codes(records, codes, known_rows=known_rows).where(F.col("entry_date").isNotNull())
    return matched.groupBy("patid", "read_code").agg(F.min("entry_date").alias("first_date"))


def first_occurrence_hits(first_dates: DataFrame, period: Period) -> DataFrame:
    """(patid, read_code) pairs whose first date lies in the period; filtered after the minimum."""
    return first_dates.where(in_period("first_date", period))
