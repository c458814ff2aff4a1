"""What happened after an alert: each patient's next test and next consultation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.predicates import HAEMOGLOBIN_BANDS, is_consultation
from cohortscan.operators.threshold import marked_rows


def alert_follow_up(
    records: DataFrame,
    flags: DataFrame,
    bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS,
    known_rows: int | None = None,
) -> DataFrame:
    """Every day with a result in an alert band or a flag code, and what followed it.

    Returns patid, low_date, next_test_date (the next day with a positive measurement),
    next_test_low (whether that day is a low one too) and next_consultation_date; null where
    nothing followed. Entries of the low day itself are no follow-up, and dates count as written.

    Records are first reduced to one row per patient and day, so the rows of a patient who holds
    a large share of the table are spread over tasks by their days and partly aggregated before
    any shuffle. What follows then runs over at most one row per calendar day of a patient,
    latest first, and carries the nearest later test and consultation along in one pass.
    """
    marked = marked_rows(records.where(F.col("entry_date").isNotNull()), flags, bands, known_rows)
    test = F.coalesce(F.col("is_measured") & (F.col("code_value") > 0), F.lit(False))
    rows = marked.select("patid", "entry_date", "low", test.alias("test"), is_consultation().alias("consulted"))
    days = rows.where("low or test or consulted").groupBy("patid", "entry_date").agg(
        *[F.max(c).alias(c) for c in ("low", "test", "consulted")]
    )
    later = Window.partitionBy("patid").orderBy(F.desc("entry_date")).rowsBetween(Window.unboundedPreceding, -1)
    nearest = lambda flag, value: F.last(F.when(F.col(flag), value), ignorenulls=True).over(later)
    followed = days.select(
        "patid", F.col("entry_date").alias("low_date"), "low",
        nearest("test", F.struct("entry_date", "low")).alias("_test"),
        nearest("consulted", F.col("entry_date")).alias("next_consultation_date"),
    )
    return followed.where("low").select(
        "patid", "low_date", F.col("_test.entry_date").alias("next_test_date"),
        F.col("_test.low").alias("next_test_low"), "next_consultation_date",
    )
