"""Measurements in alert bands, or flag codes: the low haemoglobin rule's hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.dates import in_period
from cohortscan.functions.predicates import HAEMOGLOBIN_BANDS, band_label, in_bands
from cohortscan.model import Period
from cohortscan.operators.sizing import broadcast_side


def marked_rows(
    records: DataFrame,
    flags: DataFrame,
    bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS,
    known_rows: int | None = None,
) -> DataFrame:
    """All records with ``is_measured`` (null for codes outside ``flags``) and ``low``.

    ``low`` tells whether :func:`threshold_rows` would keep the record.
    """
    small = broadcast_side(flags.withColumnRenamed("code", "_code"), known_rows)
    joined = records.join(small, records["read_code"] == small["_code"], "left")
    low = (F.col("is_measured") & in_bands("code_value", bands)) | F.col("is_flagged")
    return joined.withColumn("low", F.coalesce(low, F.lit(False))).drop("_code", "is_flagged")


def threshold_rows(
    records: DataFrame,
    flags: DataFrame,
    bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS,
    known_rows: int | None = None,
) -> DataFrame:
    """Records that are a measured code with a value in a band, or a flag code with any value.

    ``flags`` is the one-row-per-code table of :func:`cohortscan.operators.codematch.flag_table`;
    a broadcast inner join to it cannot repeat a record, so each passes at most once.
    """
    small = broadcast_side(flags.withColumnRenamed("code", "_code"), known_rows)
    joined = records.join(small, records["read_code"] == small["_code"], "inner")
    hit = (F.col("is_measured") & in_bands("code_value", bands)) | F.col("is_flagged")
    return joined.where(hit).drop("_code", "is_measured", "is_flagged")


def threshold_hits(
    records: DataFrame,
    flags: DataFrame,
    period: Period,
    bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS,
    known_rows: int | None = None,
) -> DataFrame:
    """Hits in the period: (patid, entry_date, read_code, code_value); repeats each count."""
    in_range = records.where(in_period("entry_date", period))
    return threshold_rows(in_range, flags, bands, known_rows).select(
        "patid", "entry_date", "read_code", "code_value"
    )


def value_band_records(
    records: DataFrame,
    measured: DataFrame,
    bands: Sequence[tuple[float, float]] = HAEMOGLOBIN_BANDS,
    known_rows: int | None = None,
) -> DataFrame:
    """Measurements of any date with a value in an open band, and the band's name."""
    small = broadcast_side(measured.select(F.col("code").alias("_code")).distinct(), known_rows)
    rows = records.join(small, records["read_code"] == small["_code"], "left_semi")
    return rows.where(in_bands("code_value", bands)).select(
        "patid", "entry_date", "read_code", "code_value", band_label("code_value", bands).alias("band")
    )
