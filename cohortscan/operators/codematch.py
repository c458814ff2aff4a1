"""Matching records against code sets by exact, case-sensitive code equality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.sizing import broadcast_if_bounded, broadcast_side


def match_codes(
    records: DataFrame, codes: DataFrame, code_col: str = "read_code", known_rows: int | None = None
) -> DataFrame:
    """Records whose code is among ``codes`` (a one-column ``code`` frame): a semi-join.

    The code list is broadcast after a size check (or from its known size), so the records are
    filtered in their scan tasks without a shuffle. Each record appears at most once; null
    codes match nothing.
    """
    small = broadcast_side(codes.select("code").distinct(), known_rows)
    return records.join(small, records[code_col] == small["code"], "left_semi")


def codeset_membership(records: DataFrame, table: DataFrame, known_rows: int | None = None) -> DataFrame:
    """One row per (record, set holding its code), over all history.

    The code table has one row per (codeset, code), so a record matching two sets appears once
    per set and never twice for one set; repeated records stay repeated.
    """
    codes = broadcast_side(table.select("codeset", F.col("code").alias("_code")).distinct(), known_rows)
    joined = records.join(codes, records["read_code"] == codes["_code"], "inner")
    return joined.select("codeset", "patid", "entry_date", "read_code", "code_value")


def flag_table(table: DataFrame, measured: str, flagged: str) -> DataFrame:
    """One row per code of either set: (code, is_measured, is_flagged).

    Folding both sets into one row per code lets a rule test ``measured and in band, or
    flagged`` with a single join, so a code in both sets still passes a record only once.
    """
    both = table.where(F.col("codeset").isin(measured, flagged))
    return both.groupBy("code").agg(
        F.max(F.col("codeset") == measured).alias("is_measured"),
        F.max(F.col("codeset") == flagged).alias("is_flagged"),
    )


def code_case_variants(records: DataFrame, table: DataFrame) -> DataFrame:
    """Record codes equal to a set code only when case is ignored, which never match it.

    Records are first matched to the lower-cased set codes in their scan tasks and reduced to one
    row per code with its row count and distinct patients.
    """
    set_codes = table.select("codeset", F.col("code").alias("set_code")).distinct()
    keyed = broadcast_if_bounded(set_codes.withColumn("_k", F.lower("set_code")))
    alike = records.join(keyed, F.lower("read_code") == keyed["_k"], "left_semi")
    per_code = alike.groupBy("read_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("patid").alias("patients")
    )
    cand = per_code.withColumn("_k", F.lower("read_code")).join(keyed, "_k")
    cand = cand.where(F.col("read_code") != F.col("set_code"))
    listed = set_codes.select("codeset", F.col("set_code").alias("read_code"))
    return cand.join(listed, ["codeset", "read_code"], "left_anti").select(
        "read_code", "codeset", "set_code", "rows", "patients"
    )


def codeset_coverage(records: DataFrame, table: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Per code set: codes listed, codes ever recorded, codes never recorded, records, patients.

    Stale code lists show up as many codes never recorded. Records are matched to the broadcast
    code table in their scan tasks and reduced once, to a row per set, code and patient, from
    which all counts follow.
    """
    members = codeset_membership(records, table, known_rows)
    uses = members.groupBy("codeset", "read_code", "patid").agg(F.count(F.lit(1)).alias("n"))
    seen = uses.groupBy("codeset").agg(
        F.count_distinct("read_code").alias("codes_seen"), F.sum("n").alias("records"), F.count_distinct("patid").alias("patients")
    )
    listed = table.groupBy("codeset").agg(F.count_distinct("code").alias("codes"))
    out = listed.join(seen, "codeset", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "codeset",
        F.col("codes").cast("bigint").alias("codes"),
        F.coalesce("codes_seen", zero).alias("codes_seen"),
        (F.col("codes") - F.coalesce("codes_seen", zero)).cast("bigint").alias("codes_never_seen"),
        F.coalesce("records", zero).alias("records"),
        F.coalesce("patients", zero).alias("patients"),
    )
