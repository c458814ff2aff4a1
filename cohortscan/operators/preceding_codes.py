"""Codes that patients first get before an event rather than after it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.sizing import broadcast_if_bounded, broadcast_side

#: Days before and after the event in which a code counts.
DAYS = 90


def _ratio(a: Column | str, b: Column | str) -> Column:
    one, two = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return F.when(two != 0, one / two)


def codes_before_event(records: DataFrame, codes: DataFrame, days: int = DAYS, known_rows: int | None = None) -> DataFrame:
    """Per other code, the patients who first got it shortly before their first code of ``codes`` and shortly after.

    Returns read_code, patients_before, patients_after, their ratio, the expected_ratio and the
    adjusted_ratio. The expected one counts all pairs of any patient's date for the code and any
    patient's event, so it shows what the calendar alone gives, such as a code that came into use late.
    Ratios to zero are null.

    Records are reduced to each patient's first date per code. Pairs are never formed: for each
    calendar day the events in the days after and before it are counted, and codes look up their days.
    """
    listed = broadcast_side(codes.select(F.col("code").alias("_code"), F.lit(True).alias("is_event")).distinct(), known_rows)
    dated = records.where(F.col("entry_date").isNotNull() & F.col("read_code").isNotNull())
    firsts = dated.groupBy("patid", "read_code").agg(F.min("entry_date").alias("day"))
    marked = firsts.join(listed, firsts["read_code"] == listed["_code"], "left").drop("_code")
    events = marked.where("is_event").groupBy("patid").agg(F.min("day").alias("event"))
    others = marked.where("is_event is null").select("patid", "read_code", "day")

    ahead = F.datediff("event", "day")
    own = others.join(events, "patid").groupBy("read_code").agg(
        F.count_if(ahead.between(1, days)).alias("patients_before"), F.count_if(ahead.between(-days, -1)).alias("patients_after")
    ).where("patients_before > 0 or patients_after > 0")

    per_day = events.groupBy("event").agg(F.count(F.lit(1)).alias("n"))
    shifts = F.explode(F.filter(F.sequence(F.lit(-days), F.lit(days)), lambda k: k != 0))
    near = per_day.select("event", "n", shifts.alias("shift")).groupBy(F.date_add("event", -F.col("shift")).alias("day")).agg(
        F.sum(F.when(F.col("shift") > 0, F.col("n")).otherwise(0)).alias("later"), F.sum(F.when(F.col("shift") < 0, F.col("n")).otherwise(0)).alias("earlier")
    )
    dates = others.groupBy("read_code", "day").agg(F.count(F.lit(1)).alias("patients"))
    pairs = dates.join(broadcast_if_bounded(near), "day").groupBy("read_code").agg(
        _ratio(F.sum(F.col("patients") * F.col("later")), F.sum(F.col("patients") * F.col("earlier"))).alias("expected_ratio")
    )
    rated = own.join(pairs, "read_code", "left").withColumn("ratio", _ratio("patients_before", "patients_after"))
    return rated.select(
        "read_code", "patients_before", "patients_after", "ratio", "expected_ratio", _ratio("ratio", "expected_ratio").alias("adjusted_ratio")
    )
