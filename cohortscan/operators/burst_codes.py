"""Which codes go with bursts of consultations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.dates import in_period
from cohortscan.model import Period
from cohortscan.operators import bursts as B


def days_in_bursts(records: DataFrame, period: Period, window: int = B.BURST_WINDOW_DAYS, at_least: int = B.BURST_AT_LEAST) -> DataFrame:
    """Each consultation day of the period with ``in_burst``: whether a window that makes a hit holds it."""
    sets = B.day_sets(B.consultation_rows(records, period))
    ends = F.transform(F.filter(B.trailing_counts(F.col("days"), window), lambda t: t["n"] >= at_least), lambda t: t["entry_date"])
    near = lambda d: F.exists("ends", lambda end: (end >= d) & (end < F.date_add(d, window)))
    held = F.transform("days", lambda d: F.struct(d.alias("entry_date"), near(d).alias("in_burst")))
    return sets.withColumn("ends", ends).select("patid", F.inline(held))


def burst_day_codes(records: DataFrame, period: Period) -> DataFrame:
    """Per code, its share of the days inside bursts against its share of other consultation days.

    Returns read_code, burst_patients, burst_days, other_days, burst_share, other_share and
    ratio. A code counts once on a day however often it was entered, and only codes of at least one
    burst day are listed. Shares of no days, and ratios to a share of zero, are null.

    The records of the period are reduced to one row per patient, day and code before the join, and
    to one row per code and patient after it, so common codes stay small in every shuffle.
    """
    days = days_in_bursts(records, period)
    burst = F.count_if("in_burst")
    total = days.agg(burst.alias("burst"), F.count_if(~F.col("in_burst")).alias("other")).first()
    coded = records.where(in_period("entry_date", period) & F.col("read_code").isNotNull()).select("patid", "entry_date", "read_code").distinct()
    uses = coded.join(days, ["patid", "entry_date"]).groupBy("read_code", "patid").agg(
        burst.alias("burst"), F.count_if(~F.col("in_burst")).alias("other")
    )
    codes = uses.groupBy("read_code").agg(
        F.count_if(F.col("burst") > 0).alias("burst_patients"), F.sum("burst").alias("burst_days"), F.sum("other").alias("other_days")
    )
    share = lambda days, of: F.col(days) / F.lit(of or None).cast("double")
    shares = codes.where("burst_days > 0").select(
        "*", share("burst_days", total["burst"]).alias("burst_share"), share("other_days", total["other"]).alias("other_share")
    )
    return shares.withColumn("ratio", F.when(F.col("other_share") > 0, F.col("burst_share") / F.col("other_share")))
