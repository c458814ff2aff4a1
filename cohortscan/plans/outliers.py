"""Practices whose share of flagged patients is further from the overall share than chance explains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.text import fold_key
from cohortscan.plans import rules as R

#: Standard errors from which on a practice stands out.
LIMIT = 3.0


def practice_outliers(
    hits: DataFrame,
    patients: DataFrame,
    sizes: DataFrame,
    rules: Sequence[str] = (R.REPEAT_CONSULTATIONS, R.NEW_DRUG_ALLERGY, R.LOW_HAEMOGLOBIN),
    limit: float = LIMIT,
) -> DataFrame:
    """Per rule and practice with a positive list size: flagged patients, their rate, and how far it is out.

    ``hits`` has a row per hit (rule, patid). ``z`` is the difference between the practice's rate
    and the overall one in standard errors of a practice of its size; ``outlier`` is 'high',
    'low' or 'none'. Practices without flagged patients are included. A patient counts once per
    practice; practice codes match ignoring case, accents and trailing blanks.

    Hits are reduced to one row per rule and patient before they meet the registrations, and
    codes are folded once per distinct practice code.
    """
    listed = patients.where(F.col("gpcode").isNotNull())
    codes = listed.select("gpcode").distinct().withColumn("_k", fold_key("gpcode"))
    flagged = hits.select("rule", "patid").distinct().join(listed, "patid").join(codes, "gpcode").groupBy("rule", "_k").agg(
        F.count_distinct("patid").alias("flagged")
    )
    each = sizes.where("practice_list_size > 0").select(
        "practice_id", "practice_list_size", fold_key("practice_id").alias("_k"), F.explode(F.lit(list(rules))).alias("rule")
    )
    size, rate, overall = F.col("practice_list_size"), F.col("rate"), F.col("overall_rate")
    counted = each.join(flagged, ["rule", "_k"], "left").select(
        "rule", "practice_id", "practice_list_size", F.coalesce("flagged", F.lit(0)).alias("flagged")
    )
    shares = counted.groupBy("rule").agg((F.sum("flagged") / F.sum("practice_list_size")).alias("overall_rate"))
    spread = F.sqrt(overall * (1 - overall) / size)
    z = F.when((overall > 0) & (overall < 1), (rate - overall) / spread)
    rated = counted.withColumn("rate", F.col("flagged") / size).join(F.broadcast(shares), "rule").withColumn("z", z)
    outlier = F.when(F.col("z") > limit, "high").when(F.col("z") < -limit, "low").otherwise("none")
    return rated.select("rule", "practice_id", "practice_list_size", "flagged", "rate", "overall_rate", "z", outlier.alias("outlier"))
