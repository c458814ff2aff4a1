"""Data-quality profiles of the input tables: what the reports silently drop or inflate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.model import RECORD_COLUMNS

# Entry dates before this are placeholders (such as 1900-01-01), not clinical dates.
PLACEHOLDER_BEFORE = "1901-01-01"
# Validation reasons, in report order.
VALIDATION_REASONS = (
    "null_entry_date",
    "placeholder_date",
    "future_date",
    "null_read_code",
    "unregistered_patient",
    "repeated_row",
)


def _all_buckets(counts: DataFrame, buckets: Sequence[str], key: str, zero: dict[str, Column]) -> DataFrame:
    """Right-join the counts to the full bucket list so empty buckets give a row too."""
    names = F.array(*[F.lit(b) for b in buckets])
    spark_buckets = counts.sparkSession.range(1).select(F.explode(names).alias(key))
    out = spark_buckets.join(counts, key, "left")
    return out.select(key, *[F.coalesce(F.col(c), v).alias(c) for c, v in zero.items()])


def validation_flags(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Records with the validity rules they fail, as weighted rows: (*columns, reasons, copies).

    Identical rows are first reduced to one group row with its count c (partially aggregated in
    every scan task, so a row repeated a huge number of times never crowds one task). Each group
    then gives a row of weight 1 for its first copy and, when c > 1, a row of weight c - 1 whose
    reasons include 'repeated_row'. Registration is a left join against distinct patients.
    """
    groups = records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    registered = patients.select("patid").distinct().withColumn("_registered", F.lit(True))
    keyed = groups.join(registered, "patid", "left")
    weights = F.array(
        F.struct(F.lit(False).alias("repeat"), F.lit(1).cast("bigint").alias("copies")),
        F.struct(F.lit(True).alias("repeat"), (F.col("_c") - 1).alias("copies")),
    )
    weighted = keyed.select("*", F.inline(weights)).where(F.col("copies") > 0)
    d = F.col("entry_date")
    checks = [
        ("null_entry_date", d.isNull()),
        ("placeholder_date", d < F.lit(PLACEHOLDER_BEFORE).cast("date")),
        ("future_date", d > F.to_date("loaded_at")),
        ("null_read_code", F.col("read_code").isNull()),
        ("unregistered_patient", F.col("_registered").isNull()),
        ("repeated_row", F.col("repeat")),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]),
        lambda x: x.isNotNull(),
    )
    return weighted.select(*RECORD_COLUMNS, reasons.alias("reasons"), "copies")


def validation_summary(flagged: DataFrame) -> DataFrame:
    """Per reason, failing rows and distinct patients; every reason gives a row."""
    per = flagged.select("patid", "copies", F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.sum("copies").alias("rows"), F.count_distinct("patid").alias("patients")
    )
    return _all_buckets(per, VALIDATION_REASONS, "reason", {"rows": F.lit(0), "patients": F.lit(0)})


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """The per-reason summary from a written quarantine table (one row per failing copy).

    Every failing row is in the quarantine, so the summary needs no second pass over the
    records.
    """
    weighted = quarantined.select("patid", "reasons", F.lit(1).cast("bigint").alias("copies"))
    return validation_summary(weighted)


# Most copies of one weighted row expanded by a single task when quarantining.
EXPAND_CHUNK = 10_000


def quarantine(flagged: DataFrame) -> DataFrame:
    """Every failing row, once per copy, with its reasons.

    Weighted rows are cut into chunks of at most ``EXPAND_CHUNK`` copies and the chunks are
    spread over tasks before expanding, so a row repeated millions of times is written by many
    tasks.
    """
    failing = flagged.where(F.size("reasons") > 0)
    n_chunks = F.ceil(F.col("copies") / F.lit(EXPAND_CHUNK))
    chunks = failing.select(
        *RECORD_COLUMNS, "reasons", "copies",
        F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("_chunk"),
    )
    size = F.least(F.lit(EXPAND_CHUNK).cast("bigint"), F.col("copies") - F.col("_chunk") * EXPAND_CHUNK)
    spread = chunks.repartition("patid", "entry_date", "read_code", "_chunk")
    return spread.select(
        *RECORD_COLUMNS, "reasons", F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_n")
    ).drop("_n")


def duplicate_record_groups(records: DataFrame) -> DataFrame:
    """Groups of rows equal in clinical content with more than one row; copies and load times.

    Hashes that occur once are counted out first, on eight bytes a row, so only rows that may
    have a copy are grouped at full width.
    """
    keys = ["patid", "entry_date", "read_code", "rubric", "code_value"]
    marked = records.withColumn("_hash", F.xxhash64(*keys))
    repeated = marked.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    return (
        marked.join(repeated, "_hash", "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("loaded_at").alias("loads"))
        .where(F.col("copies") > 1)
    )


def unregistered_patient_records(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients with records but no registration: rows and first and last entry dates."""
    per = records.groupBy("patid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("entry_date").alias("first_date"),
        F.max("entry_date").alias("last_date"),
    )
    return per.join(patients.select("patid"), "patid", "left_anti")


def patient_registration_conflicts(patients: DataFrame) -> DataFrame:
    """Patients with more than one registration row, and their distinct practice codes."""
    per = patients.groupBy("patid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("gpcode")).alias("gpcodes"),
    )
    return per.where(F.col("rows") > 1).select(
        "patid", "rows", "gpcodes", F.size("gpcodes").cast("int").alias("practices")
    )


# Value buckets of haemoglobin measurements: the alert bands and the gaps between them.
VALUE_BUCKETS = ("null", "le_0", "low_0_10", "mid_10_20", "low_20_100", "ge_100")


def haemoglobin_value_profile(measurements: DataFrame) -> DataFrame:
    """Rows and distinct patients per value bucket of the measured rows; empty buckets kept."""
    v = F.col("code_value")
    bucket = (
        F.when(v.isNull(), "null")
        .when(v <= 0, "le_0")
        .when(v < 10, "low_0_10")
        .when(v <= 20, "mid_10_20")
        .when(v < 100, "low_20_100")
        .otherwise("ge_100")
    )
    per = measurements.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("patid").alias("patients")
    )
    return _all_buckets(per, VALUE_BUCKETS, "bucket", {"rows": F.lit(0), "patients": F.lit(0)})


# Lag buckets, in days between entry date and load date.
LAG_BUCKETS = ("negative", "0", "1-2", "3-7", "8-30", "31-90", "91-365", "over_365")


def load_lag_profile(records: DataFrame) -> DataFrame:
    """Rows and largest lag per bucket of days from entry date to load date; empty buckets kept."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("entry_date"))
    bucket = (
        F.when(lag < 0, "negative")
        .when(lag == 0, "0")
        .when(lag <= 2, "1-2")
        .when(lag <= 7, "3-7")
        .when(lag <= 30, "8-30")
        .when(lag <= 90, "31-90")
        .when(lag <= 365, "91-365")
        .otherwise("over_365")
    )
    per = (
        records.where(F.col("entry_date").isNotNull())
        .select(bucket.alias("bucket"), lag.alias("lag"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("lag").cast("int").alias("max_lag"))
    )
    return _all_buckets(
        per, LAG_BUCKETS, "bucket", {"rows": F.lit(0), "max_lag": F.lit(None).cast("int")}
    )
