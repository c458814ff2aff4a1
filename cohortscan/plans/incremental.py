"""Reports of all three rules for many dates, kept current by recomputing only the patients that a load touches.

What each patient adds to the reports is kept: one row per patient and load, of which the latest
holds. A load recomputes these rows for the patients it has records of, from all of their records, so
old entries that arrive late count like any others. Records that some rule can count are kept as they
arrive, so that no load has to search the records of earlier ones again. The reports then follow from the kept rows, which are few
beside the records, and replace the earlier ones all or nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.functions.predicates import is_consultation
from cohortscan.model import BURST_LEVELS, RECORDS_SCHEMA
from cohortscan.operators.practice import attach_details, attach_details_and_sizes, practice_counts
from cohortscan.operators.sizing import broadcast_side
from cohortscan.plans import backfill as BF
from cohortscan.plans import history as H
from cohortscan.plans import rules as R
from cohortscan.plans.suite import SUITE_COLUMNS
from cohortscan.streaming.tables import read_batches, read_latest, write_batch

PATIENT_COUNTS = "patid bigint, counts array<struct<rule: string, report_date: date, level: int, hits: bigint>>"
#: The reports with the counts that the first run gave and the load that last changed them. Rows that
#: are no longer in a report stay with counts of 0, so that their return shows as a change.
KEPT_SCHEMA = T.StructType(
    [
        *H.SUITE_SCHEMA.fields,
        T.StructField("first_events", T.LongType()),
        T.StructField("first_patients", T.LongType()),
        T.StructField("changed_by", T.DateType()),
        T.StructField("listed", T.BooleanType()),
    ]
)
#: What the rules read of a record.
COUNTED_COLUMNS = ["patid", "entry_date", "read_code", "rubric", "code_value"]
COUNTED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORDS_SCHEMA.fields if f.name in COUNTED_COLUMNS)
_KEY = ["rule", "report_date", "gpcode", "_level"]


def patient_counts(inputs: R.Inputs, report_dates: DataFrame) -> DataFrame:
    """(patid, counts): what each patient with a hit adds to each report, in one row."""
    levels = F.inline(F.array(*[F.struct(F.lit(k).alias("level"), F.col(f"h_{k}").alias("hits")) for k in BURST_LEVELS]))
    bursts = BF.burst_levels_by_date(inputs, report_dates).select("patid", F.lit(R.REPEAT_CONSULTATIONS).alias("rule"), "report_date", levels)
    others = [
        hits.select("patid", F.lit(rule).alias("rule"), "report_date", F.lit(None).cast("int").alias("level"), "hits")
        for rule, hits in (
            (R.NEW_DRUG_ALLERGY, BF.first_occurrences_by_date(inputs, report_dates)),
            (R.LOW_HAEMOGLOBIN, BF.low_haemoglobin_by_date(inputs, report_dates)),
        )
    ]
    rows = bursts.unionByName(others[0]).unionByName(others[1])
    return rows.groupBy("patid").agg(F.collect_list(F.struct("rule", "report_date", "level", "hits")).alias("counts"))


def counted_records(inputs: R.Inputs, touched: DataFrame | None = None) -> DataFrame:
    """The records that some rule can count: consultations and codes of the rules' sets.

    With ``touched``, which has each patid once, only these patients' records. Other records are left out before patients are matched, so
    they are never shuffled; an inner join keeps that order.
    """
    sets = (R.DRUG_ALLERGY, R.HAEMOGLOBIN_LEVEL, R.HAEMOGLOBIN_VERY_LOW)
    codes = inputs.codesets.where(F.col("codeset").isin(*sets)).select(F.col("code").alias("_code")).distinct()
    marked = inputs.records.join(broadcast_side(codes, inputs.size(*sets)), F.col("read_code") == F.col("_code"), "left")
    counted = marked.where(is_consultation() | F.col("_code").isNotNull())
    return (counted if touched is None else counted.join(touched, "patid")).select(*COUNTED_COLUMNS)


def _has_earlier(spark: SparkSession, path: str, load: int) -> bool:
    """Whether a load before this one wrote rows to ``path``."""
    try:
        return not read_batches(spark, path, COUNTED).where(F.col("batch_id") < load).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _touched_records(new: DataFrame, inputs: R.Inputs, path: str, load: int) -> tuple[DataFrame, DataFrame]:
    """The patients that a load touches, each once, and what has arrived of them that some rule can count.

    A load adds its own such records to those kept. If none are kept from before, it takes all that have arrived.
    """
    spark, arrived = new.sparkSession, f"{path}/arrived"
    first = not _has_earlier(spark, arrived, load)
    write_batch(counted_records(inputs if first else replace(inputs, records=new)), arrived, load)
    added = spark.read.schema(COUNTED).parquet(f"{arrived}/batch_id={load}")
    touched = added.select("patid").distinct()
    if first:
        return touched, added
    so_far = read_batches(spark, arrived, COUNTED).where(F.col("batch_id") <= load)
    write_batch(so_far.join(touched, "patid").select(*COUNTED_COLUMNS), f"{path}/counted", load)
    return touched, spark.read.schema(COUNTED).parquet(f"{path}/counted/batch_id={load}")


def reports_of(counts: DataFrame, inputs: R.Inputs) -> DataFrame:
    """The reports in suite columns that patients' counts add up to.

    Practices are looked up per practice code and kind of report first, so the counts are added up once.
    """
    by = ("rule", "report_date", "level")
    sums = practice_counts(counts.select("patid", F.inline("counts")), inputs.patients, {"hits": ("events", "patients")}, by)
    codes = inputs.patients.select("gpcode").distinct()
    shown = lambda rows, ladder: rows.select("gpcode", "ehr", "practice_name", "practice_list_size", F.lit(ladder).alias("_ladder"))
    wide = shown(attach_details_and_sizes(codes, inputs.practice_details, inputs.practice_list_sizes), True)
    single = shown(attach_details(codes, inputs.practice_details, inputs.practice_list_sizes), False)
    marked = sums.withColumn("_ladder", F.col("rule") == R.REPEAT_CONSULTATIONS)
    return marked.join(wide.unionByName(single), ["gpcode", "_ladder"]).select(*SUITE_COLUMNS)


def update_reports(new: DataFrame, inputs: R.Inputs, report_dates: DataFrame, path: str, load: int, arrived: dt.date) -> None:
    """Bring the reports kept under ``path`` up to date with a load of records.

    ``new`` has the load's records and ``inputs.records`` all that have arrived, these included.
    ``load`` numbers loads in order. ``arrived`` marks the counts that the load changes. The first
    load makes the reports. Running a load again changes nothing, and one that stops half-way leaves
    the reports as they were and is made up for by running it again, before the next load.

    A load's records are read once; the rules then share the few that count, which are stored per load.
    """
    spark = new.sparkSession
    touched, records = _touched_records(new, inputs, path, load)
    counts = patient_counts(replace(inputs, records=records), report_dates)
    write_batch(touched.join(counts, "patid", "left"), f"{path}/patients", load)

    now = reports_of(read_latest(spark, f"{path}/patients", ["patid"], PATIENT_COUNTS).where("counts is not null"), inputs)
    now = now.withColumn("_level", F.coalesce("level", F.lit(0)))
    dates = [r["report_date"] for r in report_dates.collect()]
    count = lambda name: F.coalesce(name, F.lit(0))
    if H.has_runs(spark, f"{path}/reports"):
        kept = H.read_runs(spark, f"{path}/reports", KEPT_SCHEMA).withColumn("_level", F.coalesce("level", F.lit(0)))
        # A practice code that two practices' details match has two rows with equal counts.
        before = kept.groupBy(*_KEY).agg(
            F.max("events").alias("_events"), F.max("patients").alias("_patients"),
            *[F.max(c).alias(c) for c in ("first_events", "first_patients", "changed_by")],
        )
        changed = (count("events") != count("_events")) | (count("patients") != count("_patients"))
        both = now.join(before, _KEY, "full").withColumns({
            "listed": F.col("events").isNotNull(),
            "level": F.nullif("_level", F.lit(0)),
            "changed_by": F.when(changed, F.lit(arrived)).otherwise(F.col("changed_by")),
        })
    else:
        both = now.withColumns({
            "first_events": F.col("events"), "first_patients": F.col("patients"),
            "changed_by": F.lit(None).cast("date"), "listed": F.lit(True),
        })
    counts = {c: count(c) for c in ("events", "patients", "first_events", "first_patients")}
    H.merge_run(both.withColumns(counts).select(*KEPT_SCHEMA.fieldNames()), f"{path}/reports", dates)


def current_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports after the last complete load: suite columns, first_events, first_patients and changed_by."""
    rows = H.read_runs(spark, f"{path}/reports", KEPT_SCHEMA)
    return rows.where("listed").drop("listed")
