"""Archived reports against the same reports recomputed from today's records."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.sizing import broadcast_if_bounded
from cohortscan.plans import backfill as BF
from cohortscan.plans import rules as R
from cohortscan.sources.extracts import archived_counts, extract_files_parsed, report_number

# The report that archived files of each number hold, recomputed for many dates in one job.
BACKFILLS: dict[str, Callable[[R.Inputs, DataFrame], DataFrame]] = {
    "001": lambda inputs, dates: BF.burst_report_backfill(inputs, dates).withColumnsRenamed({"events_3": "events", "patients_3": "patients"}),
    "003": lambda inputs, dates: BF.first_occurrence_backfill(inputs, dates, R.DRUG_ALLERGY),
    "006": BF.low_haemoglobin_backfill,
    "008": lambda inputs, dates: BF.first_occurrence_backfill(inputs, dates, R.BLOCKED_NOSE),
}


def recomputed_counts(inputs: R.Inputs, dates: DataFrame) -> DataFrame | None:
    """(number, report_date, gpcode, events, patients) for all (number, report_date) in ``dates``.

    Each rule runs once for all of its dates. A practice code that a report lists twice, as two
    practices' details match it, counts once.
    """
    wanted = {r["number"] for r in dates.select("number").distinct().collect()}
    parts = [
        backfill(inputs, dates.where(F.col("number") == number).select("report_date")).groupBy("report_date", "gpcode").agg(
            F.max("events").alias("events"), F.max("patients").alias("patients")
        ).select(F.lit(number).alias("number"), "report_date", "gpcode", "events", "patients")
        for number, backfill in BACKFILLS.items()
        if number in wanted
    ]
    return reduce(DataFrame.unionByName, parts) if parts else None


def reconcile_archive(files: DataFrame, inputs: R.Inputs) -> DataFrame:
    """Every archived practice row beside today's counts for the same report, date and practice code.

    Files without a report date, or with a number that :data:`BACKFILLS` lacks, are left out.
    ``status`` is 'malformed' for a row whose width differs from the header, 'archive_only',
    'recomputed_only' for a practice that no row of the file names (``row_no`` is null then),
    'equal' or 'different'.

    Only the archive's distinct report dates decide how much is recomputed, not its number of files. The
    archived rows of a practice code are gathered per report first, so recomputed counts meet them once
    and are repeated for each file of the report only as rows of the result.
    """
    known = F.col("report_date").isNotNull() & F.col("number").isin(*BACKFILLS)
    dated = extract_files_parsed(files).select("path", report_number("path").alias("number"), "report_date").where(known)
    today = recomputed_counts(inputs, dated.select("number", "report_date").distinct())
    if today is None:
        today = files.sparkSession.createDataFrame([], "number string, report_date date, gpcode string, events long, patients long")
    today = today.withColumnsRenamed({"gpcode": "practice_code", "events": "recomputed_events", "patients": "recomputed_patients"})

    report = ["number", "report_date"]
    cells = ["row_no", "archived_events", "archived_patients", "well_formed"]
    rows = archived_counts(files).withColumn("number", report_number("path")).where(known)
    named = rows.groupBy(*report, "practice_code").agg(F.collect_list(F.struct("path", *cells)).alias("_named"))
    each = today.join(named, [*report, "practice_code"], "full").join(broadcast_if_bounded(dated), report)
    own = F.transform(F.filter("_named", lambda r: r["path"] == F.col("path")), lambda r: F.struct(*[r[c].alias(c) for c in cells]))
    unnamed = F.array(F.struct(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in cells]))
    found = F.when(F.col("_named").isNull(), unnamed).when(F.size(own) > 0, own).when(F.col("recomputed_events").isNotNull(), unnamed)
    both = each.select("path", "report_date", "practice_code", "recomputed_events", "recomputed_patients", F.inline(found))
    same = (F.col("archived_events") == F.col("recomputed_events")) & (F.col("archived_patients") == F.col("recomputed_patients"))
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.col("recomputed_events").isNull(), "archive_only")
        .when(F.col("row_no").isNull(), "recomputed_only")
        .when(same, "equal")
        .otherwise("different")
    )
    return both.select(
        "path", "row_no", "report_date", "practice_code",
        "archived_events", "recomputed_events", "archived_patients", "recomputed_patients", status.alias("status"),
    )
