"""Tables written in runs: a run replaces whole report dates, all or nothing.

A run writes its rows to a folder of its own and then commits by adding one small file that names
the report dates it covers. Readers take each date's rows from the latest run committed for it.
So a date whose rerun has fewer rows, or none, loses its old ones; a run stopped before its commit
changes nothing; and other dates stay as they are.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.operators.sizing import broadcast_if_bounded
from cohortscan.plans.suite import SUITE_COLUMNS

# A history of suite runs has a folder per rule and report date.
SUITE_FOLDERS = ("rule", "report_date")
COMMITS = "report_date date, run string, at long"

SUITE_TYPES = {
    "report_date": T.DateType(), "practice_list_size": T.LongType(), "level": T.IntegerType(),
    "events": T.LongType(), "patients": T.LongType(),
}
SUITE_SCHEMA = T.StructType([T.StructField(c, SUITE_TYPES.get(c, T.StringType())) for c in SUITE_COLUMNS])


def write_rows(rows: DataFrame, path: str, by: Sequence[str] = ("report_date",)) -> str:
    """Write a run's rows, one folder per value of ``by``, without committing them; returns the run's name."""
    run = uuid.uuid4().hex
    rows.repartition(*by).write.partitionBy(*by).parquet(f"{path}/rows/run={run}")
    return run


def commit(spark: SparkSession, path: str, run: str, dates: Iterable[dt.date]) -> None:
    """Make a run the current one of its report dates, by one file that appears as a whole."""
    marks = [(day, run, time.time_ns()) for day in sorted(set(dates))]
    spark.createDataFrame(marks, COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def has_runs(spark: SparkSession, path: str) -> bool:
    """Whether any run was committed to ``path``."""
    try:
        return not spark.read.schema(COMMITS).parquet(f"{path}/commits").isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def merge_run(rows: DataFrame, path: str, dates: Iterable[dt.date], by: Sequence[str] = ("report_date",)) -> None:
    """Replace what ``path`` holds for ``dates`` with ``rows``, which may lack some or all of them."""
    commit(rows.sparkSession, path, write_rows(rows, path, by), dates)


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of every report date, columns as in ``schema``."""
    commits = spark.read.schema(COMMITS).parquet(f"{path}/commits")
    current = commits.groupBy("report_date").agg(F.max_by("run", F.struct("at", "run")).alias("run"))
    stored = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    rows = spark.read.schema(stored).parquet(f"{path}/rows")
    return rows.join(broadcast_if_bounded(current), ["run", "report_date"], "left_semi").select(*schema.fieldNames())


def merge_suite(run: DataFrame, path: str, dates: Iterable[dt.date]) -> None:
    """Merge a suite run into the history of reports, one folder per rule and report date."""
    merge_run(run.select(*SUITE_COLUMNS), path, dates, SUITE_FOLDERS)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history of reports, columns in suite order."""
    return read_runs(spark, path, SUITE_SCHEMA)
