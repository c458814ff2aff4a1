"""Data model: input schemas, the reporting period and a loader for the input tables.

Column names follow the source extract (``patid``, ``entry_date``, ``read_code`` ...), so the
reports read like the audit's own output. Every table is read with a declared schema;
Catalyst prunes the columns a query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("patid", T.LongType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("read_code", T.StringType()),
        T.StructField("rubric", T.StringType()),
        T.StructField("code_value", T.DoubleType()),
        # wall-clock load time as written by the extract, without a zone
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORDS_SCHEMA.fields]

PATIENTS_SCHEMA = T.StructType(
    [T.StructField("patid", T.LongType()), T.StructField("gpcode", T.StringType())]
)
PRACTICE_DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("practice_id", T.StringType()),
        T.StructField("practice_name", T.StringType()),
        T.StructField("ehr", T.StringType()),
    ]
)
LIST_SIZES_SCHEMA = T.StructType(
    [
        T.StructField("practice_id", T.StringType()),
        T.StructField("practice_list_size", T.LongType()),
    ]
)
FILES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("content", T.StringType())]
)
EXTRACT_FILES_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("content", T.StringType())]
)

# Columns of the per-practice report of a single-count rule, in output order.
GROUP_REPORT_COLUMNS = ["ehr", "gpcode", "practice_name", "practice_list_size", "events", "patients"]
# Burst levels of the consultation rule: at least 3, 4, 5, 6 and 7 days out of 7.
BURST_LEVELS = (3, 4, 5, 6, 7)
LADDER_REPORT_COLUMNS = ["ehr", "gpcode", "practice_name", "practice_list_size"] + [
    f"{kind}_{k}" for k in BURST_LEVELS for kind in ("events", "patients")
]


def today_utc() -> dt.date:
    """Today's calendar date in UTC, the default report date."""
    return dt.datetime.now(dt.timezone.utc).date()


def months_back(day: dt.date, months: int) -> dt.date:
    """``day`` moved back ``months`` months, keeping its day number.

    When the target month is shorter, the surplus days roll forward into the next month, so
    2020-05-31 less three months is 2020-03-02 rather than 2020-02-29.
    """
    month_index = day.year * 12 + (day.month - 1) - months
    first = dt.date(month_index // 12, month_index % 12 + 1, 1)
    return first + dt.timedelta(days=day.day - 1)


@dataclass(frozen=True)
class Period:
    """A reporting period ``start < date <= end``: the start is excluded, the end included."""

    start: dt.date
    end: dt.date

    @classmethod
    def ending(cls, report_date: dt.date | str | None = None, months: int = 3) -> "Period":
        """The ``months``-month period ending on ``report_date`` (default: today in UTC)."""
        if report_date is None:
            report_date = today_utc()
        elif isinstance(report_date, str):
            report_date = dt.date.fromisoformat(report_date)
        return cls(months_back(report_date, months), report_date)

    @property
    def report_date(self) -> dt.date:
        return self.end


class Tables:
    """The audit's input tables, read from one folder of Parquet files named after each table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        """Read with the declared schema, so no job is spent inferring it from file footers."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def records(self) -> DataFrame:
        """One coded entry of a patient record; no row key, repeats are real rows."""
        return self._read("records", RECORDS_SCHEMA)

    def patients(self) -> DataFrame:
        """Registration of a patient at a practice; a patient may have several rows."""
        return self._read("patients", PATIENTS_SCHEMA)

    def practice_details(self) -> DataFrame:
        return self._read("practice_details", PRACTICE_DETAILS_SCHEMA)

    def practice_list_sizes(self) -> DataFrame:
        return self._read("practice_list_sizes", LIST_SIZES_SCHEMA)

    def codeset_files(self) -> DataFrame:
        """Code-set files as (file_name, content) rows."""
        return self._read("codeset_files", FILES_SCHEMA)

    def extract_files(self) -> DataFrame:
        """Archived report extracts as (path, content) rows."""
        return self._read("extract_files", EXTRACT_FILES_SCHEMA)
