"""Physical layout of the records: a copy partitioned by entry month.

:func:`records_in_period` adds the months that a period touches to its filter, so it reads only
those months' folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.functions.dates import in_period, month_start
from cohortscan.model import RECORDS_SCHEMA, Period

# Rows per output file, so one busy month is split over several files.
MAX_RECORDS_PER_FILE = 2_000_000


def write_by_entry_month(records: DataFrame, path: str) -> None:
    """Rewrite the records partitioned by entry month; null dates get their own partition.

    Rows are gathered by month first, so a month has few files however many tasks read the
    records; adaptive execution splits busy months and merges quiet ones. A rerun replaces the
    whole table.
    """
    (
        records.withColumn("entry_month", month_start("entry_date"))
        .hint("rebalance", "entry_month")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("entry_month")
        .parquet(path)
    )


def read_by_entry_month(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned copy with its six columns and ``entry_month``."""
    schema = T.StructType(RECORDS_SCHEMA.fields + [T.StructField("entry_month", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def records_in_period(spark: SparkSession, path: str, period: Period) -> DataFrame:
    """Records of a period from the partitioned copy, reading only the months it touches."""
    first = month_start(F.lit(period.start))
    df = read_by_entry_month(spark, path)
    months = (F.col("entry_month") >= first) & (F.col("entry_month") <= F.lit(period.end))
    return df.where(months & in_period("entry_date", period))
