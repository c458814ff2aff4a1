"""Reading the coded records from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.model import RECORDS_SCHEMA


def read_records_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str = "patid",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read a records table with the records schema, failing if a source column is missing.

    With bounds given, the read is split into ``num_partitions`` range queries on
    ``partition_column``, so executors read in parallel instead of one connection reading the
    whole table. Values are cast to the records types; text is left unchanged.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if lower_bound is not None and upper_bound is not None and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    return conform_records(df)


def conform_records(df: DataFrame) -> DataFrame:
    """Select and cast the six records columns (matched without regard to case)."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in RECORDS_SCHEMA.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"source lacks records column(s): {', '.join(missing)}")
    return df.select(
        [F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in RECORDS_SCHEMA.fields]
    )
