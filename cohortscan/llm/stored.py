"""Intermediate tables that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortscan.storage import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the cluster's shared folder and read back.

    What follows starts from those files, so a lost executor costs only its own tasks and no
    earlier step runs twice.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
