"""Row-to-previous-row comparisons that do not gather a key's rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lag_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    scratch: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``prev_<col>``: each col of the previous row of the same ``keys``.

    Rows are ordered by ``order`` ascending, nulls first. A window partitioned by ``keys`` would
    sort all rows of a key in one task. Instead, rows are range-partitioned on (keys, order): the
    range partitioner samples the data and cuts a key holding many rows into several partitions.
    They are written once to ``scratch`` with their partition number, so every later step sees
    the same layout. Inside each (partition, key) piece a window gives the previous row; the
    first row of a piece takes the last row of the same key in the nearest earlier partition,
    found on a table of one row per piece (at most one per partition for any key). ``keys``
    must not be null.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, *keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .write.mode("overwrite")
        .parquet(scratch)
    )
    laid = spark.read.parquet(scratch)
    w = Window.partitionBy("_pid", *keys).orderBy(*order)
    inner = laid.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols],
    )
    pieces = laid.groupBy("_pid", *keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    )
    carried = pieces.select(
        "_pid", *keys, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_pid")).alias("_carry")
    )
    joined = inner.join(carried, ["_pid", *keys], "left")
    prev = [
        F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
        for c in cols
    ]
    return joined.select(*df.columns, *prev)
