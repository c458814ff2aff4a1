"""The table of landed records: loads are added, small files merged, and readers see whole commits only.

Every load, and every compaction, writes its rows to a folder of its own, one subfolder per month of
entry. It takes effect by one small file that says which months of which folders hold from then on. So
a load or compaction that stops half-way changes nothing, and a DataFrame read before a commit keeps
the files it began with. Folders that are no longer held stay until you remove them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.functions.dates import month_start
from cohortscan.model import RECORD_COLUMNS, RECORDS_SCHEMA
from cohortscan.operators.sizing import broadcast_if_bounded

COMMITS = "part string, entry_month date, held boolean, at long"
LANDED_SCHEMA = T.StructType(
    [*RECORDS_SCHEMA.fields, T.StructField("load", T.StringType()), T.StructField("part", T.StringType()), T.StructField("entry_month", T.DateType())]
)
#: Rows that a compacted month has in one file; larger months get several.
ROWS_PER_FILE = 1_000_000


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write rows with an ``entry_month`` as a new part, without committing it; returns its (part, entry_month).

    The months are taken from the names of the folders written, so no row is read again for them.
    """
    part, spark = uuid.uuid4().hex, rows.sparkSession
    rows.select(*RECORD_COLUMNS, "load", "entry_month").write.partitionBy("entry_month").parquet(f"{path}/rows/part={part}")
    files = spark.read.schema(LANDED_SCHEMA).parquet(f"{path}/rows/part={part}").inputFiles()
    months = sorted({file.split("/")[-2].removeprefix("entry_month=") for file in files})
    return spark.range(1).select(F.lit(part).alias("part"), F.explode(F.lit(months).cast("array<date>")).alias("entry_month"))


def _commit(changes: DataFrame, path: str) -> None:
    """Make changes (part, entry_month, held) hold, by one file that appears as a whole."""
    changes.withColumn("at", F.lit(time.time_ns())).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def _held(spark: SparkSession, path: str) -> DataFrame:
    commits = spark.read.schema(COMMITS).parquet(f"{path}/commits")
    last = commits.groupBy("part", "entry_month").agg(F.max("at").alias("last"), F.max(F.when(F.col("held"), F.col("at"))).alias("held_at"))
    # Spark skips the folders that a join rules out only if it sees a comparison on the other side.
    return last.where("held_at = last").select("part", "entry_month")


def _rows_of(held: DataFrame, path: str) -> DataFrame:
    """The rows of the months that ``held`` lists; the folders of others are not read.

    Part and month are one key of the join, as Spark would otherwise rule out parts and months apart from
    each other, and read all months of a part that still holds one.
    """
    rows = held.sparkSession.read.schema(LANDED_SCHEMA).parquet(f"{path}/rows").select("*", F.col("_metadata.file_path").alias("file"))
    folder = lambda of: F.struct(of["part"], of["entry_month"])
    return rows.join(held, folder(rows) == folder(held), "left_semi")


def add_load(records: DataFrame, path: str, load: str) -> None:
    """Add one load of records, named ``load``; those without a date or code are not landed.

    Rows of a month are brought together first, so a load adds few files to it.
    """
    valid = records.where(F.col("entry_date").isNotNull() & F.col("read_code").isNotNull())
    dated = valid.withColumns({"load": F.lit(load), "entry_month": month_start("entry_date")})
    _commit(_write(dated.hint("rebalance", "entry_month"), path).withColumn("held", F.lit(True)), path)


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows that hold, with the load that brought them, their month and the file they are in.

    Do not combine readings from before and after a commit in one query: Spark takes two scans of the
    same folder for equal and may answer both from one.
    """
    return _rows_of(broadcast_if_bounded(_held(spark, path)), path)


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed records, repeats included."""
    return landed_rows(spark, path).select(*RECORD_COLUMNS)


def month_files(rows: DataFrame) -> DataFrame:
    """Per month of :func:`landed_rows`: entry_month, rows, loads and files."""
    return rows.groupBy("entry_month", "file", "load").agg(F.count(F.lit(1)).alias("n")).groupBy("entry_month").agg(
        F.sum("n").alias("rows"), F.count_distinct("load").alias("loads"), F.count_distinct("file").alias("files")
    )


def compact(spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge the files of every month that has more than its rows need; other months stay as they are.

    A month's rows are dealt over its files by their values, so several tasks write a large one.
    Loads committed meanwhile are kept: only the parts read here are replaced.
    """
    held = broadcast_if_bounded(_held(spark, path))
    landed = _rows_of(held, path)
    needed = F.ceil(F.col("rows") / rows_per_file)
    crowded = month_files(landed).where(F.col("files") > needed).select("entry_month", needed.alias("needed"))
    months = {r["entry_month"]: r["needed"] for r in crowded.collect()}
    if not months:
        return
    wanted = broadcast_if_bounded(spark.createDataFrame(list(months.items()), "entry_month date, needed long"))
    dealt = landed.join(wanted, "entry_month").withColumn("file_no", F.pmod(F.xxhash64(*RECORD_COLUMNS), "needed")).repartition("entry_month", "file_no")
    merged = _write(dealt, path).withColumn("held", F.lit(True))
    replaced = held.join(wanted, "entry_month", "left_semi").select("part", "entry_month", F.lit(False).alias("held"))
    _commit(merged.unionByName(replaced), path)
