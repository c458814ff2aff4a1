"""Report extracts: the text files the audit publishes, one per rule and report date.

An extract is a line ``Report date: YYYY-MM-DD``, the report's column names joined by commas,
then one line per report row. Cells are written as text: integers in plain decimal, null as an
empty cell, and a cell holding a comma or a double quote enclosed in double quotes with inner
quotes doubled, so every cell reads back unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortscan.sources.extracts import read_extract_folder


def format_cell(c: F.Column) -> F.Column:
    """A value as extract text: null is empty; commas and quotes force quoting."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    needs_quotes = text.contains(",") | text.contains('"')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(text)


def extract_lines(report: DataFrame, rule: str, report_date: dt.date) -> DataFrame:
    """(rule, report_date, line_no, line) of one report's extract, in the report's row order.

    Rows are numbered in the report's order with one window over the whole report, which holds
    one row per practice.
    """
    columns = report.columns
    ordered = report.withColumn("_seq", F.monotonically_increasing_id())
    body = ordered.select(
        (F.row_number().over(Window.orderBy("_seq")) + 2).cast("int").alias("line_no"),
        F.concat_ws(",", *[format_cell(F.col(c)) for c in columns]).alias("line"),
    )
    spark = report.sparkSession
    head = spark.createDataFrame(
        [(1, f"Report date: {report_date.isoformat()}"), (2, ",".join(columns))],
        "line_no int, line string",
    )
    return head.unionByName(body).select(
        F.lit(rule).alias("rule"), F.lit(report_date).alias("report_date"), "line_no", "line"
    )


def write_extracts(lines: DataFrame, path: str) -> None:
    """Write one text file per (rule, report_date), replacing an earlier extract of the same pair.

    Each pair's lines go to one task, sorted by line number; the dynamic overwrite replaces only
    the pairs being written.
    """
    (
        lines.repartition("rule", "report_date")
        .sortWithinPartitions("rule", "report_date", "line_no")
        .select("rule", "report_date", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("rule", "report_date")
        .text(path)
    )


def in_order(report: DataFrame) -> DataFrame:
    """A sorted report in one partition, sorted there by the place each row had."""
    placed = report.withColumn("_place", F.monotonically_increasing_id())
    return placed.coalesce(1).sortWithinPartitions("_place").drop("_place")


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write a report as one CSV file with a header, quoting as needed, replacing an earlier one.

    A report has one row per practice, so it is written by a single task in report order.
    """
    in_order(report).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def store_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report, which has one row per practice, as one file and read it back in its order."""
    in_order(report).write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    """(rule, line_no, line) of written extracts."""
    lines = F.split(F.rtrim(F.col("content"), F.lit("\n")), "\n")
    rule = F.regexp_extract("path", r"/rule=([^/]*)/", 1).alias("rule")
    numbered = read_extract_folder(spark, path).select(rule, F.posexplode(lines).alias("at", "line"))
    return numbered.select("rule", (F.col("at") + 1).alias("line_no"), "line")


def report_cells(report: DataFrame, rule: str) -> DataFrame:
    """(rule, gpcode, column, value) of every report cell, as text the extract would hold."""
    cells = F.array(
        *[F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit("")).alias("value"))
          for c in report.columns]
    )
    return report.select(F.lit(rule).alias("rule"), "gpcode", F.inline(cells))


def read_back_cells(spark: SparkSession, path: str) -> DataFrame:
    """Cells of written extracts, parsed with CSV quoting: (rule, gpcode, column, value).

    Each file is read whole; its header line names the columns and each later line is parsed
    with ``from_csv`` into as many cells as the widest header has; empty cells read back as empty
    strings.
    The generators are the outer forms, so Spark does not copy the parse into inferred filters.
    """
    files = read_extract_folder(spark, path)
    rule = F.regexp_extract("path", r"/rule=([^/]*)/", 1)
    lines = F.split(F.regexp_replace("content", "\r", ""), "\n")
    width = files.agg(F.max(F.size(F.split(F.get(lines, 1), ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    csv = {"escape": '"'}

    def as_array(struct_col: str) -> F.Column:
        return F.array(*[F.col(f"{struct_col}.c{i}") for i in range(width)])

    parsed = files.select(
        rule.alias("rule"),
        F.from_csv(F.get(lines, 1), schema, csv).alias("_h"),
        F.posexplode_outer(F.slice(lines, 3, F.greatest(F.size(lines) - 2, F.lit(0)))).alias("_pos", "_line"),
    ).where(F.col("_line") != "")
    cells = parsed.select("rule", F.from_csv("_line", schema, csv).alias("_r"), "_h").select(
        "rule",
        F.arrays_zip(as_array("_h").alias("column"), as_array("_r").alias("value")).alias("_cells"),
    )
    long = cells.select("rule", F.filter("_cells", lambda c: c["column"].isNotNull()).alias("_cells"))
    gp = F.filter("_cells", lambda c: c["column"] == F.lit("gpcode"))
    exploded = long.select("rule", F.get(gp, 0)["value"].alias("gpcode"), F.inline_outer("_cells"))
    return exploded.select(
        "rule", F.coalesce("gpcode", F.lit("")).alias("gpcode"), "column",
        F.coalesce("value", F.lit("")).alias("value"),
    )
