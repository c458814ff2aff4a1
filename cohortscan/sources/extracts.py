"""Archived report extracts: a report-date line, a header line, then comma-separated rows.

Extracts are read from a table of (path, content) rows, or straight from storage with
:func:`read_extract_folder`. Each file is split into numbered lines inside its own task; the
rows are split on commas without quoting, the way the archive was produced, so a practice name
holding a comma gives a row wider than the header. Such rows are quarantined rather than
guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

# Files shorter than this many characters are empty or truncated and are skipped.
MIN_EXTRACT_CHARS = 10


def read_extract_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every extract file under ``path`` whole, as (path, content) rows."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def rule_from_path(path: F.Column) -> F.Column:
    """Rule name of an extract: file name without 'trigger-NNN-' and cut before its first '.'."""
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.substring_index(F.regexp_replace(base, r"^trigger-[0-9]{3}-", ""), ".", 1)


def extract_files_parsed(files: DataFrame) -> DataFrame:
    """One row per usable file: path, rule, report_date, headers and its later lines.

    ``lines`` holds every line from the third on, CRs removed, so its index + 3 is the line
    number in the file.
    """
    text = F.regexp_replace("content", "\r", "")
    lines = F.split(text, "\n")
    date_text = F.trim(F.regexp_extract(F.get(lines, 0), r"^[^:]*:(.*)$", 1))
    return files.where(F.length("content") >= MIN_EXTRACT_CHARS).select(
        "path",
        rule_from_path(F.col("path")).alias("rule"),
        F.try_to_date(date_text, "yyyy-MM-dd").alias("report_date"),
        F.transform(F.split(F.get(lines, 1), ","), lambda h: F.trim(h)).alias("headers"),
        F.slice(lines, 3, F.greatest(F.size(lines) - 2, F.lit(0))).alias("body"),
    )


def extract_lines(files: DataFrame) -> DataFrame:
    """Lines 3 onwards of every usable file: path, rule, report_date, headers, line_no, cells."""
    parsed = extract_files_parsed(files)
    exploded = parsed.select(
        "path", "rule", "report_date", "headers",
        F.posexplode("body").alias("pos", "line"),
    )
    return exploded.select(
        "path", "rule", "report_date", "headers",
        (F.col("pos") + 3).cast("int").alias("line_no"),
        F.split("line", ",").alias("cells"),
    )


def _is_data_row(cells: F.Column) -> F.Column:
    return F.size(cells) > 2


def _well_formed(cells: F.Column, headers: F.Column) -> F.Column:
    return _is_data_row(cells) & (F.size(cells) == F.size(headers))


def extract_headers(files: DataFrame) -> DataFrame:
    """One row per usable file: path, rule, report_date, trimmed headers, data_rows."""
    parsed = extract_files_parsed(files)
    n_data = F.size(F.filter("body", lambda line: F.size(F.split(line, ",")) > 2))
    return parsed.select(
        "path", "rule", "report_date", "headers", n_data.cast("bigint").alias("data_rows")
    )


def extract_cells(files: DataFrame) -> DataFrame:
    """Long cells of every well-formed data row: path, rule, report_date, row_no, column, value."""
    rows = extract_lines(files).where(_well_formed(F.col("cells"), F.col("headers")))
    zipped = rows.select(
        "path", "rule", "report_date", F.col("line_no").alias("row_no"),
        F.inline(F.arrays_zip(F.col("headers").alias("column"), F.col("cells").alias("value"))),
    )
    return zipped.select("path", "rule", "report_date", "row_no", "column", "value")


def malformed_rows(files: DataFrame) -> DataFrame:
    """Quarantine: data rows whose width differs from the header's, with path and line number."""
    return (
        extract_lines(files)
        .where(_is_data_row(F.col("cells")) & (F.size("cells") != F.size("headers")))
        .select(
            "path", "rule", "report_date", "line_no",
            F.array_join("cells", ",").alias("line"),
            F.size("cells").alias("cells"),
            F.size("headers").alias("header_cells"),
        )
    )


def extract_row_check(files: DataFrame) -> DataFrame:
    """Every skipped file and dropped or malformed line, with its reason.

    'short_file' for content under the minimum length; from line 3 on, 'fragment' for a line
    of at most 2 cells and 'width_mismatch' for a data row whose width differs from the header.
    """
    short = files.where(F.length("content") < MIN_EXTRACT_CHARS).select(
        "path",
        F.lit(None).cast("int").alias("line_no"),
        F.lit("short_file").alias("reason"),
        F.lit(None).cast("int").alias("cells"),
        F.lit(None).cast("int").alias("header_cells"),
    )
    lines = extract_lines(files)
    n = F.size("cells")
    reason = F.when(n <= 2, F.lit("fragment")).when(n != F.size("headers"), F.lit("width_mismatch"))
    problems = lines.select(
        "path", "line_no", reason.alias("reason"),
        n.cast("int").alias("cells"), F.size("headers").cast("int").alias("header_cells"),
    ).where(F.col("reason").isNotNull())
    return short.unionByName(problems)


def extract_archive_latest(files: DataFrame) -> DataFrame:
    """Per rule, the latest usable extract (greatest report_date, then path) and its row counts."""
    parsed = extract_files_parsed(files)
    width = F.size("headers")
    counted = parsed.select(
        "rule", "path", "report_date",
        F.size(F.filter("body", lambda l: (F.size(F.split(l, ",")) > 2) & (F.size(F.split(l, ",")) == width)))
        .cast("bigint").alias("rows"),
        F.size(F.filter("body", lambda l: (F.size(F.split(l, ",")) > 2) & (F.size(F.split(l, ",")) != width)))
        .cast("bigint").alias("malformed"),
    )
    latest = counted.groupBy("rule").agg(
        F.max(F.struct("report_date", "path", "rows", "malformed")).alias("m")
    )
    return latest.select("rule", "m.path", "m.report_date", "m.rows", "m.malformed")


def _whole_number(s: F.Column) -> F.Column:
    """A cell as a whole number; null if it is none or lies outside 64 bits."""
    t = F.trim(s)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def report_number(path: F.Column | str) -> F.Column:
    """The digits after 'trigger-' in an extract's file name; empty if there are none."""
    return F.regexp_extract(path, r"trigger-([0-9]+)[^/]*$", 1)


def archived_counts(files: DataFrame) -> DataFrame:
    """Every data row's practice code and counts: its 2nd, 5th and 6th cells.

    A row whose width differs from the header is not ``well_formed`` and has null counts, as
    have cells that are no whole numbers.
    """
    rows = extract_lines(files).where(_is_data_row(F.col("cells")))
    fine = F.size("cells") == F.size("headers")
    count = lambda i: F.when(fine, _whole_number(F.get("cells", i)))
    return rows.select(
        "path", F.col("line_no").alias("row_no"), "report_date", F.get("cells", 1).alias("practice_code"),
        count(4).alias("archived_events"), count(5).alias("archived_patients"), fine.alias("well_formed"),
    )


def extract_compare_runs(files: DataFrame, scratch: str | None = None) -> DataFrame:
    """Each practice row's first count compared with the previous archived report of its rule.

    practice_code is the row's 2nd cell and events its 5th as a whole number. Rows of one
    (rule, practice_code) are ordered by report_date (nulls first), path and line. With a
    ``scratch`` folder the previous row is found by :func:`cohortscan.operators.ordered.lag_within`,
    which splits a practice present in much of the archive over many tasks; without one, by a
    window per (rule, practice_code), which suits small archives.
    """
    rows = extract_lines(files).where(_well_formed(F.col("cells"), F.col("headers")))
    base = rows.select(
        "rule", "path", "report_date", "line_no",
        F.get("cells", 1).alias("practice_code"),
        _whole_number(F.get("cells", 4)).alias("events"),
    )
    if scratch is not None:
        from cohortscan.operators.ordered import lag_within

        out = lag_within(
            base, ["rule", "practice_code"], ["report_date", "path", "line_no"],
            ["report_date", "events"], scratch,
        )
    else:
        w = Window.partitionBy("rule", "practice_code").orderBy(
            F.col("report_date").asc_nulls_first(), "path", "line_no"
        )
        out = base.select(
            "*",
            F.lag("report_date").over(w).alias("prev_report_date"),
            F.lag("events").over(w).alias("prev_events"),
        )
    return out.select(
        "rule", "practice_code", "path", "report_date", "events", "prev_report_date", "prev_events",
        (F.col("events") - F.col("prev_events")).alias("delta"),
    )
