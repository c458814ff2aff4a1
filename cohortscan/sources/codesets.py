"""Code sets: files of codes, one per line, optionally followed by a tab and a label.

A folder of such files is read as (file_name, content) rows, either from a table of files or
straight from storage with :func:`read_codeset_folder`. Files with '.json' in their name are
metadata documents: they list the terms a set was searched by, not codes. The parsed sets form one small table
``(codeset, code, label)`` that the rules join against.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.text import codeset_name


def read_codeset_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read every file of a folder whole, as (file_name, content) rows."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )


def code_files(files: DataFrame) -> DataFrame:
    """The code-list files: every file without '.json' in its name."""
    return files.where(~F.col("file_name").contains(".json"))


def codeset_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty code line: (file_name, line_no, code, label).

    CRs are removed, content is split on LF and lines are numbered from 1. The code is the
    text before the first tab, the label the text between the first and second tab (null if
    absent or empty). Codes are not trimmed or recased; repeated lines stay repeated.
    """
    pieces = code_files(files).select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("content", "\r", ""), "\n")).alias("pos", "line"),
    )
    parts = F.split("line", "\t")
    return pieces.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.get(parts, 0).alias("code"),
        F.nullif(F.get(parts, 1), F.lit("")).alias("label"),
    ).where(F.col("code") != "")


def codeset_names(files: DataFrame) -> DataFrame:
    """(file_name, codeset) for every code file."""
    return code_files(files).select("file_name", codeset_name("file_name").alias("codeset"))


def _listed(files: DataFrame) -> DataFrame:
    return codeset_lines(files).select(
        codeset_name("file_name").alias("codeset"), "code", "label"
    )


def _alias_of(code: F.Column) -> F.Column:
    """The 5-character stem of a 7-character code ending in '00', else null."""
    return F.when((F.length(code) == 7) & code.endswith("00"), code.substr(1, 5))


def codeset_aliases(files: DataFrame) -> DataFrame:
    """Stem aliases a set gains and does not already list: (codeset, alias, source_code).

    Only a 7-character code ending in '00' gives an alias, its first five characters; other
    suffixes give none and a stem never gains a suffix. ``source_code`` is the smallest listed
    code giving the alias.
    """
    listed = _listed(files)
    candidates = (
        listed.select("codeset", "code", _alias_of(F.col("code")).alias("alias"))
        .where(F.col("alias").isNotNull())
        .groupBy("codeset", "alias")
        .agg(F.min("code").alias("source_code"))
    )
    already = listed.select("codeset", F.col("code").alias("alias"))
    return candidates.join(already, ["codeset", "alias"], "left_anti")


def codeset_table(files: DataFrame) -> DataFrame:
    """One row per (codeset, code), aliases included: the code table the rules match against.

    ``label`` is the smallest non-null label among the code's lines; aliases carry none.
    """
    listed = _listed(files)
    aliases = listed.select(
        "codeset", _alias_of(F.col("code")).alias("code"), F.lit(None).cast("string").alias("label")
    ).where(F.col("code").isNotNull())
    return (
        listed.unionByName(aliases)
        .groupBy("codeset", "code")
        .agg(F.min("label").alias("label"))
    )


def search_terms(files: DataFrame) -> DataFrame:
    """(file_name, codeset, include, exclude): the terms by which each set's codes were once searched.

    They stand in the metadata documents, whose file names hold '.json' and may end in '-meta'
    before it. A document that is no JSON, or lists no terms, has empty arrays; so do null and
    empty terms, which find nothing.
    """
    found = F.from_json("content", "includeTerms array<string>, excludeTerms array<string>")
    stem = F.regexp_replace(F.substring_index("file_name", ".", 1), "-meta$", "")
    terms = lambda name: F.filter(F.coalesce(F.col("_found")[name], F.array().cast("array<string>")), lambda t: t != "")
    return files.where(F.col("file_name").contains(".json")).withColumn("_found", found).select(
        "file_name", codeset_name(stem).alias("codeset"), terms("includeTerms").alias("include"), terms("excludeTerms").alias("exclude")
    )


def require_codesets(table: DataFrame, names: Iterable[str]) -> None:
    """Raise if any named set has no file.

    The check collects the distinct set names, one per code file, which is bounded by the
    number of files and never by the records.
    """
    wanted = sorted(set(names))
    present = {
        r["codeset"]
        for r in table.where(F.col("codeset").isin(wanted)).select("codeset").distinct().collect()
    }
    missing = [n for n in wanted if n not in present]
    if missing:
        raise ValueError(f"code set(s) without a file: {', '.join(missing)}")


def codes_of(table: DataFrame, name: str) -> DataFrame:
    """The distinct codes of one set, as a single ``code`` column."""
    return table.where(F.col("codeset") == name).select("code").distinct()


def write_codeset_table(table: DataFrame, path: str) -> None:
    """Write the code table as Parquet, replacing an earlier one."""
    table.write.mode("overwrite").parquet(path)
