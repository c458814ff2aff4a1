"""Codes that a code set lacks, found by the set's own search terms in the records' text."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.sizing import broadcast_side


def mentions_any(text: Column | str, terms: Iterable[str]) -> Column:
    """The text holds at least one of the terms anywhere, whatever its case.

    ``*`` in a term stands for any run of characters other than blanks, even none. All terms
    are one expression, so the text is searched once. A null text, and no terms, give false.
    """
    c = F.col(text) if isinstance(text, str) else text
    patterns = [r"\S*".join(map(re.escape, term.split("*"))) for term in sorted(set(terms))]
    return F.coalesce(c.rlike(f"(?iu)(?:{'|'.join(patterns)})"), F.lit(False)) if patterns else F.lit(False)


def missing_codes(records: DataFrame, terms: DataFrame, codesets: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Codes outside each set whose records its search terms find: codeset, read_code, rubric, rows, patients.

    ``terms`` is the table of :func:`cohortscan.sources.codesets.search_terms`. A record is found
    by a document if its text holds an include term and no exclude term. ``rubric`` is the most
    frequent text among the code's found records, ties to the smallest; repeated records count.

    One search for all documents' terms together drops most records in their scan tasks before
    the documents are told apart. The terms, one row per metadata file, are read on the driver.
    """
    documents = [d for d in terms.collect() if d["include"]]
    dated = records.where(F.col("read_code").isNotNull() & mentions_any("rubric", [t for d in documents for t in d["include"]]))
    sets = F.array(*[
        F.when(mentions_any("rubric", d["include"]) & ~mentions_any("rubric", d["exclude"]), F.lit(d["codeset"])) for d in documents
    ]).cast("array<string>")
    found = dated.select("patid", "read_code", "rubric", F.explode(F.array_distinct(F.array_compact(sets))).alias("codeset"))
    listed = broadcast_side(codesets.select("codeset", F.col("code").alias("read_code")).distinct(), known_rows)
    missing = found.join(listed, ["codeset", "read_code"], "left_anti")

    uses = missing.groupBy("codeset", "read_code", "rubric", "patid").agg(F.count(F.lit(1)).alias("n"))
    texts = uses.groupBy("codeset", "read_code", "rubric").agg(F.sum("n").alias("n"))
    usual = texts.groupBy("codeset", "read_code").agg(
        F.min_by("rubric", F.struct(-F.col("n"), F.col("rubric"))).alias("rubric"), F.sum("n").alias("rows")
    )
    patients = uses.groupBy("codeset", "read_code").agg(F.count_distinct("patid").alias("patients"))
    return usual.join(patients, ["codeset", "read_code"]).select("codeset", "read_code", "rubric", "rows", "patients")
