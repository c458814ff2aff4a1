"""Licence texts recognised by their canonical digest.

A text is brought to a canonical form (case, punctuation, line breaks, copyright lines and
equivalent spellings do not count), digested, and its digest looked up among those of known
licences. Everything is a Column expression, so the scan needs no Python on the executors.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators.sizing import broadcast_if_bounded

#: Spellings that licence matching treats alike, each with the one kept.
EQUIVALENT = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisations": "capitalizations",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "non commercial": "noncommercial",
    "offence": "offense",
    "optimise": "optimize",
    "organisation": "organization",
    "organise": "organize",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "realise": "realize",
    "recognise": "recognize",
    "signalling": "signaling",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

#: Usual one-line notices, which some texts consist of.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}

#: How the texts of licences go on after a copyright notice on the same line.
GRANTS = (
    "permission is hereby", "permission to use", "redistribution and use", "licensed under", "released under",
    "everyone is permitted", "this program is", "this library is", "this software is", "this file is",
)
#: A copyright notice at the beginning of a line, up to the line's end or to a grant.
NOTICE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:copyright[ \t]*+(?:\(c\)|©|[0-9]{4}|[<\[]|by\b)|\(c\)[ \t]*+[0-9<\[]|©|all rights reserved)"
    rf"[^\n]*?(?=$|\b(?:{'|'.join(GRANTS)})\b)"
)


def plain_lines(text: Column) -> Column:
    """Lower-case words one blank apart, line by line, without copyright notices."""
    lines = F.regexp_replace(F.lower(F.regexp_replace(text, r"\r\n?", "\n")), NOTICE, "")
    return F.regexp_replace(lines, r"[^\p{L}\p{N}\n]++", " ")


def in_one_line(words: Column) -> Column:
    return F.trim(F.regexp_replace(words, r"\s++", " "))


def respelt(words: Column) -> Column:
    """The words with one spelling for each; most texts hold none to change and pass as they are."""
    out = words
    for old, new in EQUIVALENT.items():
        out = F.regexp_replace(out, rf"\b{old}\b", new)
    return F.when(words.rlike(rf"\b(?:{'|'.join(EQUIVALENT)})\b"), out).otherwise(words)


def digest_of(words: Column) -> Column:
    return F.when(words != "", F.sha2(words.cast("binary"), 256))


def with_digest(texts: DataFrame) -> DataFrame:
    """``texts`` with ``digest``, the SHA-256 of the canonical ``text``: null if it has no letter or digit.

    Each step is a column of its own, so Spark computes it once for the several uses it has.
    """
    steps = texts.withColumn("_plain", in_one_line(plain_lines(F.col("text")))).withColumn("_words", respelt(F.col("_plain")))
    return steps.withColumn("digest", digest_of(F.col("_words"))).drop("_plain", "_words")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The packaged licence texts and notices: license_id, text."""
    texts = [(f.name.removesuffix(".txt"), f.read_text()) for f in (files(__package__) / "license_texts").iterdir()]
    return spark.createDataFrame(sorted(texts) + [(name, text) for text, name in NOTICES.items()], "license_id string, text string")


def match_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with ``digest`` and ``license_id``: the licence in ``known`` (license_id, text) that the whole ``text`` is.

    ``license_id`` is null for other texts. If licences share a canonical text, the first id is
    given. Repeated rows are kept as they are, and columns of these two names are replaced.
    """
    digests = with_digest(known).where("digest is not null").groupBy(F.col("digest").alias("known_digest"))
    digests = digests.agg(F.min("license_id").alias("license_id"))
    marked = with_digest(docs.drop("license_id"))
    found = marked.join(broadcast_if_bounded(digests), marked["digest"] == digests["known_digest"], "left")
    return found.drop("known_digest")


def notices_in(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license_ids): the licences that a paragraph or a line of a document is, each a text of its own.

    Documents without one have no row, nor have rows without doc_id. Only stretches as long as
    some known text are digested, which loses none.
    """
    digests = with_digest(known).where("digest is not null")
    sizes = digests.select(F.length(respelt(in_one_line(plain_lines(F.col("text"))))).alias("n")).distinct().collect()
    steps = docs.where("doc_id is not null").select("doc_id", plain_lines(F.col("text")).alias("_plain")).withColumn("_lines", respelt(F.col("_plain")))
    lines = F.transform(F.split("_lines", "\n"), lambda line: F.trim(line))
    # Without an empty line, the whole text is the only paragraph.
    paragraphs = F.when(F.col("_lines").rlike(r"\n *\n"), F.transform(F.split("_lines", r"\n(?: *\n)+"), in_one_line))
    parts = F.concat(lines, F.coalesce(paragraphs, F.array(in_one_line(F.col("_lines")))))
    fitting = F.filter(parts, lambda words: F.length(words).isin([r["n"] for r in sizes]))
    texts = steps.select("doc_id", F.explode(F.array_distinct(fitting)).alias("words"))
    found = texts.withColumn("digest", digest_of(F.col("words")))
    ids = digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    return found.join(broadcast_if_bounded(ids), "digest").groupBy("doc_id").agg(F.array_sort(F.collect_set("license_id")).alias("license_ids"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's canonical digest, the licence it is, if any, and those that paragraphs or lines of it are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    known = known_licenses(spark)
    whole = match_licenses(docs, known).select("doc_id", "digest", "license_id")
    return whole.join(notices_in(docs, known), "doc_id", "left").select(
        "doc_id", "digest", "license_id", F.coalesce("license_ids", F.array().cast("array<string>")).alias("license_ids")
    )
