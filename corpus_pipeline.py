"""From raw documents to piece ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder) and works on all that the one before it kept. ``docs`` has
the columns of ``documents`` (doc_id, text, lang, source, n_chars), and so has what every stage but
the last returns; further columns pass through. ``folder`` holds the tables that stages learn from
or compare with. A document whose doc_id is null is never dropped by a comparison of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm.decontamination import find_benchmark_items
from cohortscan.llm.near_copies import near_copies
from cohortscan.llm.personal_data import fit_field, redact
from cohortscan.llm.pieces import encode, read_vocabulary
from cohortscan.llm.quality import document_statistics, fit_quality, good_rows
from cohortscan.llm.stored import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    trees = fit_quality(document_statistics(docs), spark.read.parquet(f"{folder}/labels.parquet"))
    return good_rows(docs, trees)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest doc_id, and one row of it if rows repeat."""
    copies = stored(near_copies(docs).where("not kept").select("doc_id"), "copies")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(repeated, "repeated")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(stored(found.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of personal data in place of each finding."""
    return redact(docs, fit_field(docs)).withColumn("n_chars", F.length("text").cast("long"))


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The best segmentations of every document in place of its text."""
    return encode(docs, read_vocabulary()).drop("text", "n_chars", "restored")


STAGES = [
    ("quality", good_documents),
    ("near copies", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("pieces", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
