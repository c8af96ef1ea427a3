"""The corpus pipeline: from raw documents to packed training sequences.

Stages keep the columns of their input, but for the last, and work on any others beside doc_id and text. A null
text is empty, so the rules reject it. Rows that repeat a doc_id and text count once from the near duplicates
on; documents without a doc_id can't be grouped and stay. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.llm import jobs, near_duplicates, quality_classifier, quality_rules
from bondtape.llm.scratch import saved
from bondtape.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.train(docs, read_table(spark, root, "labels"))
    return quality_classifier.with_scores(docs, model, "quality_score").where("quality_score >= 0.5").drop("quality_score")


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail."""
    kept = docs.where(quality_rules.verdict(F.col("text"))["kept"]).withColumn("text", quality_rules.clean_lines(F.col("text")))
    return kept.withColumn("n_chars", F.length("text"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates; documents without an id stay."""
    copies = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens, placed in sequences."""
    return jobs.packed_documents(spark, root, docs)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", clean_documents),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents in ``root``; each stage reads what the one before wrote."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
