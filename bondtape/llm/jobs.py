"""Queries over a folder of stored tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondtape.llm import (
    hard_negatives, language_model, near_duplicates, nearest, packing, prefix_encoding, quality_classifier, quality_rules,
    source_divergence, token_counts, token_files, url_filter,
)
from bondtape.llm.pieces import BYTE_LEVEL_SPLIT
from bondtape.llm.scratch import new_path
from bondtape.sources.tables import read_table


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    model = url_filter.fit(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read_table(spark, root, "pages"), url_filter.RULES, model)


def packed_documents(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """All documents, each closed by token 1, packed into sequences of at most 4,096 tokens."""
    docs = read_table(spark, root, "documents") if docs is None else docs
    pieces = packing.token_pieces(docs, _vocabulary("word_bpe_49k.json"), end_id=1, size=4096)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), size=4096)


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    texts = prefix_encoding.encode_texts(read_table(spark, root, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"), BYTE_LEVEL_SPLIT)
    return texts.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return quality_rules.judged(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "rules.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, from labels of two thirds of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_classifier.train(docs, read_table(spark, root, "labels").where(~held_out))
    scores = quality_classifier.with_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities of every document under a model that learns from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = language_model.train(docs.where(~held_out))
    scores = language_model.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Position, length and checksum of every document's tokens, each closed by token 2, as read back from their files."""
    path = new_path(spark)
    token_files.write_token_ids(read_table(spark, root, "documents"), _vocabulary("word_bpe_49k.json"), 2, path)
    return token_files.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the terms that mark each source."""
    return source_divergence.source_divergence(read_table(spark, root, "documents"))


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Three hard negatives for each of five positives of every fiftieth vector.

    Every seventh vector counts under the next label, as if mislabelled, so that some near rows are negatives.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_table(spark, root, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)
