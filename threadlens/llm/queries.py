"""The operators of this subpackage over a folder of Parquet tables.

Each function takes ``(spark, folder)``, reads whole tables and returns the
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    license_scan,
    mixing,
    page_text,
    phrase_fingerprint,
    repeated_passages,
    simhash,
    token_alignment,
    toxicity,
    url_filter,
)
from threadlens.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def vocabulary_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them, per document."""
    return byte_bpe.round_trip(read(spark, folder, "documents"), vocabulary_path()).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    net = language_id.learn_languages(docs.where(F.coalesce(_fold(4), F.lit(2)) != 2))
    # The fold is computed from the id alone, after the prediction.
    return language_id.identify_languages(docs, net).withColumnRenamed("id", "doc_id").select(
        "doc_id",
        F.coalesce(_fold(4) == 2, F.lit(True)).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "shares",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of the labels."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(_fold(5) != 0)
    model = toxicity.learn_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id",
        F.coalesce(_fold(5) == 0, F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the training mix shows, how often and in which order."""
    docs = read(spark, folder, "documents")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix_pass", "mix_block", "mix_place")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one has in runs of 13 or more, and what is left."""
    found = repeated_passages.remove_repeated_passages(read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint against those of an edited copy and of the next document."""
    return phrase_fingerprint.edited_likeness(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document."""
    return license_scan.scan_licenses(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return exact_dedup.mark_copies(read(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by URL rules and the decisions on its aliases."""
    return url_filter.judge_urls(read(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def token_alignment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    found = token_alignment.align_tokenizers(
        read(spark, folder, "documents"), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    )
    return found.documents.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return page_text.extract_text(read(spark, folder, "pages")).withColumnRenamed("id", "page_id")
