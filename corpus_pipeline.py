"""From raw documents to token ids: the corpus pipeline.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run``
writes every stage's result to the shared folder and reads it back for the
next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm import byte_bpe, exact_dedup, language_id, mixing, simhash
from threadlens.llm.queries import read, vocabulary_path
from threadlens.llm.storage import settled


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told, by a network trained on the labelled ones."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of sources shows them."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, tokens`` of each document shown."""
    return byte_bpe.encode_documents(docs, vocabulary_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
