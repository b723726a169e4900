"""Exact duplicates: groups of documents with the same text.

Equal texts are combined in three stages, each of which compares the texts
themselves beside their digest: within a task, within a salted digest group,
and over the salts of a digest. A text with any number of copies therefore
sends one row per task into the first shuffle and one per salt into the
second.

Null texts count as empty. Empty and very long texts are compared like any
other. Rows with the same id and text are copies of one document. An empty
table gives an empty result, and columns beside those named are ignored or,
in ``drop_copies``, kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32


def _content(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS
) -> DataFrame:
    """One row per distinct text: ``digest, content, keep_id, group_size``.

    ``keep_id`` is the largest id of the group.
    """
    rows = docs.select(F.col(id_column).alias("id"), _content(text_column).alias("content")).select(
        "id", "content", F.sha2("content", 256).alias("digest")
    )
    # One salt per task: what a task has combined stays one row.
    salted = rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
    within_salt = salted.groupBy("digest", "content", "salt").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return within_salt.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def mark_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS
) -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, digest``.

    A row finds its group by SHA-256 digest, 64-bit hash and length of its
    text, so the texts are not shuffled again.
    """
    key = lambda text: (F.xxhash64(text).alias("hash"), F.length(text).alias("length"))
    content = _content(text_column)
    rows = docs.select(F.col(id_column).alias("id"), F.sha2(content, 256).alias("digest"), *key(content))
    groups = duplicate_groups(docs, id_column, text_column, salts).select(
        "digest", *key(F.col("content")), "keep_id", "group_size"
    )
    return rows.join(groups, ["digest", "hash", "length"]).select(
        "id",
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def drop_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = SALTS
) -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts, the row with the largest id.

    Whole rows travel with their text through the three stages, so exactly
    one row stays even where a row is repeated. A kept null text stays null
    if its row had it so.
    """
    columns = docs.columns
    packed = docs.select(
        _content(text_column).alias("content"),
        F.col(id_column).alias("id"),
        F.struct(*[F.col(c) for c in columns if c != text_column], F.col(text_column).isNull().alias("__null")).alias("rest"),
    ).withColumns({"digest": F.sha2("content", 256), "salt": F.pmod(F.spark_partition_id(), F.lit(salts))})
    # max_by skips null orderings, so a group with null ids only needs any_value.
    best = lambda: F.coalesce(F.max_by("rest", "id"), F.first("rest")).alias("rest")
    within_salt = packed.groupBy("digest", "content", "salt").agg(best(), F.max("id").alias("id"))
    kept = within_salt.groupBy("digest", "content").agg(best())
    text = F.when(~F.col("rest.__null"), F.col("content")).cast(docs.schema[text_column].dataType)
    return kept.select(*[text.alias(c) if c == text_column else F.col(f"rest.`{c}`").alias(c) for c in columns])
