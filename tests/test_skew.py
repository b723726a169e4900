"""Joins in which one question draws a third of all answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from threadlens.operators import threads

# Lets Spark split partitions of a few kilobytes, as it does large ones by default.
SMALL_PARTITIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def posts(spark):
    before = {key: spark.conf.get(key, None) for key in SMALL_PARTITIONS}
    for key, value in SMALL_PARTITIONS.items():
        spark.conf.set(key, value)
    questions = spark.range(1, 451).select(F.col("id").alias("Id"), F.lit("2010-01-02T00:00:00Z").alias("CreationDate"))
    answers = spark.range(0, 30_000, 1, 8).select(
        (F.col("id") + 1000).alias("Id"),
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 500).cast("long").alias("ParentId"),
        F.when(F.col("id") % 2 == 0, "2010-01-01T00:00:00Z").otherwise("2010-01-03T00:00:00Z").alias("CreationDate"),
    )
    yield questions, answers
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def parent(i):
    return 7 if i % 3 == 0 else i % 500


def test_hot_question_is_split_and_complete(posts):
    early = threads.answers_before_question(*posts)
    found = sorted((r.answer_id, r.question_id) for r in early.collect())
    assert found == [(i + 1000, parent(i)) for i in range(0, 30_000, 2) if 1 <= parent(i) <= 450]
    assert "skew=true" in early._jdf.queryExecution().executedPlan().toString()


def test_orphans_beside_a_hot_question(posts):
    found = sorted(r.answer_id for r in threads.orphan_answers(*posts).collect())
    assert found == [i + 1000 for i in range(30_000) if not 1 <= parent(i) <= 450]
