"""Catalog tables bucketed on the thread key.

Questions are bucketed on ``id`` and answers on ``parent_id`` with the same
bucket count, so joining or grouping them by question id later reads
matching buckets side by side: no shuffle of either table.

An update writes new tables beside the current ones and then names them in the
database's properties, in one step of the catalog. Readers look there, so they
see both old tables or both new ones, also after a stop midway. Tables that
are no longer current stay until the owner drops them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Default bucket count; a cluster wants roughly one bucket per
# 128-256 MB of the larger table.
DEFAULT_BUCKETS = 2

# Properties of the database: the suffix of the current tables' names, and what they were made from.
CURRENT = "threads_version"
SOURCE = "threads_source"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it does not exist, optionally at ``location``."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{clause}")


def save_bucketed(
    df: DataFrame, name: str, key: str, buckets: int, path: str | None = None
) -> None:
    """Save ``df`` as catalog table ``name`` hashed into ``buckets`` on ``key``; replaces it.

    With ``path`` the table's files live there (an external table), so a
    later session whose catalog has forgotten the table still replaces the
    files instead of refusing to write over them.
    """
    writer = df.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def save_bucketed_threads(
    spark: SparkSession,
    questions: DataFrame,
    answers: DataFrame,
    database: str,
    buckets: int = DEFAULT_BUCKETS,
    location: str | None = None,
) -> DataFrame:
    """Save cleaned questions (by ``id``) and answers (by ``parent_id``) as bucketed tables.

    Returns ``table_name, rows`` counted from the saved tables.
    """
    create_database(spark, database, location)
    base = location.rstrip("/") if location else None
    for df, name, key in ((questions, "questions", "id"), (answers, "answers", "parent_id")):
        path = f"{base}/{name}" if base else None
        save_bucketed(df, f"`{database}`.{name}", key, buckets, path)
    _set_property(spark, database, CURRENT, "")
    return saved_table_counts(spark, database)


def saved_table_counts(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, rows`` of the two saved thread tables."""
    counts = [
        table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, table in zip(("questions", "answers"), read_bucketed_threads(spark, database))
    ]
    return counts[0].unionByName(counts[1])


def _property(spark: SparkSession, database: str, name: str) -> str:
    """A property of the database; empty if it is not set."""
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").collect()}
    found = re.search(rf"\({name},([^)]*)\)", described.get("Properties") or "")
    return found[1] if found else ""


def _set_property(spark: SparkSession, database: str, name: str, value: str) -> None:
    spark.sql(f"ALTER DATABASE `{database}` SET DBPROPERTIES ('{name}' = '{value}')")


def current_tables(spark: SparkSession, database: str) -> tuple[str, str]:
    """The qualified names of the current questions and answers tables."""
    version = _property(spark, database, CURRENT)
    return f"`{database}`.questions{version}", f"`{database}`.answers{version}"


def read_bucketed_threads(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame]:
    """The saved questions and answers, read by qualified name."""
    questions, answers = current_tables(spark, database)
    return spark.table(questions), spark.table(answers)


def has_bucketed_threads(spark: SparkSession, database: str, source: str, buckets: int) -> bool:
    """Whether both tables are saved from ``source`` in that many buckets."""
    return (
        spark.catalog.databaseExists(database)
        and _property(spark, database, SOURCE) == _source_key(source)
        and all(spark.catalog.tableExists(t) and bucket_count(spark, t) == buckets for t in current_tables(spark, database))
    )


def name_source(spark: SparkSession, database: str, source: str) -> None:
    """Note what the saved tables were made from."""
    _set_property(spark, database, SOURCE, _source_key(source))


def _source_key(source: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/")).hex


def bucket_count(spark: SparkSession, table: str) -> int:
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return int(described.get("Num Buckets") or 0)


def _replaced(saved: DataFrame, batch: DataFrame) -> DataFrame:
    """The saved rows whose id is not in the batch, and all rows of the batch."""
    ids = batch.select(F.col("id").alias("__id")).distinct()
    kept = saved.join(ids, F.col("id").eqNullSafe(F.col("__id")), "left_anti")
    return kept.unionByName(batch.select(*saved.columns))


def update_saved_threads(
    spark: SparkSession,
    questions: DataFrame,
    answers: DataFrame,
    database: str,
    location: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of cleaned posts to the saved tables; returns the new ones.

    Saved rows whose id occurs in the batch go, all rows of the batch come in
    and other rows stay, so applying a batch twice changes nothing. The new
    tables have as many buckets as the old ones.
    """
    version = f"_{uuid.uuid4().hex[:12]}"
    old = current_tables(spark, database)
    batches = (("questions", questions, "id"), ("answers", answers, "parent_id"))
    for table, (name, batch, key) in zip(old, batches):
        buckets = bucket_count(spark, table)
        new = _replaced(spark.table(table), batch).repartition(buckets, key)
        path = f"{location.rstrip('/')}/{name}{version}" if location else None
        save_bucketed(new, f"`{database}`.{name}{version}", key, buckets, path)
    _set_property(spark, database, CURRENT, version)
    return read_bucketed_threads(spark, database)


SAVE_BUCKETED_THREADS_SQL = """
SELECT 'questions' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM questions
UNION ALL
SELECT 'answers', CAST(count(*) AS BIGINT) FROM answers
"""
