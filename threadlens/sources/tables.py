"""Reading the forum tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table. Reads use the declared raw
schemas, so no inference pass runs and only the columns a job selects are
read from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.schema import RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "answers")


def read_tracked_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracked_hosts")


def read_tracked_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracked_users")


def read_score_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_periods")


def read_collection(
    spark: SparkSession, fmt: str, schema, options: dict[str, str] | None = None
) -> DataFrame:
    """Read a document collection through any Spark data source.

    ``fmt`` and ``options`` name the connector and its settings (for a
    document database: the connector's format name, connection URI and
    collection). The declared raw schema replaces the connector's sampling
    inference, so every field arrives as the raw type the cleaning expects.
    """
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load()
