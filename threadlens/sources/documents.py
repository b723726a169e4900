"""Collections stored as one JSON document per line.

A document database export writes each post as a JSON object whose keys are
the column names, leaving out null fields. Reading with a declared schema
skips inference and gives every missing key a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS

#: Column that holds the text of a damaged line while a collection is read.
DAMAGED = "__damaged"

VERSION = StructType([f for f in RAW_QUESTIONS if f.name != "Id"])
ANSWER = StructType([f for f in RAW_ANSWERS if f.name != "ParentId"])

#: A question with all its answers.
THREAD = StructType(
    [
        StructField("question_id", LongType()),
        StructField("versions", ArrayType(VERSION)),
        StructField("answers", ArrayType(ANSWER)),
    ]
)


def export_documents(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write one JSON object per row and line, null fields left out.

    An existing ``path`` is an error unless ``replace`` is set.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON-lines documents with a declared schema; a damaged line is an error."""
    return (
        spark.read.schema(schema)
        .option("multiLine", "false")
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_sound_documents(spark: SparkSession, path: str, schema: StructType, damaged: str) -> DataFrame:
    """Read JSON-lines documents and set damaged ones aside.

    A line is damaged if it is no complete JSON object or if a field is not of
    its declared type. Such lines are left out of the result and written as
    text to the folder ``damaged``, which must not exist yet.
    """
    marked = StructType([*schema.fields, StructField(DAMAGED, StringType())])
    # Parsed from the text, every field is checked, also those that a job doesn't read.
    parsed = F.from_json("value", marked, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED})
    lines = spark.read.text(path).where(F.trim("value") != "").select("value", parsed.alias("document"))
    sound = F.col("document").isNotNull() & F.col(f"document.{DAMAGED}").isNull()
    lines.where(~sound).select("value").write.parquet(damaged)
    return lines.where(sound).select(*[f"document.{name}" for name in schema.names])


def read_damaged(spark: SparkSession, damaged: str) -> DataFrame:
    """``value``: the text of the documents set aside."""
    return spark.read.schema("value string").parquet(damaged)


def nest_threads(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """One row per question id, as in ``THREAD``: its distinct versions and distinct answers.

    Both lists are sorted by their fields, nulls first; a question without
    answers has an empty list. Answers to no question are set aside before
    answers are brought together, so only real threads must fit in memory, one
    at a time.
    """
    listed = lambda schema: F.sort_array(F.collect_set(F.struct(*schema.names)))
    versions = raw_questions.where(F.col("Id").isNotNull()).groupBy(F.col("Id").alias("question_id")).agg(listed(VERSION).alias("versions"))
    ids = raw_questions.select(F.col("Id").alias("question_id")).distinct()
    answers = (
        raw_answers.withColumnRenamed("ParentId", "question_id")
        .join(ids, "question_id", "left_semi")
        .groupBy("question_id")
        .agg(listed(ANSWER).alias("answers"))
    )
    none = F.array().cast(ArrayType(ANSWER))
    return versions.join(answers, "question_id", "left").select("question_id", "versions", F.coalesce("answers", none).alias("answers"))
