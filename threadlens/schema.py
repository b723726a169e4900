"""Declared schemas of the raw and cleaned tables.

Raw tables come from a bulk import of delimited files: ids and scores are
integers and every other field is text, with ``NA`` standing for missing.
Declaring the schema avoids inference passes and keeps column pruning exact.
"""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

RAW_QUESTIONS = StructType(
    [
        StructField("Id", LongType()),
        StructField("OwnerUserId", StringType()),
        StructField("CreationDate", StringType()),
        StructField("ClosedDate", StringType()),
        StructField("Score", LongType()),
        StructField("Title", StringType()),
        StructField("Body", StringType()),
    ]
)

RAW_ANSWERS = StructType(
    [
        StructField("Id", LongType()),
        StructField("OwnerUserId", StringType()),
        StructField("CreationDate", StringType()),
        StructField("ParentId", LongType()),
        StructField("Score", LongType()),
        StructField("Body", StringType()),
    ]
)

TRACKED_HOSTS = StructType(
    [StructField("host", StringType()), StructField("note", StringType())]
)

TRACKED_USERS = StructType(
    [StructField("user_id", LongType()), StructField("note", StringType())]
)

SCORE_PERIODS = StructType(
    [
        StructField("period_name", StringType()),
        StructField("start_text", StringType()),
        StructField("end_text", StringType()),
    ]
)

QUESTIONS = StructType(
    [
        StructField("id", LongType()),
        StructField("owner_user_id", LongType()),
        StructField("creation_date", DateType()),
        StructField("closed_date", DateType()),
        StructField("score", LongType()),
        StructField("title", StringType()),
        StructField("body", StringType()),
    ]
)

ANSWERS = StructType(
    [
        StructField("id", LongType()),
        StructField("owner_user_id", LongType()),
        StructField("creation_date", DateType()),
        StructField("parent_id", LongType()),
        StructField("score", LongType()),
        StructField("body", StringType()),
    ]
)

RAW_SCHEMAS = {
    "questions": RAW_QUESTIONS,
    "answers": RAW_ANSWERS,
    "tracked_hosts": TRACKED_HOSTS,
    "tracked_users": TRACKED_USERS,
    "score_periods": SCORE_PERIODS,
}
