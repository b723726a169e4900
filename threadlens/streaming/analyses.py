"""Streaming versions of the main analyses.

Each analysis has two halves. The ``*_counters`` function turns raw post
streams into a streaming aggregation of per-key counters; it runs
continuously (or once per schedule with ``availableNow``) through
``changelog.start_changelog``. The matching ``*_result`` function reads the
change log as a batch and finishes the analysis: the thresholds and the
products of counters are applied to the current counter values, so the
result always equals the batch analysis over every row received so far,
whatever order the rows arrived in and however late.

Pair counts need no stream-stream join: a question's pairs are the product
of how many rows carry its id and how many answers point at it, and both
are plain counters. State holds one row per key, never the posts.

``watermarked_daily_score`` is the bounded-state variant: days close once
the event-time watermark passes them and rows later than the allowance are
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from threadlens.functions.parse import EPOCH_SQL, owner_id, post_day, post_epoch_seconds, sql
from threadlens.functions.text import language_terms, link_hosts
from threadlens.operators.threads import (
    GOOD_QUESTION_ANSWERS,
    PROLIFIC_ANSWERS,
    PROLIFIC_SCORE,
    SAME_DAY_ANSWERS,
)
from threadlens.streaming.changelog import latest

DAILY_SCORE = StructType(
    [
        StructField("owner_user_id", LongType()),
        StructField("day", DateType()),
        StructField("total_score", LongType()),
    ]
)
TERM_COUNTS = StructType([StructField("term", StringType()), StructField("mentions", LongType())])
HOST_COUNTS = StructType([StructField("host", StringType()), StructField("links", LongType())])
ANSWERER_COUNTS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("answers", LongType()),
        StructField("total_score", LongType()),
    ]
)
THREAD_COUNTS = StructType(
    [
        StructField("question_id", LongType()),
        StructField("q_rows", LongType()),
        StructField("a_rows", LongType()),
    ]
)
THREAD_TIMES = StructType(
    [
        StructField("question_id", LongType()),
        StructField("asked", LongType()),
        StructField("first", LongType()),
        StructField("latest", LongType()),
    ]
)
DAILY_KEYS = ["owner_user_id", "day"]
TERM_KEYS = ["term"]
HOST_KEYS = ["host"]
ANSWERER_KEYS = ["user_id"]
THREAD_KEYS = ["question_id"]
SAME_DAY_KEYS = ["question_id", "day", "kind", "user_id"]

SAME_DAY_COUNTS = StructType(
    [
        StructField("question_id", LongType()),
        StructField("day", DateType()),
        StructField("kind", StringType()),
        StructField("user_id", LongType()),
        StructField("n", LongType()),
    ]
)


def _posts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    cols = [
        owner_id("OwnerUserId").alias("owner_user_id"),
        post_day("CreationDate").alias("day"),
        F.col("Score").alias("score"),
    ]
    return questions.select(*cols).unionByName(answers.select(*cols))


# Daily user score


def daily_score_counters(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Running score per (owner, day) over raw question and answer streams."""
    return (
        _posts(questions, answers)
        .where(F.col("day").isNotNull())
        .groupBy("owner_user_id", "day")
        .agg(F.sum("score").alias("total_score"))
    )


def daily_score_result(spark: SparkSession, log: str) -> DataFrame:
    """The daily user score so far, sorted by day then owner (nulls first)."""
    return latest(spark, log, DAILY_SCORE, DAILY_KEYS).orderBy(
        F.asc("day"), F.asc_nulls_first("owner_user_id")
    )


# Language mentions and linked hosts


def term_counters(questions: DataFrame) -> DataFrame:
    """Running mention count per language over a raw question stream."""
    return (
        questions.select(F.explode(language_terms("Body")).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def term_result(spark: SparkSession, log: str) -> DataFrame:
    return latest(spark, log, TERM_COUNTS, TERM_KEYS)


def host_counters(questions: DataFrame) -> DataFrame:
    """Running link count per host over a raw question stream."""
    return (
        questions.select(F.explode(link_hosts("Body")).alias("host"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def host_result(spark: SparkSession, log: str) -> DataFrame:
    return latest(spark, log, HOST_COUNTS, HOST_KEYS).orderBy(F.desc("links"), F.asc("host"))


def tracked_host_result(spark: SparkSession, log: str, tracked_hosts: DataFrame) -> DataFrame:
    """The current link counts of the hosts an analyst tracks.

    The stream counts every host, so the list can change without a restart.
    """
    return host_result(spark, log).join(tracked_hosts, "host", "left_semi")


# Prolific answerers


def answerer_counters(answers: DataFrame) -> DataFrame:
    """Running answer count and score total per answer owner (null owners grouped)."""
    return answers.groupBy(owner_id("OwnerUserId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("answers"), F.sum("Score").alias("total_score")
    )


def prolific_result(spark: SparkSession, log: str) -> DataFrame:
    return (
        latest(spark, log, ANSWERER_COUNTS, ANSWERER_KEYS)
        .where((F.col("answers") > PROLIFIC_ANSWERS) | (F.col("total_score") > PROLIFIC_SCORE))
        .orderBy(F.asc_nulls_first("user_id"))
    )


# Good questions


def thread_counters(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Running question-row and answer-row counts per question id.

    Answers that arrive before their question simply start the id's answer
    counter; the pairs appear once the question arrives.
    """
    q = questions.select(
        F.col("Id").alias("question_id"), F.lit(1).alias("q"), F.lit(0).alias("a")
    )
    a = answers.where(F.col("ParentId").isNotNull()).select(
        F.col("ParentId").alias("question_id"), F.lit(0).alias("q"), F.lit(1).alias("a")
    )
    return (
        q.unionByName(a)
        .groupBy("question_id")
        .agg(F.sum("q").cast("bigint").alias("q_rows"), F.sum("a").cast("bigint").alias("a_rows"))
    )


def good_questions_result(
    spark: SparkSession, log: str, more_than: int = GOOD_QUESTION_ANSWERS
) -> DataFrame:
    counts = latest(spark, log, THREAD_COUNTS, THREAD_KEYS)
    return (
        counts.select("question_id", (F.col("q_rows") * F.col("a_rows")).alias("answers"))
        .where(F.col("answers") > more_than)
        .orderBy("question_id")
    )


# Overdue questions

#: Seconds within which a question should have an answer.
ANSWER_ALLOWANCE = 86_400


def thread_times(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Running earliest question and answer time per question id, in epoch seconds.

    The latest time of all posts is kept beside them, under the id null.
    """
    none = F.lit(None).cast("bigint")
    times = []
    for posts, key, asked in ((questions, "Id", True), (answers, "ParentId", False)):
        at = post_epoch_seconds("CreationDate")
        own = F.struct(
            F.col(key).alias("question_id"),
            (at if asked else none).alias("asked"),
            (none if asked else at).alias("first"),
            none.alias("latest"),
        )
        clock = F.struct(none.alias("question_id"), none.alias("asked"), none.alias("first"), at.alias("latest"))
        rows = F.explode(F.when(F.col(key).isNull(), F.array(clock)).otherwise(F.array(own, clock)))
        times.append(posts.where(at.isNotNull()).select(rows.alias("row")).select("row.*"))
    return times[0].unionByName(times[1]).groupBy("question_id").agg(
        F.min("asked").alias("asked"), F.min("first").alias("first"), F.max("latest").alias("latest")
    )


def overdue_result(spark: SparkSession, log: str, allowance: int = ANSWER_ALLOWANCE) -> DataFrame:
    """``question_id, waited_seconds`` of questions without an answer within ``allowance`` seconds.

    Time is that of the latest post so far. ``waited_seconds`` is the time to
    the first answer, null if there is none yet.
    """
    times = latest(spark, log, THREAD_TIMES, THREAD_KEYS)
    now = times.where(F.col("question_id").isNull()).agg(F.max("latest")).first()[0]
    waited = F.col("first") - F.col("asked")
    return times.where(
        F.col("question_id").isNotNull()
        & (F.lit(now).cast("bigint") - F.col("asked") > allowance)
        & (waited.isNull() | (waited > allowance))
    ).select("question_id", waited.alias("waited_seconds"))


OVERDUE_QUESTIONS_SQL = f"""
WITH q AS (SELECT Id, min({sql(EPOCH_SQL, 'CreationDate')}) AS asked FROM questions GROUP BY Id),
a AS (SELECT ParentId, min({sql(EPOCH_SQL, 'CreationDate')}) AS first FROM answers GROUP BY ParentId),
t AS (
  SELECT max(s) AS now FROM (
    SELECT {sql(EPOCH_SQL, 'CreationDate')} AS s FROM questions
    UNION ALL SELECT {sql(EPOCH_SQL, 'CreationDate')} FROM answers
  )
)
SELECT q.Id AS question_id, CAST(a.first - q.asked AS BIGINT) AS waited_seconds
FROM q CROSS JOIN t LEFT JOIN a ON a.ParentId = q.Id
WHERE q.Id IS NOT NULL AND now - asked > {ANSWER_ALLOWANCE} AND (first IS NULL OR first - asked > {ANSWER_ALLOWANCE})
"""


# Same-day answerers


def same_day_counters(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Running counts of question rows per (id, day) and answer rows per (id, day, owner)."""
    q = questions.select(
        F.col("Id").alias("question_id"),
        post_day("CreationDate").alias("day"),
        F.lit("q").alias("kind"),
        F.lit(None).cast("bigint").alias("user_id"),
    )
    a = answers.select(
        F.col("ParentId").alias("question_id"),
        post_day("CreationDate").alias("day"),
        F.lit("a").alias("kind"),
        owner_id("OwnerUserId").alias("user_id"),
    )
    return (
        q.unionByName(a)
        .where(F.col("day").isNotNull() & F.col("question_id").isNotNull())
        .groupBy("question_id", "day", "kind", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def same_day_result(spark: SparkSession, log: str, more_than: int = SAME_DAY_ANSWERS) -> DataFrame:
    counts = latest(spark, log, SAME_DAY_COUNTS, SAME_DAY_KEYS)
    q = counts.where(F.col("kind") == "q").select("question_id", "day", F.col("n").alias("qn"))
    a = counts.where(F.col("kind") == "a").select(
        "question_id", "day", "user_id", F.col("n").alias("an")
    )
    return (
        a.join(q, ["question_id", "day"])
        .groupBy("user_id", "question_id")
        .agg(F.sum(F.col("qn") * F.col("an")).alias("answers"))
        .where(F.col("answers") > more_than)
    )


# Bounded state


def watermarked_daily_score(
    questions: DataFrame, answers: DataFrame, lateness: str = "2 days"
) -> DataFrame:
    """Daily user score that closes each UTC day once the watermark passes it.

    The event time is the post's creation instant. A day is emitted once,
    final, when no row within ``lateness`` of it can still arrive; rows
    older than the watermark are dropped and state holds only open days.
    """
    cols = [
        owner_id("OwnerUserId").alias("owner_user_id"),
        F.timestamp_seconds(post_epoch_seconds("CreationDate")).alias("at"),
        F.col("Score").alias("score"),
    ]
    posts = questions.select(*cols).unionByName(answers.select(*cols))
    return (
        posts.where(F.col("at").isNotNull())
        .withWatermark("at", lateness)
        .groupBy(F.window("at", "1 day"), "owner_user_id")
        .agg(F.sum("score").alias("total_score"))
        .select(
            "owner_user_id",
            F.date_from_unix_date(
                F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")
            ).alias("day"),
            "total_score",
        )
    )
