"""Threads: questions joined to their answers.

Most results here count (question row, answer row) pairs. Instead of joining
row to row and counting afterwards, both sides are counted per key first and
the counts multiplied: the join then sees one row per key on each side, so a
question that draws a third of all answers costs the same as any other, and
no pair is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.parse import DAY_SQL, EPOCH_SQL, OWNER_SQL, post_epoch_seconds, sql

# Thresholds of the activity rules; each is strict ("more than").
GOOD_QUESTION_ANSWERS = 5
PROLIFIC_ANSWERS = 50
PROLIFIC_SCORE = 500
SAME_DAY_ANSWERS = 5


def question_rows_per_id(questions: DataFrame) -> DataFrame:
    """``question_id, q_rows``: how many question rows carry each id."""
    return questions.groupBy(F.col("id").alias("question_id")).agg(
        F.count(F.lit(1)).alias("q_rows")
    )


def answer_rows_per_parent(answers: DataFrame) -> DataFrame:
    """``question_id, a_rows``: how many answer rows point at each parent id."""
    return (
        answers.where(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("question_id"))
        .agg(F.count(F.lit(1)).alias("a_rows"))
    )


def thread_pairs(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``question_id, answers``: number of (question row, answer row) pairs per id.

    Equal to an inner join of the raw rows counted per question id, computed
    from per-key counts.
    """
    return (
        question_rows_per_id(questions)
        .join(answer_rows_per_parent(answers), "question_id")
        .select("question_id", (F.col("q_rows") * F.col("a_rows")).alias("answers"))
    )


def good_questions(
    questions: DataFrame, answers: DataFrame, more_than: int = GOOD_QUESTION_ANSWERS
) -> DataFrame:
    """Questions with more than ``more_than`` answer pairs, sorted by id."""
    return (
        thread_pairs(questions, answers)
        .where(F.col("answers") > more_than)
        .orderBy("question_id")
    )


def good_question_count(
    questions: DataFrame, answers: DataFrame, more_than: int = GOOD_QUESTION_ANSWERS
) -> DataFrame:
    """One row: the number of good questions (0 when none qualify)."""
    return (
        thread_pairs(questions, answers)
        .where(F.col("answers") > more_than)
        .agg(F.count(F.lit(1)).alias("good_questions"))
    )


def thread_answer_counts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Answers per distinct question id, 0 for questions never answered."""
    ids = questions.select(F.col("id").alias("question_id")).distinct()
    return ids.join(answer_rows_per_parent(answers), "question_id", "left").select(
        "question_id", F.coalesce("a_rows", F.lit(0)).alias("answers")
    )


def unanswered_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct question ids that no answer points to."""
    ids = questions.select(F.col("id").alias("question_id")).distinct()
    parents = answers.select(F.col("parent_id").alias("question_id")).distinct()
    return ids.join(parents, "question_id", "left_anti")


def same_day_answer_counts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``user_id, question_id, answers``: same-calendar-day pairs per answerer and question.

    Question rows are counted per (id, day) and answer rows per (parent,
    day, owner); the two count tables join on (question, day), and the
    products are summed per (owner, question). Null owners form one group.
    """
    q = (
        questions.where(F.col("creation_date").isNotNull())
        .groupBy(F.col("id").alias("question_id"), F.col("creation_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("q_rows"))
    )
    a = (
        answers.where(F.col("creation_date").isNotNull() & F.col("parent_id").isNotNull())
        .groupBy(
            F.col("parent_id").alias("question_id"),
            F.col("creation_date").alias("day"),
            F.col("owner_user_id").alias("user_id"),
        )
        .agg(F.count(F.lit(1)).alias("a_rows"))
    )
    return (
        a.join(q, ["question_id", "day"])
        .groupBy("user_id", "question_id")
        .agg(F.sum(F.col("q_rows") * F.col("a_rows")).alias("answers"))
    )


def same_day_answerers(
    questions: DataFrame, answers: DataFrame, more_than: int = SAME_DAY_ANSWERS
) -> DataFrame:
    """Users with more than ``more_than`` answers to one question on the day it was asked."""
    return same_day_answer_counts(questions, answers).where(F.col("answers") > more_than)


def answerers_over_thresholds(
    answers: DataFrame,
    answers_over: int = PROLIFIC_ANSWERS,
    score_over: int = PROLIFIC_SCORE,
) -> DataFrame:
    """``user_id, answers, total_score`` of owners past either bar, unordered.

    Written in Spark SQL over the answers frame (passed as a named relation;
    Spark registers and drops the view). Null owners form one group.
    """
    return answers.sparkSession.sql(
        PROLIFIC_ANSWERERS_SPARK_SQL,
        {"answers_over": answers_over, "score_over": score_over},
        answers=answers,
    )


def prolific_answerers(
    answers: DataFrame,
    answers_over: int = PROLIFIC_ANSWERS,
    score_over: int = PROLIFIC_SCORE,
) -> DataFrame:
    """Answer owners with more than ``answers_over`` answers or a total above ``score_over``.

    Null owners form one group. Sorted by user, nulls first.
    """
    return answerers_over_thresholds(answers, answers_over, score_over).orderBy(
        F.asc_nulls_first("user_id")
    )


# Answer counts and score totals per owner, kept when either passes its bar.
PROLIFIC_ANSWERERS_SPARK_SQL = """
SELECT owner_user_id AS user_id, COUNT(*) AS answers, SUM(score) AS total_score
FROM {answers}
GROUP BY owner_user_id
HAVING answers > :answers_over OR total_score > :score_over
"""


def active_users(questions: DataFrame, answers: DataFrame, distinct: bool = False) -> DataFrame:
    """Prolific answerers plus one row per heavily answered same-day question.

    Null users are removed. By default repeats are kept (a user appears once
    for the first list and once per qualifying question); ``distinct=True``
    gives each user once. Sorted by user.
    """
    prolific = answerers_over_thresholds(answers).select("user_id")
    heavy = same_day_answerers(questions, answers).select("user_id")
    users = prolific.unionByName(heavy).where(F.col("user_id").isNotNull())
    if distinct:
        users = users.distinct()
    return users.orderBy("user_id")


def first_answer_delay(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """Seconds from each question to its earliest answer (negative if dated earlier).

    Works on raw tables because it needs the time of day. Both sides are
    reduced to one row per question id before the join.
    """
    asked = (
        raw_questions.select(
            F.col("Id").alias("question_id"), post_epoch_seconds("CreationDate").alias("t")
        )
        .where(F.col("t").isNotNull())
        .groupBy("question_id")
        .agg(F.min("t").alias("asked"))
    )
    first = (
        raw_answers.select(
            F.col("ParentId").alias("question_id"), post_epoch_seconds("CreationDate").alias("t")
        )
        .where(F.col("t").isNotNull() & F.col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(F.min("t").alias("first"))
    )
    return asked.join(first, "question_id").select(
        "question_id", (F.col("first") - F.col("asked")).alias("first_answer_seconds")
    )


def answers_before_question(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """Answers dated strictly before the question they answer, one row per pair.

    The output is per pair, so the join cannot be replaced by counts;
    adaptive execution splits the partitions of the hottest questions.
    """
    q = raw_questions.select(
        F.col("Id").alias("question_id"), post_epoch_seconds("CreationDate").alias("q_t")
    ).where(F.col("q_t").isNotNull())
    a = raw_answers.select(
        F.col("Id").alias("answer_id"),
        F.col("ParentId").alias("parent_id"),
        post_epoch_seconds("CreationDate").alias("a_t"),
    ).where(F.col("a_t").isNotNull() & F.col("parent_id").isNotNull())
    pairs = a.join(q, F.col("parent_id") == F.col("question_id"))
    return pairs.where(F.col("a_t") < F.col("q_t")).select(
        "answer_id", "question_id", (F.col("q_t") - F.col("a_t")).alias("seconds_early")
    )


def orphan_answers(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """Answer rows whose parent id is null or names no question; repeats kept.

    Repeated question ids need no de-duplication first: an anti-join only
    asks whether a match exists.
    """
    ids = raw_questions.select(F.col("Id").alias("question_id"))
    a = raw_answers.select(F.col("Id").alias("answer_id"), F.col("ParentId").alias("parent_id"))
    return a.join(ids, F.col("parent_id") == F.col("question_id"), "left_anti")


_OWNER_A = sql(OWNER_SQL, "OwnerUserId")
_DAY_C = sql(DAY_SQL, "CreationDate")
_EPOCH_C = sql(EPOCH_SQL, "CreationDate")

_PAIRS_SQL = """
SELECT q.Id AS question_id, CAST(count(*) AS BIGINT) AS answers
FROM questions q JOIN answers a ON a.ParentId = q.Id
GROUP BY q.Id
"""

GOOD_QUESTIONS_SQL = f"SELECT * FROM ({_PAIRS_SQL}) WHERE answers > 5 ORDER BY question_id"

GOOD_QUESTION_COUNT_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS good_questions FROM ({_PAIRS_SQL}) WHERE answers > 5"
)

THREAD_ANSWER_COUNTS_SQL = """
SELECT q.question_id, CAST(coalesce(a.n, 0) AS BIGINT) AS answers
FROM (SELECT DISTINCT Id AS question_id FROM questions) q
LEFT JOIN (SELECT ParentId, count(*) AS n FROM answers GROUP BY ParentId) a
  ON a.ParentId = q.question_id
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT Id AS question_id FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM answers a WHERE a.ParentId = q.Id)
"""

_SAME_DAY_SQL = f"""
WITH q AS (SELECT Id, {_DAY_C} AS day FROM questions),
a AS (SELECT ParentId, {_OWNER_A} AS owner, {_DAY_C} AS day FROM answers)
SELECT a.owner AS user_id, q.Id AS question_id, CAST(count(*) AS BIGINT) AS answers
FROM q JOIN a ON a.ParentId = q.Id AND a.day = q.day
GROUP BY a.owner, q.Id
"""

SAME_DAY_ANSWER_COUNTS_SQL = _SAME_DAY_SQL

SAME_DAY_ANSWERERS_SQL = f"SELECT * FROM ({_SAME_DAY_SQL}) WHERE answers > 5"

_PROLIFIC_SQL = f"""
SELECT {_OWNER_A} AS user_id, CAST(count(*) AS BIGINT) AS answers,
       CAST(sum(Score) AS BIGINT) AS total_score
FROM answers GROUP BY 1
HAVING count(*) > 50 OR sum(Score) > 500
"""

PROLIFIC_ANSWERERS_SQL = f"SELECT * FROM ({_PROLIFIC_SQL}) ORDER BY user_id NULLS FIRST"

_ACTIVE_SQL = f"""
SELECT user_id FROM ({_PROLIFIC_SQL})
UNION ALL
SELECT user_id FROM ({_SAME_DAY_SQL}) WHERE answers > 5
"""

ACTIVE_USERS_SQL = f"SELECT user_id FROM ({_ACTIVE_SQL}) WHERE user_id IS NOT NULL ORDER BY user_id"

ACTIVE_USERS_DISTINCT_SQL = (
    f"SELECT DISTINCT user_id FROM ({_ACTIVE_SQL}) WHERE user_id IS NOT NULL ORDER BY user_id"
)

FIRST_ANSWER_DELAY_SQL = f"""
WITH q AS (SELECT Id, min({_EPOCH_C}) AS asked FROM questions GROUP BY Id),
a AS (SELECT ParentId, min({_EPOCH_C}) AS first FROM answers GROUP BY ParentId)
SELECT q.Id AS question_id, CAST(a.first - q.asked AS BIGINT) AS first_answer_seconds
FROM q JOIN a ON a.ParentId = q.Id
WHERE q.asked IS NOT NULL AND a.first IS NOT NULL
"""

ANSWERS_BEFORE_QUESTION_SQL = f"""
WITH q AS (SELECT Id, {_EPOCH_C} AS t FROM questions),
a AS (SELECT Id, ParentId, {_EPOCH_C} AS t FROM answers)
SELECT a.Id AS answer_id, q.Id AS question_id, CAST(q.t - a.t AS BIGINT) AS seconds_early
FROM a JOIN q ON a.ParentId = q.Id
WHERE a.t IS NOT NULL AND q.t IS NOT NULL AND a.t < q.t
"""

ORPHAN_ANSWERS_SQL = """
SELECT Id AS answer_id, ParentId AS parent_id FROM answers a
WHERE ParentId IS NULL OR NOT EXISTS (SELECT 1 FROM questions q WHERE q.Id = a.ParentId)
"""
