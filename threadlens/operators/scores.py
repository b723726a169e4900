"""User scores over time, over date ranges and over named periods.

Posts are questions and answers stacked on three shared columns. Every total
is one hash aggregation with a partial (map-side) step, so a very active user
or the null owner costs one row per task before the shuffle, not one row per
post.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.parse import (
    DAY_FIRST_SQL,
    DAY_SQL,
    OWNER_SQL,
    day_first_date,
    parse_day_first,
    sql,
)

# Default range of the range-score job, day first, both ends included.
DEFAULT_RANGE_START = "01-01-2008"
DEFAULT_RANGE_END = "01-01-2009"


def posts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Questions and answers stacked as ``owner_user_id, day, score``; repeats kept."""
    cols = [
        F.col("owner_user_id"),
        F.col("creation_date").alias("day"),
        F.col("score"),
    ]
    return questions.select(*cols).unionByName(answers.select(*cols))


def _by_day_then_owner(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc("day"), F.asc_nulls_first("owner_user_id"))


def daily_totals(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``owner_user_id, day, total_score`` per owner and day of posting (unordered).

    Posts with no readable date are dropped; null owners form one group per
    day; the total skips null scores and is null when all are null.
    """
    return (
        posts(questions, answers)
        .where(F.col("day").isNotNull())
        .groupBy("owner_user_id", "day")
        .agg(F.sum("score").alias("total_score"))
    )


def daily_user_score(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Daily question-and-answer score per user, sorted by day then user (nulls first)."""
    return _by_day_then_owner(daily_totals(questions, answers))


def daily_score_preview(questions: DataFrame, answers: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows of the daily user score, for a quick look."""
    return _by_day_then_owner(daily_totals(questions, answers)).limit(rows)


def tracked_user_daily_score(
    questions: DataFrame, answers: DataFrame, tracked_users: DataFrame
) -> DataFrame:
    """Daily scores of the tracked users only.

    The tracked ids are de-duplicated and semi-joined to the posts before
    aggregating, so only their posts reach the shuffle.
    """
    wanted = tracked_users.select(F.col("user_id").alias("owner_user_id")).distinct()
    mine = posts(questions, answers).join(wanted, "owner_user_id", "left_semi")
    return _by_day_then_owner(
        mine.where(F.col("day").isNotNull())
        .groupBy("owner_user_id", "day")
        .agg(F.sum("score").alias("total_score"))
    )


def range_bounds(start: str, end: str) -> tuple[_dt.date, _dt.date]:
    """Parse day-first range bounds; an unreadable bound raises ``ValueError``."""
    return parse_day_first(start), parse_day_first(end)


def created_in_range(raw_creation_date: str, start: _dt.date, end: _dt.date):
    """Predicate on the raw creation text that Parquet can use to skip row groups.

    A well-formed timestamp starts with its date, so text order equals date
    order; every post dated from ``start`` to ``end`` satisfies it. ``U``
    follows the ``T`` before the clock, so the upper bound comes after every
    time of the last day, the last day of the calendar included. The exact
    test on the parsed date still follows.
    """
    c = F.col(raw_creation_date)
    return (c >= F.lit(start.isoformat())) & (
        c < F.lit(end.isoformat() + "U")
    )


def user_score_in_range(
    questions: DataFrame,
    start: str = DEFAULT_RANGE_START,
    end: str = DEFAULT_RANGE_END,
    users: DataFrame | None = None,
) -> DataFrame:
    """Question score per user from ``start`` to ``end`` (day first, both included).

    Answers play no part. Null owners form one row. ``users`` (a frame with
    ``user_id``) restricts the result to those users. Sorted by user, nulls
    first.
    """
    first, last = range_bounds(start, end)
    in_range = questions.where(F.col("creation_date").between(F.lit(first), F.lit(last)))
    if users is not None:
        wanted = users.select(F.col("user_id").alias("owner_user_id")).distinct()
        in_range = in_range.join(wanted, "owner_user_id", "left_semi")
    return (
        in_range.groupBy("owner_user_id")
        .agg(F.sum("score").alias("total_score"))
        .orderBy(F.asc_nulls_first("owner_user_id"))
    )


def user_posts_in_range(
    questions: DataFrame,
    answers: DataFrame,
    start: str = DEFAULT_RANGE_START,
    end: str = DEFAULT_RANGE_END,
) -> DataFrame:
    """``owner_user_id, questions, answers, total_score`` of each user with a post in the range.

    Both ends are included, repeated posts count again and null owners form
    one row. The score is null if no post has one.
    """
    first, last = range_bounds(start, end)
    kinds = [
        df.where(F.col("creation_date").between(F.lit(first), F.lit(last))).select(
            "owner_user_id", "score", F.lit(q).alias("q"), F.lit(1 - q).alias("a")
        )
        for df, q in ((questions, 1), (answers, 0))
    ]
    return kinds[0].unionByName(kinds[1]).groupBy("owner_user_id").agg(
        F.sum("q").alias("questions"), F.sum("a").alias("answers"), F.sum("score").alias("total_score")
    )


def parse_period_bounds(periods: DataFrame) -> DataFrame:
    """``period_name, start_date, end_date`` with unreadable bounds as null."""
    return periods.select(
        "period_name",
        day_first_date("start_text").alias("start_date"),
        day_first_date("end_text").alias("end_date"),
    )


def period_days(periods: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """One row per (period, day) of every period with readable, ordered bounds.

    Expanding periods into days turns the range condition into an equi-join
    on the day. Periods are clipped to ``first_day`` .. ``last_day`` when
    given (the days the posts cover), so the expansion holds at most
    (periods x covered days) rows however wide a period is written.
    """
    start, end = F.col("start_date"), F.col("end_date")
    if first_day is not None:
        start = F.greatest(start, F.lit(first_day))
    if last_day is not None:
        end = F.least(end, F.lit(last_day))
    bounds = (
        parse_period_bounds(periods)
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("period_name", start.alias("start_date"), end.alias("end_date"))
        .where(F.col("start_date") <= F.col("end_date"))
    )
    return bounds.select(
        "period_name",
        F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("day"),
    )


def user_score_by_period(questions: DataFrame, periods: DataFrame) -> DataFrame:
    """``period_name, owner_user_id, total_score`` of question scores per named period.

    Questions are first summed per (day, owner), so the join with the
    period days carries one row per user-day rather than one per question.
    """
    daily = (
        questions.where(F.col("creation_date").isNotNull())
        .groupBy(F.col("creation_date").alias("day"), "owner_user_id")
        .agg(F.sum("score").alias("day_score"))
    )
    span = questions.agg(F.min("creation_date"), F.max("creation_date")).first()
    if span[0] is None:
        return daily.select(
            F.lit(None).cast("string").alias("period_name"),
            "owner_user_id",
            F.col("day_score").alias("total_score"),
        ).limit(0)
    return (
        daily.join(period_days(periods, span[0], span[1]), "day")
        .groupBy("period_name", "owner_user_id")
        .agg(F.sum("day_score").alias("total_score"))
    )


def user_total_score(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``owner_user_id, posts, total_score`` over all posts; null owners as one row."""
    return posts(questions, answers).groupBy("owner_user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("score").alias("total_score")
    )


def top_users_by_score(questions: DataFrame, answers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` known users with the highest total score; ties by smaller id."""
    totals = (
        posts(questions, answers)
        .where(F.col("owner_user_id").isNotNull())
        .groupBy("owner_user_id")
        .agg(F.sum("score").alias("total_score"))
        .where(F.col("total_score").isNotNull())
    )
    return totals.orderBy(F.desc("total_score"), F.asc("owner_user_id")).limit(k)


def user_running_score(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Each known user's daily total and cumulative score up to that day.

    The window runs over one user's days, after the daily aggregation, so a
    partition holds at most one row per day of the busiest user's history.
    """
    daily = (
        posts(questions, answers)
        .where(F.col("owner_user_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("owner_user_id", "day")
        .agg(F.sum("score").alias("total_score"))
    )
    upto = (
        Window.partitionBy("owner_user_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn(
        "running_score", F.sum(F.coalesce("total_score", F.lit(0))).over(upto)
    )


def user_retention(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """How many of each month's new users post in that and every later month.

    ``cohort_month, active_month, cohort_users, active_users``. A user belongs
    to the month of their first post. Months are distinct per user before the
    window, so it holds a row per month, however many posts the user has.
    """
    months = (
        posts(questions, answers)
        .where(F.col("owner_user_id").isNotNull() & F.col("day").isNotNull())
        .select("owner_user_id", F.trunc("day", "month").alias("active_month"))
        .distinct()
    )
    first = F.min("active_month").over(Window.partitionBy("owner_user_id"))
    counts = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Every user of a cohort posts in its first month.
    size = F.first("active_users").over(Window.partitionBy("cohort_month").orderBy("active_month"))
    return counts.select("cohort_month", "active_month", size.alias("cohort_users"), "active_users")


def user_activity_streaks(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per known user: days with a post and the longest run of consecutive such days.

    ``owner_user_id, active_days, longest_streak, streak_start, streak_end``;
    among equally long runs the earliest is reported. Days are first made
    distinct per user, so the window that numbers them holds at most one row
    per calendar day of a user's history, however many posts a day has.
    Consecutive days share ``day - row number``; each such island is one run.
    """
    days = (
        posts(questions, answers)
        .where(F.col("owner_user_id").isNotNull() & F.col("day").isNotNull())
        .select("owner_user_id", "day")
        .distinct()
    )
    order = Window.partitionBy("owner_user_id").orderBy("day")
    islands = days.withColumn("island", F.date_sub("day", F.row_number().over(order)))
    runs = islands.groupBy("owner_user_id", "island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min("day").alias("start"),
        F.max("day").alias("end"),
    )
    # Longest first; among equals the earliest start wins (largest negated day).
    rank = F.struct(F.col("length"), (-F.unix_date("start")).alias("earliest"))
    best = F.max_by(F.struct("length", "start", "end"), rank)
    return runs.groupBy("owner_user_id").agg(
        F.sum("length").alias("active_days"), best.alias("best")
    ).select(
        "owner_user_id",
        "active_days",
        F.col("best.length").alias("longest_streak"),
        F.col("best.start").alias("streak_start"),
        F.col("best.end").alias("streak_end"),
    )


def daily_post_counts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``day, questions, answers`` posted per day; one stacked aggregation."""
    stacked = questions.select(
        F.col("creation_date").alias("day"), F.lit(1).alias("q"), F.lit(0).alias("a")
    ).unionByName(
        answers.select(F.col("creation_date").alias("day"), F.lit(0).alias("q"), F.lit(1).alias("a"))
    )
    return (
        stacked.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.sum("q").cast("bigint").alias("questions"), F.sum("a").cast("bigint").alias("answers"))
    )


def closed_questions_by_month(questions: DataFrame) -> DataFrame:
    """``month, questions, closed``: questions asked per month and how many were closed."""
    return (
        questions.where(F.col("creation_date").isNotNull())
        .groupBy(F.trunc("creation_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("questions"),
            F.count("closed_date").alias("closed"),
        )
    )


def user_answer_stats(answers: DataFrame) -> DataFrame:
    """Per known answerer: answer count, score total, first and last answer day."""
    return (
        answers.where(F.col("owner_user_id").isNotNull())
        .groupBy(F.col("owner_user_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.sum("score").alias("total_score"),
            F.min("creation_date").alias("first_day"),
            F.max("creation_date").alias("last_day"),
        )
    )


def weekly_user_score(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """``owner_user_id, week_start, total_score`` per calendar week starting Monday."""
    return (
        posts(questions, answers)
        .where(F.col("day").isNotNull())
        .groupBy("owner_user_id", F.trunc("day", "week").alias("week_start"))
        .agg(F.sum("score").alias("total_score"))
    )


_OWNER_Q = sql(OWNER_SQL, "OwnerUserId")
_DAY_Q = sql(DAY_SQL, "CreationDate")
_POSTS_SQL = f"""
SELECT {_OWNER_Q} AS owner, {_DAY_Q} AS day, Score AS score FROM questions
UNION ALL
SELECT {_OWNER_Q} AS owner, {_DAY_Q} AS day, Score AS score FROM answers
"""

_DAILY_SQL = f"""
SELECT owner AS owner_user_id, day, CAST(sum(score) AS BIGINT) AS total_score
FROM ({_POSTS_SQL}) WHERE day IS NOT NULL GROUP BY owner, day
"""

DAILY_USER_SCORE_SQL = f"SELECT * FROM ({_DAILY_SQL}) ORDER BY day, owner_user_id NULLS FIRST"

DAILY_SCORE_PREVIEW_SQL = (
    f"SELECT * FROM ({_DAILY_SQL}) ORDER BY day, owner_user_id NULLS FIRST LIMIT 20"
)

TRACKED_USER_DAILY_SCORE_SQL = f"""
SELECT * FROM ({_DAILY_SQL})
WHERE owner_user_id IN (SELECT user_id FROM tracked_users)
ORDER BY day, owner_user_id
"""

_RANGE_SQL = f"""
SELECT {_OWNER_Q} AS owner_user_id, CAST(sum(Score) AS BIGINT) AS total_score
FROM questions
WHERE {_DAY_Q} BETWEEN DATE '2008-01-01' AND DATE '2009-01-01'
GROUP BY 1
"""

USER_SCORE_IN_RANGE_SQL = f"SELECT * FROM ({_RANGE_SQL}) ORDER BY owner_user_id NULLS FIRST"

TRACKED_USER_SCORE_IN_RANGE_SQL = f"""
SELECT * FROM ({_RANGE_SQL})
WHERE owner_user_id IN (SELECT user_id FROM tracked_users)
ORDER BY owner_user_id
"""

PERIOD_USER_REPORT_SQL = f"""
WITH posts AS (
  SELECT OwnerUserId, CreationDate, Score, 1 AS q FROM questions
  UNION ALL SELECT OwnerUserId, CreationDate, Score, 0 FROM answers
)
SELECT {sql(OWNER_SQL, 'OwnerUserId')} AS owner_user_id, CAST(sum(q) AS BIGINT) AS questions,
       CAST(sum(1 - q) AS BIGINT) AS answers, CAST(sum(Score) AS BIGINT) AS total_score
FROM posts
WHERE {sql(DAY_SQL, 'CreationDate')} BETWEEN DATE '2008-01-01' AND DATE '2009-01-01'
GROUP BY 1
"""

PARSE_PERIOD_BOUNDS_SQL = f"""
SELECT period_name,
       {sql(DAY_FIRST_SQL, 'start_text')} AS start_date,
       {sql(DAY_FIRST_SQL, 'end_text')} AS end_date
FROM score_periods
"""

USER_SCORE_BY_PERIOD_SQL = f"""
WITH b AS ({PARSE_PERIOD_BOUNDS_SQL}),
q AS (SELECT {_OWNER_Q} AS owner, {_DAY_Q} AS day, Score AS score FROM questions)
SELECT b.period_name, q.owner AS owner_user_id, CAST(sum(q.score) AS BIGINT) AS total_score
FROM q JOIN b ON q.day BETWEEN b.start_date AND b.end_date
GROUP BY b.period_name, q.owner
"""

USER_TOTAL_SCORE_SQL = f"""
SELECT owner AS owner_user_id, CAST(count(*) AS BIGINT) AS posts,
       CAST(sum(score) AS BIGINT) AS total_score
FROM ({_POSTS_SQL}) GROUP BY owner
"""

TOP_USERS_BY_SCORE_SQL = f"""
SELECT owner AS owner_user_id, CAST(sum(score) AS BIGINT) AS total_score
FROM ({_POSTS_SQL}) WHERE owner IS NOT NULL GROUP BY owner
HAVING sum(score) IS NOT NULL
ORDER BY total_score DESC, owner_user_id LIMIT 20
"""

USER_RUNNING_SCORE_SQL = f"""
SELECT owner_user_id, day, total_score,
       CAST(sum(coalesce(total_score, 0)) OVER (PARTITION BY owner_user_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_score
FROM ({_DAILY_SQL}) WHERE owner_user_id IS NOT NULL
"""

DAILY_POST_COUNTS_SQL = f"""
SELECT day, CAST(sum(q) AS BIGINT) AS questions, CAST(sum(a) AS BIGINT) AS answers
FROM (SELECT {_DAY_Q} AS day, 1 AS q, 0 AS a FROM questions
      UNION ALL SELECT {_DAY_Q} AS day, 0 AS q, 1 AS a FROM answers)
WHERE day IS NOT NULL GROUP BY day
"""

CLOSED_QUESTIONS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS BIGINT) AS questions,
       CAST(count(closed) AS BIGINT) AS closed
FROM (SELECT {_DAY_Q} AS day, {sql(DAY_SQL, 'ClosedDate')} AS closed FROM questions)
WHERE day IS NOT NULL GROUP BY 1
"""

USER_ANSWER_STATS_SQL = f"""
SELECT owner AS user_id, CAST(count(*) AS BIGINT) AS answers, CAST(sum(score) AS BIGINT) AS total_score,
       min(day) AS first_day, max(day) AS last_day
FROM (SELECT {_OWNER_Q} AS owner, {_DAY_Q} AS day, Score AS score FROM answers)
WHERE owner IS NOT NULL GROUP BY owner
"""

WEEKLY_USER_SCORE_SQL = f"""
SELECT owner AS owner_user_id, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(sum(score) AS BIGINT) AS total_score
FROM ({_POSTS_SQL}) WHERE day IS NOT NULL GROUP BY 1, 2
"""

USER_RETENTION_SQL = f"""
WITH p AS (SELECT owner, CAST(date_trunc('month', day) AS DATE) AS month FROM ({_POSTS_SQL})
           WHERE owner IS NOT NULL AND day IS NOT NULL),
c AS (SELECT owner, min(month) AS cohort FROM p GROUP BY owner),
n AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort)
SELECT cohort AS cohort_month, month AS active_month, any_value(users) AS cohort_users,
       count(DISTINCT owner) AS active_users
FROM p JOIN c USING (owner) JOIN n USING (cohort)
GROUP BY cohort, month
"""

USER_ACTIVITY_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT owner, day FROM ({_POSTS_SQL})
           WHERE owner IS NOT NULL AND day IS NOT NULL),
i AS (SELECT owner, day,
             day - CAST(row_number() OVER (PARTITION BY owner ORDER BY day) AS INTEGER) AS island
      FROM d),
r AS (SELECT owner, island, count(*) AS length, min(day) AS s, max(day) AS e
      FROM i GROUP BY owner, island),
ranked AS (SELECT *, row_number() OVER (PARTITION BY owner ORDER BY length DESC, s) AS k FROM r)
SELECT ranked.owner AS owner_user_id, CAST(t.active AS BIGINT) AS active_days,
       CAST(ranked.length AS BIGINT) AS longest_streak, ranked.s AS streak_start,
       ranked.e AS streak_end
FROM ranked JOIN (SELECT owner, sum(length) AS active FROM r GROUP BY owner) t
  ON t.owner = ranked.owner
WHERE ranked.k = 1
"""
