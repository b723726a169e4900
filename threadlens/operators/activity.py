"""Who posted how much and when: posts with all subtotals, and askers' standing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.parse import DAY_SQL, EPOCH_SQL, OWNER_SQL, owner_id, post_epoch_seconds, sql
from threadlens.functions.text import LANGUAGE_TERMS, LANGUAGE_TERMS_SQL, language_terms


def activity_cube(questions: DataFrame, answers: DataFrame, terms=LANGUAGE_TERMS) -> DataFrame:
    """``year, language, post_table, posts, total_score`` with every subtotal and the grand total.

    Null in one of the first three columns stands for all values. A post counts
    for each language it mentions, or for ``none``, but once in the subtotals
    over all languages. Posts without a readable date are left out.

    The posts are read and counted once; the subtotals are sums of those counts.
    """
    posts = [
        df.where(F.col("creation_date").isNotNull()).select(
            F.year("creation_date").alias("year"),
            F.lit(name).alias("post_table"),
            "score",
            F.array_distinct(language_terms("body", terms)).alias("terms"),
        )
        for name, df in (("questions", questions), ("answers", answers))
    ]
    languages = F.when(F.size("terms") > 0, F.col("terms")).otherwise(F.array(F.lit("none")))
    all_languages = F.array(F.lit(None).cast("string"))
    counted = (
        posts[0]
        .unionByName(posts[1])
        .select("year", "post_table", "score", F.explode(F.concat(all_languages, languages)).alias("language"))
        .groupBy("year", "language", "post_table")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("score").alias("total_score"))
    )
    subtotals = [["year", "language", "post_table"], ["year", "language"], ["language", "post_table"], ["language"]]
    return counted.groupingSets(subtotals, "year", "language", "post_table").agg(
        F.sum("posts").alias("posts"), F.sum("total_score").alias("total_score")
    )


def asker_standing(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """``question_id, user_id, answers, answer_score``: what each asker had answered before asking.

    Counts the asker's answers from before the second of the question, and
    their scores as stored (null is 0). Questions without a known owner or a
    readable time are left out.

    A user's answers are added up within each day and then over the days, so a
    user with a third of all answers is spread over as many groups as days.
    """
    question, answer = F.lit(True), F.lit(False)
    user, instant = owner_id("OwnerUserId").alias("user_id"), post_epoch_seconds("CreationDate").alias("instant")
    zero = F.lit(0).cast("bigint")
    events = (
        raw_questions.select(user, instant, question.alias("asked"), F.col("Id").alias("question_id"), zero.alias("n"), zero.alias("s"))
        .unionByName(
            raw_answers.select(
                user, instant, answer.alias("asked"), F.lit(None).cast("bigint").alias("question_id"),
                F.lit(1).cast("bigint").alias("n"), F.coalesce("Score", zero).alias("s"),
            )
        )
        .where(F.col("user_id").isNotNull() & F.col("instant").isNotNull())
        .withColumn("day", F.floor(F.col("instant") / 86400))
    )
    this_day = Window.partitionBy("user_id", "day").orderBy("instant").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        events.groupBy("user_id", "day")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        .select("user_id", "day", F.sum("n").over(days_before).alias("n_before"), F.sum("s").over(days_before).alias("s_before"))
    )
    total = lambda before, today: F.coalesce(before, zero) + F.coalesce(today, zero)
    return (
        events.withColumn("n_today", F.sum("n").over(this_day))
        .withColumn("s_today", F.sum("s").over(this_day))
        .where("asked")
        .join(days, ["user_id", "day"])
        .select(
            "question_id",
            "user_id",
            total(F.col("n_before"), F.col("n_today")).alias("answers"),
            total(F.col("s_before"), F.col("s_today")).alias("answer_score"),
        )
    )


def _cube_posts(name: str) -> str:
    return f"""
  SELECT year({sql(DAY_SQL, "CreationDate")}) AS year, '{name}' AS post_table, Score AS score,
         list_distinct(coalesce({sql(LANGUAGE_TERMS_SQL, "Body")}, [])) AS terms
  FROM {name} WHERE {sql(DAY_SQL, "CreationDate")} IS NOT NULL"""


ACTIVITY_CUBE_SQL = f"""
WITH posts AS ({_cube_posts("questions")} UNION ALL {_cube_posts("answers")}),
by_language AS (
  SELECT year, post_table, score, unnest(CASE WHEN len(terms) = 0 THEN ['none'] ELSE terms END) AS language FROM posts
)
SELECT year, NULL AS language, post_table, count(*) AS posts, sum(score) AS total_score
FROM posts GROUP BY GROUPING SETS ((year, post_table), (year), (post_table), ()) HAVING count(*) > 0
UNION ALL
SELECT year, language, post_table, count(*), sum(score)
FROM by_language GROUP BY GROUPING SETS ((year, language, post_table), (year, language), (language, post_table), (language))
"""

_OWNER, _INSTANT = sql(OWNER_SQL, "OwnerUserId"), sql(EPOCH_SQL, "CreationDate")
ASKER_STANDING_SQL = f"""
WITH q AS (SELECT row_number() OVER () AS r, Id, {_OWNER} AS u, {_INSTANT} AS t FROM questions),
a AS (SELECT {_OWNER} AS u, {_INSTANT} AS t, Score FROM answers)
SELECT any_value(q.Id) AS question_id, any_value(q.u) AS user_id, count(a.u) AS answers,
       CAST(coalesce(sum(a.Score), 0) AS BIGINT) AS answer_score
FROM q LEFT JOIN a ON a.u = q.u AND a.t < q.t
WHERE q.u IS NOT NULL AND q.t IS NOT NULL
GROUP BY q.r
"""
