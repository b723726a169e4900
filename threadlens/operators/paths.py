"""The orders in which users take up programming languages."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.parse import DAY_SQL, OWNER_SQL, sql
from threadlens.functions.text import LANGUAGE_TERMS, LANGUAGE_TERMS_SQL, language_terms
from threadlens.session import stored

LEAST_SHARE = 0.01
#: Languages in the remaining histories of one search branch that a single task may take over.
ITEMS_PER_TASK = 4_000_000


def language_starts(questions: DataFrame, answers: DataFrame, terms=LANGUAGE_TERMS) -> DataFrame:
    """``owner_user_id, term, day``: the day of each user's first post that mentions the language."""
    posts = [
        df.select("owner_user_id", F.col("creation_date").alias("day"), F.explode(F.array_distinct(language_terms("body", terms))).alias("term"))
        for df in (questions, answers)
    ]
    known = F.col("owner_user_id").isNotNull() & F.col("day").isNotNull()
    return posts[0].unionByName(posts[1]).where(known).groupBy("owner_user_id", "term").agg(F.min("day").alias("day"))


def language_paths(
    questions: DataFrame, answers: DataFrame, least_share: float = LEAST_SHARE, terms=LANGUAGE_TERMS
) -> DataFrame:
    """``path, users``: languages that users took up one after the other, and how many did.

    A user follows a path if each of its languages starts on a later day than
    the one before, whatever lies between. Paths have at least two languages
    and are followed by at least ``least_share`` of the users who mention any.
    """
    if not 0 < least_share <= 1:
        raise ValueError("least_share must be above 0 and at most 1")
    histories = stored(
        language_starts(questions, answers, terms)
        .groupBy("owner_user_id", "day")
        .agg(F.collect_list("term").alias("started"))
        .groupBy("owner_user_id")
        .agg(F.sort_array(F.collect_list(F.struct("day", "started")))["started"].alias("sequence"))
        .select("sequence"),
        "language-histories",
    )
    users = histories.count()
    if not users:
        return histories.select(F.flatten("sequence").alias("path"), F.lit(0).cast("bigint").alias("users"))
    least = math.ceil(Decimal(str(least_share)) * users)
    # Half a user less, so that rounding can't raise the limit.
    search = PrefixSpan(minSupport=(least - 0.5) / users, maxPatternLength=len(terms), maxLocalProjDBSize=ITEMS_PER_TASK)
    one_by_one = (F.size("sequence") > 1) & F.forall("sequence", lambda step: F.size(step) == 1)
    return (
        search.findFrequentSequentialPatterns(histories)
        .where(one_by_one)
        .select(F.flatten("sequence").alias("path"), F.col("freq").alias("users"))
    )


def _starts(name: str) -> str:
    return f"""
  SELECT {sql(OWNER_SQL, "OwnerUserId")} AS u, {sql(DAY_SQL, "CreationDate")} AS day, unnest({sql(LANGUAGE_TERMS_SQL, "Body")}) AS term
  FROM {name}"""


LANGUAGE_PATHS_SQL = f"""
WITH RECURSIVE posts AS ({_starts("questions")} UNION ALL {_starts("answers")}),
starts AS (SELECT u, term, min(day) AS day FROM posts WHERE u IS NOT NULL AND day IS NOT NULL GROUP BY u, term),
followed AS (
  SELECT u, [term] AS path, day FROM starts
  UNION ALL
  SELECT u, list_append(path, s.term), s.day FROM followed f JOIN starts s USING (u) WHERE s.day > f.day
)
SELECT path, count(*) AS users FROM followed WHERE len(path) > 1
GROUP BY path HAVING count(*) >= 0.01 * (SELECT count(DISTINCT u) FROM starts)
"""
