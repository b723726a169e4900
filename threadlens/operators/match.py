"""Matching unanswered questions to answered ones with a similar title.

Titles are sets of words; two are as similar as the share of their words that
both have. Equal sets are compared once, whatever the number of questions.

Titles meet in groups that share a word. Similar sets share at least a certain
number of words, so the rarest word that both have is among the rarer words of
each; the most frequent words alone never bring long titles together. Where
unanswered and answered questions are many in a group, it is divided by the
next word that they share, and so on. Titles that share no more words than
their group does are equally similar if they are equally long, so only the
smallest question id of each length is needed for them. The work thus grows
with the titles and not with their pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import lower_words
from threadlens.session import stored

LEAST_SIMILARITY = 0.5
#: Below this, titles would have to meet by too many of their words.
LEAST_ALLOWED = 0.2
#: Groups are divided if they have more unanswered and more answered titles than this.
MOST_COMPARED = 50
#: Titles of more words than the first number are in groups of at most so many shared words,
#: as they have too many subsets of more.
DEPTHS = ((40, 1), (24, 2), (16, 4))


def _title_sets(raw_questions: DataFrame, raw_answers: DataFrame) -> DataFrame:
    """``question_id, words, answered`` per question with words, the rarest words first."""
    words = raw_questions.select(
        F.col("Id").alias("question_id"), F.explode(lower_words("Title")).alias("word")
    ).distinct()
    frequency = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    sets = words.join(frequency, "word").groupBy("question_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "word")))["word"].alias("words")
    )
    parents = raw_answers.select(F.col("ParentId").alias("question_id"), F.lit(True).alias("has")).distinct()
    return sets.join(parents, "question_id", "left").select(
        "question_id", "words", F.coalesce("has", F.lit(False)).alias("answered")
    )


def _similarity(shared: Column, sizes: Column) -> Column:
    return shared / (sizes - shared)


def _depth(n: Column) -> Column:
    """How many words a group of titles with ``n`` words can share."""
    depth = n
    for words, most in reversed(DEPTHS):
        depth = F.when(n > words, F.lit(most)).otherwise(depth)
    return depth


def _next_groups(titles: DataFrame, shared: int, least: float) -> DataFrame:
    """The titles in groups by one more word, behind the ``shared`` ones in ``key``.

    Enough words must follow for a similar title to share.
    """
    behind = F.ceil(F.col("n") * least - 1e-9).cast("int") - shared
    end = F.col("n") - F.greatest(behind, F.lit(1))
    places = F.when(F.col("last") < end, F.sequence(F.col("last") + 1, end))
    return titles.withColumn("place", F.explode(places)).select(
        F.concat("key", F.array(F.get("words", F.col("place")))).alias("key"),
        F.col("place").alias("last"), "words", "n", "asked", "match_id",
    )


def _compared(titles: DataFrame, shared: int, least: float) -> DataFrame:
    """``words, similarity, match_id`` of titles compared one by one.

    These are all titles of small groups. In large ones, they are the titles
    that can't be divided further, against all.
    """
    last = _depth(F.col("n")) == shared
    large = F.col("large")
    meet = lambda one, two: F.explode(
        F.array_compact(F.array(F.when(~large, 0), F.when(large & one, 1), F.when(large & two, 2)))
    )
    x = titles.where("asked").select("key", meet(last, F.col("last_answered")).alias("by"), "words", "n")
    y = titles.where("match_id is not null").select(
        "key", meet(F.col("last_asked"), last).alias("by"), F.col("words").alias("others"), F.col("n").alias("m"), "match_id"
    )
    return (
        x.join(y.hint("merge"), ["key", "by"])
        .where(F.least("n", "m") >= F.greatest("n", "m") * least)
        .select(
            "words",
            _similarity(F.size(F.array_intersect("words", "others")), F.col("n") + F.col("m")).alias("similarity"),
            "match_id",
        )
    )


def _smallest_ids(titles: DataFrame, shared: int, least: float) -> DataFrame:
    """``words, similarity, match_id`` of titles in large groups that share just the group's words."""
    first = titles.where("large and match_id is not null").groupBy("key", F.col("n").alias("m")).agg(F.min("match_id").alias("match_id"))
    return (
        titles.where(F.col("large") & F.col("asked") & (F.lit(shared) >= F.col("n") * least))
        .select("key", "words", "n")
        .join(first.hint("merge"), "key")
        .select("words", _similarity(F.lit(shared), F.col("n") + F.col("m")).alias("similarity"), "match_id")
    )


def _match_others(asked: DataFrame, answered: DataFrame, least: float) -> DataFrame:
    """``words, similarity, match_id`` candidates, the most similar ones of each title among them."""
    titles = asked.select("words", "n", F.lit(True).alias("asked"), F.lit(None).cast("bigint").alias("match_id")).unionByName(
        answered.select("words", "n", F.lit(False).alias("asked"), "match_id")
    )
    titles = titles.withColumns({"key": F.array().cast("array<string>"), "last": F.lit(-1)})
    found, shared = [], 0
    while shared == 0 or not titles.isEmpty():
        grouped = _next_groups(titles, shared, least)
        shared += 1
        last = _depth(F.col("n")) == shared
        groups = grouped.groupBy("key").agg(
            F.count_if("asked").alias("a"),
            F.count("match_id").alias("b"),
            F.bool_or(F.col("asked") & last).alias("last_asked"),
            F.bool_or(~F.col("asked") & last).alias("last_answered"),
        )
        groups = groups.where("a > 0 and b > 0").select(
            "key", (F.least("a", "b") > MOST_COMPARED).alias("large"), "last_asked", "last_answered"
        )
        # Spark takes the groups for as small as the stored titles, and would send them through the driver.
        titles = stored(grouped.hint("merge").join(groups, "key"), "title-groups")
        candidates = _compared(titles, shared, least).unionByName(_smallest_ids(titles, shared, least))
        best = candidates.where(F.col("similarity") >= least).groupBy("words").agg(
            F.min(F.struct((-F.col("similarity")).alias("less"), "match_id")).alias("best")
        )
        found.append(stored(best.select("words", (-F.col("best.less")).alias("similarity"), "best.match_id"), "title-matches"))
        titles = titles.where(F.col("large") & (_depth(F.col("n")) > shared))
    return reduce(DataFrame.unionByName, found)


def match_unanswered_questions(
    raw_questions: DataFrame, raw_answers: DataFrame, least_similarity: float = LEAST_SIMILARITY
) -> DataFrame:
    """``question_id, match_id, similarity`` of unanswered questions with a similar answered one.

    ``match_id`` is the answered question whose title is most similar, the
    smallest id among equals; ``least_similarity`` itself suffices.
    Questions without words match nothing.
    """
    if not LEAST_ALLOWED <= least_similarity <= 1:
        raise ValueError(f"least_similarity must be from {LEAST_ALLOWED} to 1")
    sets = stored(_title_sets(raw_questions, raw_answers), "title-sets")
    classes = sets.groupBy("words").agg(
        F.min(F.when(F.col("answered"), F.col("question_id"))).alias("match_id"),
        F.bool_or(~F.col("answered")).alias("asked"),
    )
    classes = stored(classes.withColumn("n", F.size("words")), "title-classes")
    asked, answered = classes.where("asked").select("words", "n"), classes.where("match_id is not null")
    candidates = _match_others(asked, answered, least_similarity)
    best = candidates.groupBy("words").agg(
        F.min(F.struct((-F.col("similarity")).alias("less"), "match_id")).alias("best")
    )
    return (
        sets.where(~F.col("answered"))
        .join(best.hint("merge"), "words")
        .select("question_id", F.col("best.match_id").alias("match_id"), (-F.col("best.less")).alias("similarity"))
    )


MATCH_UNANSWERED_QUESTIONS_SQL = r"""
WITH w AS (
  SELECT DISTINCT Id, unnest(regexp_extract_all(lower(Title), '[\p{L}\p{N}+#]+')) AS word FROM questions
),
sized AS (SELECT Id, count(*) AS n FROM w GROUP BY Id),
answered AS (SELECT DISTINCT ParentId AS Id FROM answers WHERE ParentId IS NOT NULL),
shared AS (
  SELECT x.Id AS a, y.Id AS b, count(*) AS s
  FROM (SELECT * FROM w WHERE Id NOT IN (SELECT Id FROM answered)) x
  JOIN (SELECT * FROM w WHERE Id IN (SELECT Id FROM answered)) y USING (word)
  GROUP BY ALL
),
scored AS (
  SELECT a, b, s / (x.n + y.n - s) AS similarity
  FROM shared JOIN sized x ON x.Id = a JOIN sized y ON y.Id = b
)
SELECT a AS question_id, b AS match_id, similarity FROM scored WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) = 1
"""
