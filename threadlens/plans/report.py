"""The report refresh: clean once, write the six core results as tables.

Run it on a schedule or after a failure; every run leaves the same six
complete tables. Cleaned questions and answers are stored once and every
analysis reads them back, so the raw text is parsed a single time. Each
result replaces its table with Spark's commit protocol: files become visible
only when the job that wrote them commits, and an interrupted run leaves
nothing a reader picks up (uncommitted files stay under ``_temporary``,
which readers skip, and the next run's overwrite clears them).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import mentions, scores, threads
from threadlens.operators.clean import clean_answers, clean_questions
from threadlens.schema import ANSWERS, QUESTIONS
from threadlens.session import work_path

REPORT_RESULTS = (
    "language_mentions",
    "linked_hosts",
    "daily_user_score",
    "user_score_in_range",
    "good_question_count",
    "active_users",
)


def _store(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def refresh_report(
    spark: SparkSession,
    raw_questions: DataFrame,
    raw_answers: DataFrame,
    out: str,
    start: str = scores.DEFAULT_RANGE_START,
    end: str = scores.DEFAULT_RANGE_END,
) -> DataFrame:
    """Write the six results under ``out`` and return ``result, rows`` read back from them."""
    scores.range_bounds(start, end)  # fail before any work on a bad bound
    cleaned = work_path(spark, "report-clean")
    _store(clean_questions(raw_questions), f"{cleaned}/questions")
    _store(clean_answers(raw_answers), f"{cleaned}/answers")
    q = spark.read.schema(QUESTIONS).parquet(f"{cleaned}/questions")
    a = spark.read.schema(ANSWERS).parquet(f"{cleaned}/answers")

    results = {
        "language_mentions": mentions.language_mentions(q),
        "linked_hosts": mentions.linked_hosts(q),
        "daily_user_score": scores.daily_user_score(q, a),
        "user_score_in_range": scores.user_score_in_range(q, start, end),
        "good_question_count": threads.good_question_count(q, a),
        "active_users": threads.active_users(q, a),
    }
    # The six results are independent jobs; submitting them together lets
    # the cluster run one result's small stages while another's big ones wait.
    with ThreadPoolExecutor(max_workers=len(REPORT_RESULTS)) as pool:
        pending = [pool.submit(_store, results[name], f"{out}/{name}") for name in REPORT_RESULTS]
        for done in pending:
            done.result()

    counts = [
        spark.read.parquet(f"{out}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("result"), "rows")
        for name in REPORT_RESULTS
    ]
    combined = counts[0]
    for more in counts[1:]:
        combined = combined.unionByName(more)
    return combined


def _count_sql(name: str, query: str) -> str:
    return f"SELECT '{name}' AS result, CAST(count(*) AS BIGINT) AS rows FROM ({query})"


QA_REPORT_REFRESH_SQL = "\nUNION ALL\n".join(
    [
        _count_sql("language_mentions", mentions.LANGUAGE_MENTIONS_SQL),
        _count_sql("linked_hosts", mentions.LINKED_HOSTS_SQL),
        _count_sql("daily_user_score", scores.DAILY_USER_SCORE_SQL),
        _count_sql("user_score_in_range", scores.USER_SCORE_IN_RANGE_SQL),
        _count_sql("good_question_count", threads.GOOD_QUESTION_COUNT_SQL),
        _count_sql("active_users", threads.ACTIVE_USERS_SQL),
    ]
)
