"""Jobs: load the tables of a folder and run one analysis.

Each job takes a session and a folder holding ``<table>.parquet`` files and
returns a lazy DataFrame; nothing is collected. Jobs that store a table write
it under the shared folder named by ``spark.checkpoint.dir``
(``threadlens.session.work_path``) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.functions.custom import python_language_terms, text_extractor
from threadlens.operators import (
    activity,
    approx,
    graph,
    learn,
    leaving,
    match,
    mentions,
    paths,
    quality,
    scores,
    search,
    suggest,
    threads,
)
from threadlens.operators import clean as _clean
from threadlens.plans.report import refresh_report
from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS
from threadlens.session import shared_dir, work_path
from threadlens.sources import catalog, documents, tables


def _questions(spark: SparkSession, folder: str) -> DataFrame:
    return _clean.clean_questions(tables.read_questions(spark, folder))


def _answers(spark: SparkSession, folder: str) -> DataFrame:
    return _clean.clean_answers(tables.read_answers(spark, folder))


# Cleaning


def clean_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed questions: owner ids and both dates parsed, every row kept."""
    return _questions(spark, folder)


def clean_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed answers: owner id and creation date parsed, every row kept."""
    return _answers(spark, folder)


# Text


def language_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions of each programming language in question bodies."""
    return mentions.language_mentions(_questions(spark, folder))


def language_mentions_in_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions of each programming language in answer bodies."""
    return mentions.language_mentions_in_answers(_answers(spark, folder))


def language_mentions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Language mentions in question bodies per year of asking."""
    return mentions.language_mentions_by_year(_questions(spark, folder))


def question_count_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct questions mentioning each language."""
    return mentions.question_count_per_language(_questions(spark, folder))


def question_language_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per question row, its language mentions in order."""
    return mentions.question_language_terms(_questions(spark, folder))


def question_link_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Per question row, its linked hosts in order."""
    return mentions.question_link_hosts(_questions(spark, folder))


def linked_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Links per host in question bodies, most linked first."""
    return mentions.linked_hosts(_questions(spark, folder))


def top_linked_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most linked hosts."""
    return mentions.top_linked_hosts(_questions(spark, folder))


def tracked_host_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link counts of the tracked hosts."""
    return mentions.tracked_host_links(
        _questions(spark, folder), tables.read_tracked_hosts(spark, folder)
    )


def linked_hosts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Links per host per year of asking."""
    return mentions.linked_hosts_by_year(_questions(spark, folder))


# Scores


def daily_user_score(spark: SparkSession, folder: str) -> DataFrame:
    """Question and answer score per user per day."""
    return scores.daily_user_score(_questions(spark, folder), _answers(spark, folder))


def daily_score_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First twenty rows of the daily user score."""
    return scores.daily_score_preview(_questions(spark, folder), _answers(spark, folder))


def tracked_user_daily_score(spark: SparkSession, folder: str) -> DataFrame:
    """Daily scores of the tracked users."""
    return scores.tracked_user_daily_score(
        _questions(spark, folder),
        _answers(spark, folder),
        tables.read_tracked_users(spark, folder),
    )


def _questions_in_range(spark: SparkSession, folder: str, start: str, end: str) -> DataFrame:
    first, last = scores.range_bounds(start, end)
    raw = tables.read_questions(spark, folder)
    return _clean.clean_questions(raw.where(scores.created_in_range("CreationDate", first, last)))


def user_score_in_range(
    spark: SparkSession,
    folder: str,
    start: str = scores.DEFAULT_RANGE_START,
    end: str = scores.DEFAULT_RANGE_END,
) -> DataFrame:
    """Question score per user over a day-first date range, both ends included."""
    return scores.user_score_in_range(_questions_in_range(spark, folder, start, end), start, end)


def tracked_user_score_in_range(
    spark: SparkSession,
    folder: str,
    start: str = scores.DEFAULT_RANGE_START,
    end: str = scores.DEFAULT_RANGE_END,
) -> DataFrame:
    """Range score totals of the tracked users."""
    return scores.user_score_in_range(
        _questions_in_range(spark, folder, start, end),
        start,
        end,
        users=tables.read_tracked_users(spark, folder),
    )


def period_user_report(
    spark: SparkSession,
    folder: str,
    start: str = scores.DEFAULT_RANGE_START,
    end: str = scores.DEFAULT_RANGE_END,
    questions: str = "",
    answers: str = "",
    damaged: str = "",
) -> DataFrame:
    """Each user's questions, answers and score in a date range, from collections of JSON documents.

    The collections are ``questions`` and ``answers`` in ``folder`` unless
    their paths are given. Damaged documents count nowhere; their text is
    stored under ``damaged``, by default in the shared folder.
    """
    scores.range_bounds(start, end)  # fail before any work on a bad bound
    aside = damaged or work_path(spark, "damaged-documents")
    q, a = (
        documents.read_sound_documents(spark, path or f"{folder.rstrip('/')}/{name}", schema, f"{aside}/{name}")
        for name, path, schema in (("questions", questions, RAW_QUESTIONS), ("answers", answers, RAW_ANSWERS))
    )
    return scores.user_posts_in_range(_clean.clean_questions(q), _clean.clean_answers(a), start, end)


def parse_period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Day-first period bounds as dates."""
    return scores.parse_period_bounds(tables.read_score_periods(spark, folder))


def user_score_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Question score per user for every named period."""
    return scores.user_score_by_period(
        _questions(spark, folder), tables.read_score_periods(spark, folder)
    )


def user_total_score(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and total score per user."""
    return scores.user_total_score(_questions(spark, folder), _answers(spark, folder))


def top_users_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty users with the highest total score."""
    return scores.top_users_by_score(_questions(spark, folder), _answers(spark, folder))


def user_running_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's cumulative score by day."""
    return scores.user_running_score(_questions(spark, folder), _answers(spark, folder))


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's new users still post in later months."""
    return scores.user_retention(_questions(spark, folder), _answers(spark, folder))


def language_experts(spark: SparkSession, folder: str) -> DataFrame:
    """Answering users ranked per language by the score of their answers."""
    return mentions.language_experts(_questions(spark, folder), _answers(spark, folder))


def user_activity_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: active days and the longest run of consecutive posting days."""
    return scores.user_activity_streaks(_questions(spark, folder), _answers(spark, folder))


def daily_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Questions and answers posted per day."""
    return scores.daily_post_counts(_questions(spark, folder), _answers(spark, folder))


def closed_questions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Questions asked and later closed, per month of asking."""
    return scores.closed_questions_by_month(_questions(spark, folder))


def user_answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per answerer: answers, score total, first and last answer day."""
    return scores.user_answer_stats(_answers(spark, folder))


def weekly_user_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score per user per calendar week."""
    return scores.weekly_user_score(_questions(spark, folder), _answers(spark, folder))


# Threads


def good_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Questions with more than five answers."""
    return threads.good_questions(_questions(spark, folder), _answers(spark, folder))


def good_question_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of questions with more than five answers."""
    return threads.good_question_count(_questions(spark, folder), _answers(spark, folder))


def thread_answer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Answers per distinct question id, zero included."""
    return threads.thread_answer_counts(_questions(spark, folder), _answers(spark, folder))


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Question ids no answer points to."""
    return threads.unanswered_questions(_questions(spark, folder), _answers(spark, folder))


def same_day_answer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day answers per answerer and question, no threshold."""
    return threads.same_day_answer_counts(_questions(spark, folder), _answers(spark, folder))


def same_day_answerers(spark: SparkSession, folder: str) -> DataFrame:
    """Users with more than five same-day answers to one question."""
    return threads.same_day_answerers(_questions(spark, folder), _answers(spark, folder))


def prolific_answerers(spark: SparkSession, folder: str) -> DataFrame:
    """Users with more than 50 answers or an answer score above 500."""
    return threads.prolific_answerers(_answers(spark, folder))


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Active users with repeats, sorted."""
    return threads.active_users(_questions(spark, folder), _answers(spark, folder))


def active_users_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Each active user once, sorted."""
    return threads.active_users(_questions(spark, folder), _answers(spark, folder), distinct=True)


def match_unanswered_questions(
    spark: SparkSession, folder: str, least_similarity: float = match.LEAST_SIMILARITY
) -> DataFrame:
    """For each unanswered question the answered one whose title is most alike."""
    return match.match_unanswered_questions(
        tables.read_questions(spark, folder), tables.read_answers(spark, folder), least_similarity
    )


def first_answer_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each question to its first answer."""
    return threads.first_answer_delay(
        tables.read_questions(spark, folder), tables.read_answers(spark, folder)
    )


def answers_before_question(spark: SparkSession, folder: str) -> DataFrame:
    """Answers dated before their question."""
    return threads.answers_before_question(
        tables.read_questions(spark, folder), tables.read_answers(spark, folder)
    )


# Data quality


def orphan_answers(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Answers whose question is missing, written to a quarantine table."""
    path = quarantine or work_path(spark, "orphan_answers")
    orphans = threads.orphan_answers(
        tables.read_questions(spark, folder), tables.read_answers(spark, folder)
    )
    orphans.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def invalid_post_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Problems of the raw rows; bad rows are quarantined, valid rows kept for the analyses.

    Writes ``out/questions`` and ``out/answers``, each partitioned by
    ``quarantined`` (valid rows under ``quarantined=false``), and returns
    the problem list read from the quarantined rows.
    """
    base = out or work_path(spark, "invalid_post_rows")
    found = []
    for name, raw, with_parent in (
        ("questions", tables.read_questions(spark, folder), False),
        ("answers", tables.read_answers(spark, folder), True),
    ):
        _, bad = quality.quarantine(raw, with_parent, f"{base}/{name}")
        found.append(quality.listed_problems(bad, name))
    return found[0].unionByName(found[1])


def duplicate_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids stored more than once and whether the copies agree."""
    return quality.duplicate_post_ids(
        tables.read_questions(spark, folder), tables.read_answers(spark, folder)
    )


def _store_distinct(spark: SparkSession, raw: DataFrame, name: str, out: str | None) -> DataFrame:
    path = out or work_path(spark, name)
    quality.distinct_rows(raw).write.mode("overwrite").parquet(path)
    return spark.read.schema(raw.schema).parquet(path)


def distinct_questions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Questions without exact repeats, stored as a table."""
    return _store_distinct(spark, tables.read_questions(spark, folder), "distinct_questions", out)


def distinct_answers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Answers without exact repeats, stored as a table."""
    return _store_distinct(spark, tables.read_answers(spark, folder), "distinct_answers", out)


# Activity and history


def activity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and score by year, language and kind of post, with every subtotal."""
    return activity.activity_cube(_questions(spark, folder), _answers(spark, folder))


def asker_standing(spark: SparkSession, folder: str) -> DataFrame:
    """How much each asker had answered, and with what score, when they asked."""
    return activity.asker_standing(tables.read_questions(spark, folder), tables.read_answers(spark, folder))


def language_paths(spark: SparkSession, folder: str, least_share: float = paths.LEAST_SHARE) -> DataFrame:
    """Orders in which users take up programming languages."""
    return paths.language_paths(_questions(spark, folder), _answers(spark, folder), least_share)


# Search


def index_questions(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Store a search index of the questions; returns the folder ``index`` that holds it."""
    path = index or work_path(spark, "question-index")
    search.build_index(tables.read_questions(spark, folder), path)
    return spark.createDataFrame([(path,)], "index string")


def search_questions(spark: SparkSession, folder: str, searches: str = "; ".join(search.SEARCHES)) -> DataFrame:
    """Best questions for each search (parted by ``;``), from the stored index in ``folder``."""
    return search.search_index(spark, folder, [s.strip() for s in searches.split(";")])


def question_search(spark: SparkSession, folder: str, searches: str = "; ".join(search.SEARCHES)) -> DataFrame:
    """Index the questions, then search the index; ``search_questions`` searches it again."""
    return search_questions(spark, index_questions(spark, folder).first()["index"], searches)


# Estimates and samples


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct posting users per day."""
    return approx.approx_daily_active_users(_questions(spark, folder), _answers(spark, folder))


def approx_distinct_answerers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct answering users."""
    return approx.approx_distinct_answerers(_answers(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of question score per year."""
    return approx.approx_score_quantiles(_questions(spark, folder))


def approx_top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter hosts with estimated link counts."""
    return approx.approx_top_hosts(_questions(spark, folder))


def answer_latency_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile seconds to the first answer, per language mentioned."""
    return approx.answer_latency_by_language(
        tables.read_questions(spark, folder), tables.read_answers(spark, folder)
    )


def sample_questions(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A one percent Bernoulli sample of the raw question rows."""
    return approx.sample_rows(tables.read_questions(spark, folder), fraction, seed)


# Graph


def user_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of users linked by answering each other's questions."""
    return graph.user_graph_components(_questions(spark, folder), _answers(spark, folder))


def expert_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk expert score of every known user."""
    return graph.expert_rank(_questions(spark, folder), _answers(spark, folder))


# Catalog tables and the report

# Database that holds the bucketed thread tables.
THREADS_DATABASE = "qa_threads"


def _database_location(spark: SparkSession, database: str) -> str:
    return f"{shared_dir(spark)}/threadlens/warehouse/{database}.db"


def save_bucketed_threads(
    spark: SparkSession,
    folder: str,
    database: str = THREADS_DATABASE,
    buckets: int = catalog.DEFAULT_BUCKETS,
) -> DataFrame:
    """Save cleaned questions and answers as tables bucketed on the thread key."""
    counts = catalog.save_bucketed_threads(
        spark,
        _questions(spark, folder),
        _answers(spark, folder),
        database,
        buckets,
        _database_location(spark, database),
    )
    catalog.name_source(spark, database, folder)
    return counts


def update_saved_threads(
    spark: SparkSession, folder: str, database: str = THREADS_DATABASE
) -> DataFrame:
    """Bring the saved bucketed tables up to date with the posts in ``folder``; rows per table."""
    catalog.update_saved_threads(
        spark, _questions(spark, folder), _answers(spark, folder), database, _database_location(spark, database)
    )
    return catalog.saved_table_counts(spark, database)


def good_questions_bucketed(
    spark: SparkSession,
    folder: str,
    database: str = THREADS_DATABASE,
    buckets: int = catalog.DEFAULT_BUCKETS,
) -> DataFrame:
    """Good questions from the bucketed catalog tables.

    The tables are saved only if there are none from ``folder`` in that many
    buckets; ``save_bucketed_threads`` or ``update_saved_threads`` take in
    what has changed since.
    """
    if not catalog.has_bucketed_threads(spark, database, folder, buckets):
        save_bucketed_threads(spark, folder, database, buckets)
    q, a = catalog.read_bucketed_threads(spark, database)
    return threads.good_questions(q, a)


def qa_report_refresh(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    start: str = scores.DEFAULT_RANGE_START,
    end: str = scores.DEFAULT_RANGE_END,
) -> DataFrame:
    """Clean once and write the six core results under ``out``; rows per result."""
    return refresh_report(
        spark,
        tables.read_questions(spark, folder),
        tables.read_answers(spark, folder),
        out or work_path(spark, "qa_report"),
        start,
        end,
    )


def custom_body_extractor(spark: SparkSession, folder: str, fn=python_language_terms) -> DataFrame:
    """``id, extracted``: a caller's Python function applied to every question body."""
    extract = text_extractor(fn)
    return _questions(spark, folder).select("id", extract("body").alias("extracted"))


def thread_documents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each question with all its answers as one JSON document; the collection as read back."""
    path = out or work_path(spark, "thread-documents")
    nested = documents.nest_threads(tables.read_questions(spark, folder), tables.read_answers(spark, folder))
    documents.export_documents(nested, path)
    return documents.read_documents(spark, path, documents.THREAD)


# Models


def predict_leaving_users(spark: SparkSession, folder: str, horizon: int = leaving.HORIZON_DAYS) -> DataFrame:
    """Probability that each active user stops posting, now and one horizon ago."""
    return leaving.predict_leaving_users(_questions(spark, folder), _answers(spark, folder), horizon)


def suggest_answerers(spark: SparkSession, folder: str, suggested: int = suggest.SUGGESTED) -> DataFrame:
    """Users who could answer each question that has no answer yet."""
    return suggest.suggest_answerers(_questions(spark, folder), _answers(spark, folder), suggested)


def closure_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Closure probability of every question; the held-out ones were not trained on."""
    return learn.closure_classifier(_questions(spark, folder))


def score_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted score of every question from text and asker history; held-out rows flagged."""
    return learn.score_regressor(_questions(spark, folder), _answers(spark, folder))


def question_topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Topic cluster of every question row by the words of its body."""
    return learn.question_topic_clusters(_questions(spark, folder))
