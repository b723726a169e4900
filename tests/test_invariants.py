"""Relations that must hold between analyses, and across session settings."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from threadlens.operators import scores
from threadlens.plans import jobs


def _multiset(df):
    return Counter(map(tuple, df.collect()))


def test_daily_totals_add_up_to_all_dated_scores(spark, sf001):
    q, a = jobs.clean_questions(spark, sf001), jobs.clean_answers(spark, sf001)
    daily = jobs.daily_user_score(spark, sf001).agg(F.sum("total_score")).first()[0]
    dated = (
        scores.posts(q, a).where(F.col("day").isNotNull()).agg(F.sum("score")).first()[0]
    )
    assert daily == dated


def test_range_total_is_the_sum_of_question_days(spark, sf001):
    q, a = jobs.clean_questions(spark, sf001), jobs.clean_answers(spark, sf001)
    empty_answers = a.limit(0)
    days = scores.daily_totals(q, empty_answers).where(
        F.col("day").between("2008-01-01", "2009-01-01")
    )
    by_day = days.groupBy("owner_user_id").agg(F.sum("total_score").alias("total_score"))
    assert _multiset(jobs.user_score_in_range(spark, sf001)) == _multiset(by_day)


def test_count_is_the_size_of_the_list(spark, sf001):
    listed = jobs.good_questions(spark, sf001).count()
    assert jobs.good_question_count(spark, sf001).first()[0] == listed > 0


def test_prolific_answerers_are_in_user_totals(spark, sf001):
    prolific = {r.user_id for r in jobs.prolific_answerers(spark, sf001).collect()}
    stats = {r.user_id: r for r in jobs.user_answer_stats(spark, sf001).collect()}
    for user in prolific - {None}:
        assert stats[user].answers > 50 or stats[user].total_score > 500


SETTINGS = [
    {"spark.sql.session.timeZone": "America/Los_Angeles"},
    {"spark.sql.session.timeZone": "Pacific/Kiritimati"},
    {"spark.sql.ansi.enabled": "false"},
    {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
]
STABLE_JOBS = [
    "daily_user_score",
    "user_score_in_range",
    "same_day_answerers",
    "first_answer_delay",
    "weekly_user_score",
    "clean_questions",
]


@pytest.fixture(scope="module")
def baseline(spark, sf001):
    return {name: _multiset(getattr(jobs, name)(spark, sf001)) for name in STABLE_JOBS}


@pytest.mark.parametrize("settings", SETTINGS, ids=lambda s: ",".join(f"{k}={v}" for k, v in s.items()))
def test_results_do_not_depend_on_session_settings(spark, sf001, baseline, settings):
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        for name in STABLE_JOBS:
            assert _multiset(getattr(jobs, name)(spark, sf001)) == baseline[name], name
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
