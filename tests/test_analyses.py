"""Hand-built cases for the analyses: thresholds, repeats, null owners, order.

Rows are written in the raw form (text owners and dates) and go through the
same cleaning as the real tables.
"""

from __future__ import annotations

import datetime as dt

import pytest

from threadlens.operators import scores, threads
from threadlens.operators.clean import clean_answers, clean_questions
from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS


# Builders of made-up raw rows for the cases below.
def q_row(i, owner="1", date="2008-08-01T12:00:00Z", score=1, body="", closed="NA"):
    return (i, owner, date, closed, score, "t", body)


def a_row(i, parent, owner="2", date="2008-08-01T13:00:00Z", score=1, body=""):
    return (i, owner, date, parent, score, body)


@pytest.fixture
def make(spark):
    def build(qs, ans):
        q = clean_questions(spark.createDataFrame(qs, RAW_QUESTIONS))
        a = clean_answers(spark.createDataFrame(ans, RAW_ANSWERS))
        return q, a

    return build


def test_daily_score_sums_questions_and_answers(make):
    q, a = make(
        [q_row(1, owner="5", score=3), q_row(2, owner="NA", score=1),
         q_row(3, owner="NA", score=-4), q_row(4, owner="6", date="NA", score=9)],
        [a_row(10, 1, owner="5", score=3)],
    )
    got = {(r.owner_user_id, r.day): r.total_score for r in scores.daily_user_score(q, a).collect()}
    day = dt.date(2008, 8, 1)
    assert got == {(5, day): 6, (None, day): -3}


def test_daily_score_order_and_null_totals(make):
    q, a = make(
        [q_row(1, owner="7", date="2008-08-02T00:00:00Z"), q_row(2, owner="NA"),
         q_row(3, owner="3", score=None)],
        [],
    )
    rows = scores.daily_user_score(q, a).collect()
    assert [(r.owner_user_id, r.day.isoformat(), r.total_score) for r in rows] == [
        (None, "2008-08-01", 1),
        (3, "2008-08-01", None),
        (7, "2008-08-02", 1),
    ]


def test_range_includes_both_ends(make):
    q, a = make(
        [q_row(1, date="2007-12-31T23:59:59Z", score=1),
         q_row(2, date="2008-01-01T00:00:00Z", score=2),
         q_row(3, date="2009-01-01T23:59:00Z", score=4),
         q_row(4, date="2009-01-02T00:00:00Z", score=8)],
        [],
    )
    rows = scores.user_score_in_range(q).collect()
    assert [(r.owner_user_id, r.total_score) for r in rows] == [(1, 6)]


def test_range_rejects_unreal_bounds(make):
    q, _ = make([q_row(1)], [])
    with pytest.raises(ValueError):
        scores.user_score_in_range(q, "31-02-2015", "01-03-2015")


def test_good_questions_threshold_and_repeats(make):
    qs = [q_row(1), q_row(2), q_row(3), q_row(4), q_row(4)]
    ans = (
        [a_row(100 + i, 2) for i in range(5)]
        + [a_row(200 + i, 3) for i in range(6)]
        + [a_row(300 + i, 4) for i in range(3)]
        + [a_row(400 + i, 99) for i in range(6)]
        + [a_row(500, None), a_row(501, -1)]
    )
    q, a = make(qs, ans)
    assert [tuple(r) for r in threads.good_questions(q, a).collect()] == [(3, 6), (4, 6)]
    assert threads.good_question_count(q, a).first()[0] == 2
    counts = {r.question_id: r.answers for r in threads.thread_answer_counts(q, a).collect()}
    assert counts == {1: 0, 2: 5, 3: 6, 4: 3}
    assert sorted(r[0] for r in threads.unanswered_questions(q, a).collect()) == [1]


def test_good_question_count_is_zero_when_none(make):
    q, a = make([q_row(1)], [a_row(2, 1)])
    assert threads.good_question_count(q, a).first()[0] == 0


def test_prolific_thresholds_are_strict(make):
    ans = (
        [a_row(1000 + i, 1, owner="50", score=10) for i in range(50)]
        + [a_row(2000 + i, 1, owner="51", score=0) for i in range(51)]
        + [a_row(3000, 1, owner="52", score=501)]
        + [a_row(3001, 1, owner="53", score=500)]
    )
    q, a = make([q_row(1)], ans)
    rows = threads.prolific_answerers(a).collect()
    assert [tuple(r) for r in rows] == [(51, 51, 0), (52, 1, 501)]


def test_same_day_rules(make):
    qs = [q_row(1, date="2008-08-01T23:59:00Z")] + [q_row(10 + i) for i in range(6)]
    qs.append(q_row(20, date="2008-08-01T00:00:00Z"))
    ans = (
        [a_row(100 + i, 1, owner="9", date="2008-08-02T00:01:00Z") for i in range(6)]
        + [a_row(200 + i, 10 + i, owner="8") for i in range(6)]
        + [a_row(300 + i, 20, owner="7", date="2008-08-01T23:00:00Z") for i in range(6)]
    )
    q, a = make(qs, ans)
    assert [tuple(r) for r in threads.same_day_answerers(q, a).collect()] == [(7, 20, 6)]


def test_active_users_keeps_repeats_unless_distinct(make):
    qs = [q_row(1), q_row(2), q_row(3)]
    ans = (
        [a_row(1000 + i, 1, owner="4") for i in range(6)]
        + [a_row(2000 + i, 2, owner="4") for i in range(6)]
        + [a_row(3000 + i, 3, owner="4", date="2008-08-05T10:00:00Z") for i in range(40)]
        + [a_row(4000 + i, 3, owner="NA") for i in range(51)]
    )
    q, a = make(qs, ans)
    assert [r.user_id for r in threads.active_users(q, a).collect()] == [4, 4, 4]
    assert [r.user_id for r in threads.active_users(q, a, distinct=True).collect()] == [4]


def test_periods_skip_unreadable_and_inverted(spark, make):
    q, _ = make([q_row(1, date="2012-02-29T10:00:00Z", score=5),
                 q_row(2, date="2014-03-01T10:00:00Z", score=7)], [])
    periods = spark.createDataFrame(
        [("leap", "29-02-2012", "01-03-2012"), ("inverted", "01-06-2014", "01-01-2014"),
         ("iso", "2014-01-01", "31-12-2014"), ("open", "01-01-2014", None),
         ("both", "01-01-2012", "31-12-2014")],
        "period_name string, start_text string, end_text string",
    )
    got = {(r.period_name, r.owner_user_id): r.total_score
           for r in scores.user_score_by_period(q, periods).collect()}
    assert got == {("leap", 1): 5, ("both", 1): 12}


def test_running_score_treats_null_days_as_zero(make):
    q, a = make([q_row(1, owner="3", date="2008-08-01T00:00:00Z", score=2),
                 q_row(2, owner="3", date="2008-08-02T00:00:00Z", score=None),
                 q_row(3, owner="3", date="2008-08-03T00:00:00Z", score=5)], [])
    rows = sorted(scores.user_running_score(q, a).collect(), key=lambda r: r.day)
    assert [(r.total_score, r.running_score) for r in rows] == [(2, 2), (None, 2), (5, 7)]


def test_weekly_score_starts_on_monday(make):
    q, a = make([q_row(1, date="2016-12-31T10:00:00Z"), q_row(2, date="2017-01-02T10:00:00Z")], [])
    weeks = sorted(r.week_start.isoformat() for r in scores.weekly_user_score(q, a).collect())
    assert weeks == ["2016-12-26", "2017-01-02"]


def test_wide_periods_are_clipped_to_the_data(spark, make):
    q, _ = make([q_row(1, date="2012-02-29T10:00:00Z", score=5)], [])
    periods = spark.createDataFrame(
        [("forever", "01-01-0001", "31-12-9999")],
        "period_name string, start_text string, end_text string",
    )
    assert scores.period_days(periods, dt.date(2012, 1, 1), dt.date(2012, 12, 31)).count() == 366
    got = [tuple(r) for r in scores.user_score_by_period(q, periods).collect()]
    assert got == [("forever", 1, 5)]


def test_streaks_pick_the_longest_then_earliest_run(make):
    dates = ["2010-01-01", "2010-01-02", "2010-01-02", "2010-01-05", "2010-01-06",
             "2010-01-09", "2010-01-10", "2010-01-11", "2010-01-20", "2010-01-21", "2010-01-22"]
    q, a = make([q_row(i, owner="4", date=f"{d}T10:00:00Z") for i, d in enumerate(dates)],
                [a_row(100, 1, owner="4", date="2010-01-03T23:00:00Z"),
                 a_row(101, 1, owner="NA", date="2010-01-03T23:00:00Z"),
                 a_row(102, 1, owner="9", date="NA")])
    rows = [tuple(r) for r in scores.user_activity_streaks(q, a).collect()]
    assert rows == [(4, 11, 3, dt.date(2010, 1, 1), dt.date(2010, 1, 3))]
