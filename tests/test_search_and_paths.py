"""The stored search index, language paths and askers' standing on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from threadlens.operators import activity, paths, search
from threadlens.plans import jobs
from threadlens.schema import ANSWERS, QUESTIONS, RAW_ANSWERS, RAW_QUESTIONS


def asked(spark, texts):
    return spark.createDataFrame([(i, "1", "NA", "NA", 1, t, b) for i, t, b in texts], RAW_QUESTIONS)


def test_stored_index_is_searched_without_the_questions(spark, tmp_path):
    index = f"{tmp_path}/index"
    rows = [(1, "Sort a list", None), (1, "Sort a list", None), (1, None, "Sort a list"), (2, "Sort", "CAFÉ c#"), (3, None, None)]
    search.build_index(asked(spark, rows), index)
    assert tuple(spark.read.parquet(f"{index}/totals").first()) == (4, 9)
    found = jobs.search_questions(spark, index, "café; C# sort; nothing; ?!")
    assert [(r.search, r.place, r.question_id) for r in found.orderBy("search", "place").collect()] == [
        ("C# sort", 1, 2), ("C# sort", 2, 1), ("café", 1, 2),
    ]
    assert "In(word" in found._jdf.queryExecution().toString()


def test_empty_table_can_be_searched(spark, tmp_path):
    search.build_index(asked(spark, []), f"{tmp_path}/index")
    assert search.search_index(spark, f"{tmp_path}/index").count() == 0


def test_paths_take_languages_of_later_days_only(spark):
    day = lambda n: dt.date(2010, 1, n)
    posts = [(1, 1, "Java"), (1, 1, "PHP"), (1, 2, "SQL Java"), (2, 1, "Java"), (2, 3, "SQL"), (3, 5, "CSS"), (None, 1, "CSS"), (4, 1, "none")]
    questions = spark.createDataFrame([(i, u, day(d), None, 1, "t", b) for i, (u, d, b) in enumerate(posts)], QUESTIONS)
    answers = spark.createDataFrame([(90, 2, None, 1, 1, "Ruby"), (91, 2, day(4), 1, 1, "PHP"), (91, 2, day(4), 1, 1, "PHP")], ANSWERS)
    found = {tuple(r.path): r.users for r in paths.language_paths(questions, answers).collect()}
    assert found == {("Java", "SQL"): 2, ("PHP", "SQL"): 1, ("Java", "PHP"): 1, ("SQL", "PHP"): 1, ("Java", "SQL", "PHP"): 1}
    assert [r.users for r in paths.language_paths(questions, answers, 0.5).collect()] == [2]
    assert paths.language_paths(questions.limit(0), answers.limit(0)).count() == 0
    with pytest.raises(ValueError):
        paths.language_paths(questions, answers, 0)


def test_answers_at_the_second_of_the_question_do_not_count(spark):
    at = "2010-01-02T00:00:0{}Z".format
    questions = spark.createDataFrame([(i, "7", at(s), "NA", 1, "t", "b") for i, s in ((1, 0), (2, 5), (2, 5), (3, 6))], RAW_QUESTIONS)
    times = [("2010-01-01T23:59:59Z", 4), (at(5), 2), (at(5), None), ("NA", 50)]
    answers = spark.createDataFrame([(10 + i, " 7", t, 99, s, "b") for i, (t, s) in enumerate(times)], RAW_ANSWERS)
    found = sorted(tuple(r) for r in activity.asker_standing(questions, answers).collect())
    assert found == [(1, 7, 1, 4), (2, 7, 1, 4), (2, 7, 1, 4), (3, 7, 3, 6)]


def test_words_are_counted_within_their_question(spark, capsys):
    rows = [(1, "To be", "or not to be"), (1, "To be", "or not to be"), (1, None, "?"), (2, "be", None)]
    questions = spark.createDataFrame(rows, "Id bigint, Title string, Body string")
    counted = search.counted_words(questions)
    counted.explain()
    # The only shuffle drops repeated rows.
    assert capsys.readouterr().out.count("Exchange") == 1
    found = sorted((r.question_id, r.length, [tuple(p) for p in r.postings]) for r in counted.collect())
    assert found == [
        (1, 0, [("", 1)]),
        (1, 6, [("", 1), ("be", 2), ("not", 1), ("or", 1), ("to", 2)]),
        (2, 1, [("", 1), ("be", 1)]),
    ]
