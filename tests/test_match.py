"""Titles matched by similarity, against comparing all pairs of titles."""

from __future__ import annotations

import random
import re

import pytest

from threadlens.operators import match
from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS


def frames(spark, titles, answered):
    questions = [(i, "1", "NA", "NA", 1, t, "b") for i, t in titles]
    answers = [(10**6 + i, "2", "NA", i, 1, "b") for i in answered] + [(1, "2", "NA", None, 1, "b")]
    return spark.createDataFrame(questions, RAW_QUESTIONS), spark.createDataFrame(answers, RAW_ANSWERS)


def all_pairs(titles, answered, least):
    words = {}
    for i, t in titles:
        words.setdefault(i, set()).update(re.findall(r"[^\W_]+|[+#]", t.lower()) and re.findall(r"(?:[^\W_]|[+#])+", t.lower()) if t else ())
    found = set()
    for i, mine in words.items():
        if i in answered or not mine:
            continue
        scored = [(-len(mine & words[j]) / len(mine | words[j]), j) for j in answered if j in words]
        if scored and -min(scored)[0] >= least:
            found.add((i, min(scored)[1], -min(scored)[0]))
    return found


@pytest.mark.parametrize("least", [0.2, 0.5, 0.8, 1.0])
def test_equals_comparing_all_pairs(spark, least):
    rng = random.Random(11)
    vocabulary = ["how", "to", "in", "c++", "C#", "é"] + [f"w{i}" for i in range(40)]
    titles = [(1, None), (2, ""), (3, "?!"), (4, "How"), (5, "how"), (6, "TO how"), (6, "again how")]
    for i in range(10, 330):
        size = rng.choice((1, 2, 3, 4, 5, 6, 8, 12, 60))
        chosen = [rng.choice(vocabulary[: rng.choice((6, 46))]) for _ in range(size)]
        titles.append((i, (" how " if rng.random() < 0.5 else " ").join(chosen)))
    titles += [(i, " ".join(f"long{j}" for j in range(i % 7, 45 + i % 5))) for i in range(400, 420)]
    answered = {i for i, _ in titles if rng.random() < 0.6}
    found = match.match_unanswered_questions(*frames(spark, titles, answered), least)
    assert {tuple(r) for r in found.collect()} == all_pairs(titles, answered, least)


@pytest.mark.parametrize("least", [0.3, 0.5])
def test_large_groups_are_divided(spark, monkeypatch, least):
    monkeypatch.setattr(match, "MOST_COMPARED", 1)
    monkeypatch.setattr(match, "DEPTHS", ((12, 1), (9, 2), (7, 3)))
    rng = random.Random(5)
    titles = [(i, " ".join(rng.choices("abcdefghijklmnop", k=rng.choice((2, 4, 6, 8, 12, 30))))) for i in range(300)]
    answered = {i for i, _ in titles if rng.random() < 0.5}
    found = match.match_unanswered_questions(*frames(spark, titles, answered), least)
    assert {tuple(r) for r in found.collect()} == all_pairs(titles, answered, least)


def test_frequent_words_do_not_bring_all_pairs_together(spark):
    # 30 words in all: every title shares some with most others.
    rng = random.Random(6)
    titles = [(i, " ".join(rng.sample([f"w{j}" for j in range(30)], 7))) for i in range(4000)]
    questions, answers = frames(spark, titles, range(0, 4000, 2))
    sets = match._title_sets(questions, answers).selectExpr("words", "size(words) AS n", "question_id AS match_id", "answered")
    candidates = match._match_others(sets.where("not answered"), sets.where("answered"), 0.5)
    assert candidates.count() < 20 * len(titles)


def test_a_word_in_every_title_brings_no_titles_together(spark):
    titles = [(i, f"how to a{i} b{i} c{i} d{i}") for i in range(600)]
    questions, answers = frames(spark, titles, range(0, 600, 2))
    sets = match._title_sets(questions, answers).selectExpr("words", "size(words) AS n", "question_id AS match_id", "answered")
    candidates = match._match_others(sets.where("not answered"), sets.where("answered"), 0.5)
    assert candidates.count() == 0


def test_threshold_is_checked(spark):
    with pytest.raises(ValueError):
        match.match_unanswered_questions(*frames(spark, [(1, "a")], []), 0.1)
