"""Models judged on held-out questions of built data with a planted signal."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from threadlens.operators import learn
from threadlens.operators.clean import clean_answers, clean_questions
from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS

# Made-up vocabulary for the built questions.
PLAIN = ["loop", "array", "index", "string", "parse", "number", "value", "list", "map", "key"]
OTHER = ["socket", "thread", "packet", "server", "client", "port", "stream", "buffer", "lock"]


def _questions(spark, rows):
    return clean_questions(spark.createDataFrame(rows, RAW_QUESTIONS))


def test_closure_model_separates_planted_signal(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1, 1201):
        dup = rng.random() < 0.3
        words = rng.sample(PLAIN, 5) + (["duplicate", "again"] if dup else [])
        closed = rng.random() < (0.9 if dup else 0.05)
        rows.append((i, str(i % 40), "2010-01-01T00:00:00Z",
                     "2010-02-01T00:00:00Z" if closed else "NA", 1,
                     " ".join(words[:3]), "<p>" + " ".join(words) + "</p>"))
    scored = learn.closure_classifier(_questions(spark, rows)).cache()
    assert scored.count() == len(rows)
    assert scored.where("held_out").count() > 150
    assert learn.area_under_roc(scored) > 0.85


def test_score_model_beats_the_mean(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1, 1201):
        asker = rng.choice([1, 2, 3])
        code = rng.random() < 0.5
        score = {1: 40, 2: 5, 3: 0}[asker] + (10 if code else 0) + rng.randint(-3, 3)
        body = "<p>" + " ".join(rng.sample(PLAIN, 4)) + "</p>" + ("<pre><code>x</code></pre>" if code else "")
        rows.append((i, str(asker), "2010-01-01T00:00:00Z", "NA", score, "t", body))
    q = _questions(spark, rows)
    everything = learn.score_regressor(q, clean_answers(spark.createDataFrame([], RAW_ANSWERS))).cache()
    assert everything.count() == len(rows)
    scored = everything.where("held_out")
    train_mean = q.where(~learn.held_out()).agg(F.avg("score")).first()[0]
    model_err = scored.agg(F.avg(F.abs(F.col("score") - F.col("predicted_score")))).first()[0]
    mean_err = scored.agg(F.avg(F.abs(F.col("score") - F.lit(train_mean)))).first()[0]
    assert scored.count() > 150
    assert model_err < 0.5 * mean_err


def test_score_model_learns_from_words_and_answers(spark):
    """Every asker has one question; a word and the asker's answers carry the signal."""
    rng = random.Random(4)
    rows, answers = [], []
    for i in range(1, 1201):
        word, expert = rng.random() < 0.5, rng.random() < 0.5
        score = 2 + 10 * word + 10 * expert + rng.randint(-1, 1)
        body = "<p>" + " ".join(rng.sample(PLAIN, 4) + ["R" if word else "C"]) + "</p>"
        owner = "NA" if i % 50 == 0 else str(i)
        rows.append((i, owner, "2010-01-01T00:00:00Z", "NA", score, "t", body))
        answers.append((10_000 + i, owner, "2010-01-02T00:00:00Z", 1, 20 * expert, "a"))
    q = _questions(spark, rows)
    scored = learn.score_regressor(q, clean_answers(spark.createDataFrame(answers, RAW_ANSWERS))).cache()
    assert scored.count() == len(rows)
    median = scored.where("not held_out").agg(F.percentile("score", 0.5)).first()[0]
    errors = scored.where("held_out").agg(
        F.avg(F.abs(F.col("score") - F.col("predicted_score"))), F.avg(F.abs(F.col("score") - median))
    ).first()
    assert errors[0] < 0.6 * errors[1]


def test_topics_follow_vocabularies(spark):
    rng = random.Random(3)
    rows, truth = [], {}
    for i in range(1, 401):
        group = i % 2
        words = rng.sample(PLAIN if group else OTHER, 6)
        rows.append((i, "1", "2010-01-01T00:00:00Z", "NA", 1, "t", "<p>" + " ".join(words) + "</p>"))
        truth[i] = group
    topics = {r.id: r.topic for r in learn.question_topic_clusters(_questions(spark, rows), topics=2).collect()}
    assert set(topics) == set(truth)
    pairs = {(truth[i], topics[i]) for i in truth}
    assert len(pairs) == 2
