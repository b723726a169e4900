"""Threads as nested documents: taken apart again they give the rows they were made from."""

from __future__ import annotations

import pytest

from threadlens.plans import jobs
from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS
from threadlens.sources import documents, tables


def in_order(rows):
    """Distinct rows by their fields, nulls first and text by code point."""
    return sorted(set(rows), key=lambda row: [(v is not None, v if v is not None else 0) for v in row])


def expected(questions, answers):
    threads = {q.Id: ([], []) for q in questions if q.Id is not None}
    for q in questions:
        if q.Id is not None:
            threads[q.Id][0].append((q.OwnerUserId, q.CreationDate, q.ClosedDate, q.Score, q.Title, q.Body))
    for a in answers:
        if a.ParentId in threads:
            threads[a.ParentId][1].append((a.Id, a.OwnerUserId, a.CreationDate, a.Score, a.Body))
    return {i: (in_order(versions), in_order(given)) for i, (versions, given) in threads.items()}


def found(df):
    rows = df.collect()
    nested = {r.question_id: ([tuple(v) for v in r.versions], [tuple(a) for a in r.answers]) for r in rows}
    assert len(nested) == len(rows)
    return nested


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_hold_whole_threads(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    want = expected(tables.read_questions(spark, path).collect(), tables.read_answers(spark, path).collect())
    assert want and found(jobs.thread_documents(spark, path)) == want


def test_text_is_kept_exactly(spark, tmp_path):
    texts = [None, "", "NA", " a\t", "b\r\nc d", '{"x": "\\"}', "\U0001f600", "Ｐ", "\x00\x07", "é"]
    questions = [(1, t, None, "NA", None, t, t) for t in texts] + [(1, "", None, "NA", None, "", "")] + [(2, "5", "x", "y", 0, "t", "b")]
    answers = [(i % 3, t, None, 1, None, t) for i, t in enumerate(texts * 2)] + [(9, "1", "x", p, 1, "b") for p in (None, -1, 77)]
    q, a = spark.createDataFrame(questions, RAW_QUESTIONS), spark.createDataFrame(answers, RAW_ANSWERS)
    documents.export_documents(documents.nest_threads(q, a), f"{tmp_path}/threads")
    nested = found(documents.read_documents(spark, f"{tmp_path}/threads", documents.THREAD))
    assert nested == expected(q.collect(), a.collect())
    assert nested[2][1] == []


def test_no_questions_no_documents(spark):
    q, a = spark.createDataFrame([], RAW_QUESTIONS), spark.createDataFrame([(1, "1", "x", 1, 1, "b")], RAW_ANSWERS)
    assert documents.nest_threads(q, a).count() == 0
