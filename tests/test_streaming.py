"""Streaming analyses over small files that arrive one after another."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import Counter

import pytest

from threadlens.operators import threads
from threadlens.operators.clean import clean_answers, clean_questions
from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS
from threadlens.sources.delimited import export_delimited
from threadlens.streaming import analyses, changelog, jobs
from threadlens.streaming.changelog import latest, run_to_changelog
from threadlens.streaming.ingest import ingest_available, read_ingested
from threadlens.streaming.sources import file_stream


# Builders of made-up raw rows that arrive as files.
def q_row(i, owner="1", date="2008-08-01T12:00:00Z", score=1):
    return (i, owner, date, "NA", score, "t", "Java http://h.example/")


def a_row(i, parent, owner="2", date="2008-08-01T13:00:00Z", score=1):
    return (i, owner, date, parent, score, "Go")


class Arrivals:
    """Drops batches of rows into watched folders as new Parquet files."""

    def __init__(self, spark, base):
        self.spark = spark
        self.base = base

    def drop(self, name, rows, schema):
        self.spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{self.base}/{name}")


@pytest.fixture
def arrivals(spark, tmp_path):
    return Arrivals(spark, str(tmp_path))


def _run_pair(spark, base, counters, keys, snapshot_every=2):
    # One file per micro-batch, so that a few files make several batches.
    q = file_stream(spark, f"{base}/questions", RAW_QUESTIONS, files_per_trigger=1)
    a = file_stream(spark, f"{base}/answers", RAW_ANSWERS, files_per_trigger=1)
    run_to_changelog(
        counters(q, a), f"{base}/log", f"{base}/checkpoint", keys, snapshot_every
    )


def test_good_questions_when_answers_come_first(spark, arrivals):
    base = arrivals.base
    arrivals.drop("answers", [a_row(100 + i, 1) for i in range(4)], RAW_ANSWERS)
    arrivals.drop("questions", [q_row(2)], RAW_QUESTIONS)
    _run_pair(spark, base, analyses.thread_counters, analyses.THREAD_KEYS)
    assert analyses.good_questions_result(spark, f"{base}/log").count() == 0

    arrivals.drop("answers", [a_row(200 + i, 1) for i in range(2)], RAW_ANSWERS)
    arrivals.drop("questions", [q_row(1)], RAW_QUESTIONS)
    _run_pair(spark, base, analyses.thread_counters, analyses.THREAD_KEYS)
    assert [tuple(r) for r in analyses.good_questions_result(spark, f"{base}/log").collect()] == [
        (1, 6)
    ]

    arrivals.drop("questions", [q_row(1)], RAW_QUESTIONS)
    _run_pair(spark, base, analyses.thread_counters, analyses.THREAD_KEYS)
    assert [tuple(r) for r in analyses.good_questions_result(spark, f"{base}/log").collect()] == [
        (1, 12)
    ]


def test_stream_results_equal_batch_results(spark, arrivals):
    base = arrivals.base
    qs = [q_row(1, owner="5"), q_row(2, owner="NA", score=-3), q_row(3, date="NA")]
    ans = [a_row(10 + i, 1, owner="7") for i in range(7)] + [a_row(30, 2, owner="NA")]
    arrivals.drop("questions", qs[:1], RAW_QUESTIONS)
    arrivals.drop("answers", ans[:3], RAW_ANSWERS)
    _run_pair(spark, base, analyses.same_day_counters, analyses.SAME_DAY_KEYS)
    arrivals.drop("questions", qs[1:], RAW_QUESTIONS)
    arrivals.drop("answers", ans[3:], RAW_ANSWERS)
    _run_pair(spark, base, analyses.same_day_counters, analyses.SAME_DAY_KEYS)
    got = analyses.same_day_result(spark, f"{base}/log")
    q = clean_questions(spark.createDataFrame(qs, RAW_QUESTIONS))
    a = clean_answers(spark.createDataFrame(ans, RAW_ANSWERS))
    want = threads.same_day_answerers(q, a)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_empty_log_reads_as_empty_result(spark, tmp_path):
    assert latest(spark, str(tmp_path / "none"), analyses.TERM_COUNTS, ["term"]).count() == 0


def test_restarted_import_keeps_every_row_once(spark, tmp_path):
    # Made-up answers, some with quoted commas, quotes and line breaks.
    rows = [(i, str(i % 3), "2008-08-01T00:00:00Z", 1, i, f'body {i}, "q"\r\nend') for i in range(9)]
    rows.append(rows[0])
    incoming, table, ckpt = (str(tmp_path / n) for n in ("in", "table", "ckpt"))
    first = spark.createDataFrame(rows[:4], RAW_ANSWERS)
    rest = spark.createDataFrame(rows[4:], RAW_ANSWERS)
    export_delimited(first, f"{tmp_path}/stage1")
    export_delimited(rest, f"{tmp_path}/stage2")
    shutil.copytree(f"{tmp_path}/stage1", incoming, ignore=shutil.ignore_patterns("_*", ".*"))

    def run():
        ingest_available(file_stream(spark, incoming, RAW_ANSWERS, fmt="csv"), table, ckpt)

    run()
    run()
    for part in (tmp_path / "stage2").glob("part-*"):
        shutil.copy(part, f"{incoming}/late-{part.name}")
    run()
    got = read_ingested(spark, table, RAW_ANSWERS)
    assert Counter(map(tuple, got.collect())) == Counter(rows)


def test_watermark_closes_days_and_drops_late_rows(spark, arrivals):
    base = arrivals.base
    schema_q = RAW_QUESTIONS
    arrivals.drop("answers", [], RAW_ANSWERS)

    def run():
        q = file_stream(spark, f"{base}/questions", schema_q)
        a = file_stream(spark, f"{base}/answers", RAW_ANSWERS)
        ingest_available(
            analyses.watermarked_daily_score(q, a, "1 day"), f"{base}/days", f"{base}/ckpt"
        )

    arrivals.drop("questions", [q_row(1, owner="4", date="2010-01-01T10:00:00Z", score=2),
                                q_row(2, owner="4", date="2010-01-01T11:00:00Z", score=3)], schema_q)
    run()
    arrivals.drop("questions", [q_row(3, owner="4", date="2010-01-05T10:00:00Z", score=1)], schema_q)
    run()
    # Far behind the watermark (2010-01-04T10:00): dropped.
    arrivals.drop("questions", [q_row(4, owner="4", date="2010-01-01T12:00:00Z", score=100)], schema_q)
    arrivals.drop("questions", [q_row(5, owner="4", date="2010-01-09T10:00:00Z", score=1)], schema_q)
    run()
    run()
    got = {(r.owner_user_id, r.day): r.total_score
           for r in read_ingested(spark, f"{base}/days", analyses.DAILY_SCORE).collect()}
    assert got[(4, dt.date(2010, 1, 1))] == 5
    assert (4, dt.date(2010, 1, 9)) not in got


def test_snapshots_give_the_same_result(spark, arrivals):
    base = arrivals.base
    for i in range(5):
        arrivals.drop("questions", [q_row(10 + i), q_row(10 + i)], RAW_QUESTIONS)
        arrivals.drop("answers", [a_row(100 + 10 * i + j, 10 + i) for j in range(i + 2)], RAW_ANSWERS)
    _run_pair(spark, base, analyses.thread_counters, analyses.THREAD_KEYS, snapshot_every=3)
    early = latest(spark, f"{base}/log", analyses.THREAD_COUNTS, analyses.THREAD_KEYS, upto=2)
    assert early.count() > 0
    with_snapshots = analyses.good_questions_result(spark, f"{base}/log")
    q = clean_questions(spark.read.parquet(f"{base}/questions"))
    a = clean_answers(spark.read.parquet(f"{base}/answers"))
    assert Counter(map(tuple, with_snapshots.collect())) == Counter(
        map(tuple, threads.good_questions(q, a).collect())
    )
    assert spark.read.parquet(f"{base}/log/snapshot_marks").count() > 0


@pytest.mark.parametrize("name", sorted(jobs.STREAMING_JOBS))
def test_a_stop_between_a_snapshot_and_its_commit_loses_nothing(spark, arrivals, monkeypatch, name):
    base = arrivals.base
    for i in range(2):
        arrivals.drop("questions", [q_row(10 + i), q_row(20 + i)], RAW_QUESTIONS)
        arrivals.drop("answers", [a_row(100 + 10 * i + j, 10 + i) for j in range(9)], RAW_ANSWERS)
    inputs = {"questions": f"{base}/questions", "answers": f"{base}/answers"}
    run = lambda log: jobs.run_until_idle(
        jobs.start(
            spark, name, inputs, f"{base}/{log}", f"{base}/{log}-checkpoint",
            once=True, snapshot_every=1, state_partitions=2, files_per_trigger=1,
        )
    )
    plain_writer = changelog._writer

    def stopping_writer(*settings):
        write = plain_writer(*settings)

        def write_and_stop(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after the write")

        return write_and_stop

    monkeypatch.setattr(changelog, "_writer", stopping_writer)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped after the write"):
            run("log")
    monkeypatch.setattr(changelog, "_writer", plain_writer)
    run("log")
    run("undisturbed")
    schema = spark.read.parquet(f"{base}/log/changes").drop("batch_id").schema
    keys = jobs.STREAMING_JOBS[name].keys
    found, expected = (
        Counter(map(tuple, latest(spark, f"{base}/{log}", schema, keys).collect())) for log in ("log", "undisturbed")
    )
    assert found == expected and found


def test_state_partitions_apply_to_the_new_stream_only(spark, arrivals):
    base = arrivals.base
    arrivals.drop("questions", [q_row(1)], RAW_QUESTIONS)
    arrivals.drop("answers", [a_row(10, 1)], RAW_ANSWERS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = file_stream(spark, f"{base}/questions", RAW_QUESTIONS)
    a = file_stream(spark, f"{base}/answers", RAW_ANSWERS)
    run_to_changelog(
        analyses.thread_counters(q, a), f"{base}/log", f"{base}/checkpoint",
        analyses.THREAD_KEYS, state_partitions=3,
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    offsets = open(f"{base}/checkpoint/offsets/0", encoding="utf-8").read()
    assert '"spark.sql.shuffle.partitions":"3"' in offsets


def test_tracked_hosts_keep_counting(spark, arrivals):
    base = arrivals.base
    tracked = spark.createDataFrame([("h.example",), ("h.example",), ("never.example",), (None,)], "host string")
    for total in (2, 4):
        arrivals.drop("questions", [q_row(total), q_row(total)], RAW_QUESTIONS)
        query = jobs.start(
            spark, "linked_hosts", {"questions": f"{base}/questions"}, f"{base}/log", f"{base}/checkpoint", once=True
        )
        jobs.run_until_idle(query)
        found = analyses.tracked_host_result(spark, f"{base}/log", tracked).collect()
        assert [tuple(r) for r in found] == [("h.example", total)]


def test_overdue_questions_in_any_order_and_after_restarts(spark, arrivals):
    base = arrivals.base
    day = lambda n, hour=12: f"2010-01-{n:02d}T{hour:02d}:00:00Z"
    arrivals.drop("answers", [a_row(50, 1, date=day(5)), a_row(51, 2, date=day(2))], RAW_ANSWERS)
    arrivals.drop("questions", [q_row(3, date=day(3))], RAW_QUESTIONS)
    _run_pair(spark, base, analyses.thread_times, analyses.THREAD_KEYS)
    result = lambda: {tuple(r) for r in analyses.overdue_result(spark, f"{base}/log").collect()}
    assert result() == {(3, None)}

    arrivals.drop("questions", [q_row(1, date=day(2)), q_row(2, date=day(1)), q_row(4, date=day(5, 13)), q_row(5, date="NA")], RAW_QUESTIONS)
    arrivals.drop("questions", [q_row(1, date=day(1)), q_row(None, date=day(6))], RAW_QUESTIONS)
    arrivals.drop("answers", [a_row(52, 3, date="NA"), a_row(53, None, date=day(4))], RAW_ANSWERS)
    _run_pair(spark, base, analyses.thread_times, analyses.THREAD_KEYS)
    # Exactly a day is in time: question 2 waited a day, question 4 has waited for less.
    assert result() == {(1, 4 * 86_400), (3, None)}
