"""The command line lists and runs jobs."""

from __future__ import annotations

from threadlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("good_questions", "linked_hosts", "daily_user_score", "qa_report_refresh"):
        assert name in out
    assert "answer_latency_by_language" in available_jobs()


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
    assert "unknown job" in capsys.readouterr().err


def test_runs_a_job_into_a_table(spark, sf001, tmp_path):
    out = str(tmp_path / "good")
    assert main(["run", "good_questions", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_stream_command_processes_arrived_files(spark, tmp_path):
    from threadlens.schema import RAW_ANSWERS, RAW_QUESTIONS
    from threadlens.streaming import jobs as streaming

    q, a = str(tmp_path / "q"), str(tmp_path / "a")
    spark.createDataFrame(
        [(1, "3", "2010-01-01T00:00:00Z", "NA", 1, "t", "b")], RAW_QUESTIONS
    ).write.parquet(q)
    spark.createDataFrame(
        [(10 + i, "4", "2010-01-01T01:00:00Z", 1, 1, "b") for i in range(6)], RAW_ANSWERS
    ).write.parquet(a)
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "ckpt")
    args = ["stream", "good_questions", "--questions", q, "--answers", a,
            "--log", log, "--checkpoint", checkpoint, "--once"]
    assert main(args) == 0
    assert [tuple(r) for r in streaming.result(spark, "good_questions", log).collect()] == [(1, 6)]


def test_parameters_are_passed_to_the_job(spark, tmp_path, capsys):
    """The documents are made up; the last one is cut off on purpose."""
    for name in ("q", "a"):
        (tmp_path / name).write_text(
            '{"Id":1,"OwnerUserId":"5","CreationDate":"2010-03-31T23:00:00Z","Score":3}\n'
            '{"Id":2,"OwnerUserId":"5","CreationDate":"2010-04-01T00:00:00Z","Score":9}\n{"Id":3,"Own'
        )
    args = ["run", "period_user_report", "/none", "--out", str(tmp_path / "out")]
    given = {"start": "01-03-2010", "end": "31-03-2010", "questions": tmp_path / "q", "answers": tmp_path / "a", "damaged": tmp_path / "bad"}
    assert main(args + [x for k, v in given.items() for x in ("--set", f"{k}={v}")]) == 0
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [(5, 1, 1, 6)]
    assert spark.read.parquet(str(tmp_path / "bad" / "questions")).count() == 1
    assert main([*args, "--set", "nothing=1"]) == 2
    assert "start" in capsys.readouterr().err
