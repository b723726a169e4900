"""Physical plans: native text scans, pruned columns, pushed filters."""

from __future__ import annotations

import pytest

from threadlens.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job, schema",
    [
        (jobs.language_mentions, "struct<Body:string>"),
        (jobs.linked_hosts, "struct<Body:string>"),
        (jobs.question_count_per_language, "struct<Id:bigint,Body:string>"),
    ],
)
def test_text_jobs_run_without_python(spark, sf001, capsys, job, schema):
    plan = _plan(job(spark, sf001), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert f"ReadSchema: {schema}" in plan


def test_range_filter_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(jobs.user_score_in_range(spark, sf001), capsys)
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(CreationDate,2008-01-01)" in plan
    assert "LessThan(CreationDate,2009-01-01U)" in plan


def test_scores_read_three_columns(spark, sf001, capsys):
    plan = _plan(jobs.daily_user_score(spark, sf001), capsys)
    assert "ReadSchema: struct<OwnerUserId:string,CreationDate:string,Score:bigint>" in plan


def test_thread_counts_shuffle_only_keys(spark, sf001, capsys):
    plan = _plan(jobs.good_questions(spark, sf001), capsys)
    assert "ReadSchema: struct<Id:bigint>" in plan
    assert "ReadSchema: struct<ParentId:bigint>" in plan
