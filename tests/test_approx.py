"""Sketch estimates against exact answers, and the sampler's guarantees."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from oracle import duckdb_over
from threadlens.functions.parse import DAY_SQL, EPOCH_SQL, OWNER_SQL, sql
from threadlens.functions.text import LANGUAGE_TERMS_SQL, LINK_HOSTS_SQL
from threadlens.plans import jobs

OWNER = sql(OWNER_SQL, "OwnerUserId")
DAY = sql(DAY_SQL, "CreationDate")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_daily_active_users_within_ten_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = dict(
        duckdb_over(folder).execute(
            f"""SELECT day, count(DISTINCT owner) FROM (
                  SELECT {OWNER} AS owner, {DAY} AS day FROM questions
                  UNION ALL SELECT {OWNER}, {DAY} FROM answers)
                WHERE owner IS NOT NULL AND day IS NOT NULL GROUP BY day"""
        ).fetchall()
    )
    got = {r.day: r.users for r in jobs.approx_daily_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.1 * exact[d] for d in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_answerers_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = duckdb_over(folder).execute(
        f"SELECT count(DISTINCT {OWNER}) FROM answers"
    ).fetchone()[0]
    got = jobs.approx_distinct_answerers(spark, folder).first().answerers
    assert abs(got - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_score_quantiles_within_rank_tolerance(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = duckdb_over(folder).execute(
        f"SELECT year({DAY}), Score FROM questions WHERE {DAY} IS NOT NULL AND Score IS NOT NULL"
    ).fetchall()
    by_year: dict[int, list[int]] = {}
    for year, score in rows:
        by_year.setdefault(year, []).append(score)
    got = {r.year: r for r in jobs.approx_score_quantiles(spark, folder).collect()}
    assert set(got) == set(by_year)
    for year, scores in by_year.items():
        scores.sort()
        n = len(scores)
        for q, value in ((0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks, f"{value} does not occur in {year}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_top_hosts_report_heavy_hitters(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    hosts = sql(LINK_HOSTS_SQL, "Body")
    exact = Counter(
        dict(
            duckdb_over(folder).execute(
                f"SELECT host, count(*) FROM (SELECT unnest({hosts}) AS host FROM questions) GROUP BY host"
            ).fetchall()
        )
    )
    total = sum(exact.values())
    got = {r.host: r.links for r in jobs.approx_top_hosts(spark, folder).collect()}
    for host, n in exact.items():
        if n >= 0.01 * total:
            assert host in got
        if n < 0.005 * total:
            assert host not in got
    for host, est in got.items():
        assert abs(est - exact[host]) <= 0.05 * exact[host]


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    whole = sorted(r["Id"] for r in jobs.sample_questions(spark, sf001).collect())
    try:
        spark.conf.set(key, "64k")
        split = sorted(r["Id"] for r in jobs.sample_questions(spark, sf001).collect())
    finally:
        spark.conf.set(key, before)
    assert whole == split and whole


def test_sample_is_a_repeatable_sub_multiset(spark, sf001):
    first = jobs.sample_questions(spark, sf001).collect()
    again = jobs.sample_questions(spark, sf001).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    source = Counter(map(tuple, spark.read.parquet(f"{sf001}/questions.parquet").collect()))
    picked = Counter(map(tuple, first))
    assert all(source[row] >= k for row, k in picked.items())
    n = sum(source.values())
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_answer_latency_by_language_within_rank_tolerance(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    terms = sql(LANGUAGE_TERMS_SQL, "Body")
    epoch = sql(EPOCH_SQL, "CreationDate")
    rows = duckdb_over(folder).execute(
        f"""WITH q AS (SELECT Id, min({epoch}) AS asked FROM questions GROUP BY Id),
                a AS (SELECT ParentId, min({epoch}) AS first FROM answers GROUP BY ParentId),
                d AS (SELECT q.Id, a.first - q.asked AS s FROM q JOIN a ON a.ParentId = q.Id
                      WHERE q.asked IS NOT NULL AND a.first IS NOT NULL),
                t AS (SELECT DISTINCT Id, unnest({terms}) AS term FROM questions)
            SELECT t.term, d.s FROM t JOIN d ON d.Id = t.Id"""
    ).fetchall()
    by_term: dict[str, list[int]] = {}
    for term, seconds in rows:
        by_term.setdefault(term, []).append(seconds)
    got = {r.term: r for r in jobs.answer_latency_by_language(spark, folder).collect()}
    assert set(got) == set(by_term) and by_term
    for term, values in by_term.items():
        values.sort()
        n = len(values)
        assert got[term].questions == n
        for q, value in ((0.5, got[term].median_seconds), (0.9, got[term].p90_seconds)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1e-9
