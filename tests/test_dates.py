"""Dates are read as written in every session time zone."""

from __future__ import annotations

import datetime as dt

from threadlens.functions.parse import day_first_date, post_day
from threadlens.plans import jobs


def test_a_day_that_the_session_zone_skipped(spark):
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    rows = [("2011-12-30T10:00:00Z", "30-12-2011"), ("2011-02-30T10:00:00Z", "31-02-2011"), ("2011-12-30T24:00:00Z", "1-1-2011")]
    try:
        spark.conf.set(key, "Pacific/Apia")
        found = spark.createDataFrame(rows, "a string, b string").select(post_day("a"), day_first_date("b")).collect()
    finally:
        spark.conf.set(key, before)
    assert [tuple(r) for r in found] == [(dt.date(2011, 12, 30),) * 2, (None, None), (None, None)]


def test_an_open_ended_range(spark, sf001):
    rows = jobs.user_score_in_range(spark, sf001, "01-01-2008", "31-12-9999")
    assert rows.count() == jobs.user_score_in_range(spark, sf001, "01-01-2008", "31-12-2016").count() > 0
