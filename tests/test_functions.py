"""Edge cases of the parsing and extraction expressions."""

from __future__ import annotations

import datetime as dt

import pytest

from threadlens.functions import (
    day_first_date,
    language_terms,
    link_hosts,
    owner_id,
    parse_day_first,
    post_day,
    post_epoch_seconds,
)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(df.v)).collect()]


TERMS = [
    ("Hello Python Python Go and Ruby!", ["Python", "Python", "Go", "Ruby"]),
    ("Javascript JavaScript", ["Java", "Java"]),
    ("Google MySQL XHTML", ["Go", "SQL", "HTML"]),
    ("C C++ C#", ["C++", "C#"]),
    ("python java", []),
    ("Ｐｙｔｈｏｎ", []),
    ("PHPHP CSSQL", ["PHP", "CSS"]),
    (None, None),
]


def test_language_terms(spark):
    got = _one_column(spark, [t for t, _ in TERMS], language_terms)
    assert [list(g) if g is not None else None for g in got] == [e for _, e in TERMS]


HOSTS = [
    ("http://a.com/x https://a.com/y", ["a.com", "a.com"]),
    ("http://www.A.com:80/p", ["www.A.com:80"]),
    ("http://a.com", []),
    ('<a href="http://a.com">x</a>', ['a.com">x<']),
    ("http://a.com and http://b.com/", ["a.com and http:"]),
    ("http://a.com\nhttp://b.com/", ["b.com"]),
    ("http://a\rb/", ["a\rb"]),
    ("http:///x", [""]),
    ("HTTP://a.com/ ftp://a.com/", []),
    (None, None),
]


def test_link_hosts(spark):
    got = _one_column(spark, [t for t, _ in HOSTS], link_hosts)
    assert [list(g) if g is not None else None for g in got] == [e for _, e in HOSTS]


def test_post_day_reads_only_the_strict_form(spark):
    values = [
        "2008-08-01T23:59:59Z",
        "2008-08-01",
        "2008-08-01 12:00:00",
        "2008-08-01T12:00:00.347Z",
        "2008-08-01T12:00:00+00:00",
        "2008-02-30T00:00:00Z",
        "2008-08-01T25:00:00Z",
        "2012-02-29T00:00:00Z",
        "NA",
        None,
    ]
    got = _one_column(spark, values, post_day)
    assert got == [
        dt.date(2008, 8, 1),
        None,
        None,
        None,
        None,
        None,
        None,
        dt.date(2012, 2, 29),
        None,
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_dates_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        values = ["2009-01-01T00:30:00Z", "2010-03-14T02:30:00Z", "1970-01-01T00:00:01Z"]
        assert _one_column(spark, values, post_day) == [
            dt.date(2009, 1, 1),
            dt.date(2010, 3, 14),
            dt.date(1970, 1, 1),
        ]
        assert _one_column(spark, values, post_epoch_seconds) == [
            1230769800,
            1268533800,
            1,
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_owner_id(spark):
    values = ["26", " 26", "26\t", "NA", "", "12.0", "NaN", "null", "user1234", "-1", "+5",
              "3000000000", "99999999999999999999", None]
    got = _one_column(spark, values, owner_id)
    assert got == [26, 26, 26, None, None, None, None, None, None, -1, None,
                   3000000000, None, None]


def test_day_first_date(spark):
    values = ["01-01-2008", "31-02-2015", "2014-01-01", "29-02-2012", "1-1-2008",
              "01-01-2008x", None]
    got = _one_column(spark, values, day_first_date)
    assert got == [dt.date(2008, 1, 1), None, None, dt.date(2012, 2, 29), None, None, None]


def test_parse_day_first_parameter():
    assert parse_day_first("01-01-2009") == dt.date(2009, 1, 1)
    for bad in ["31-02-2015", "2008-01-01", "1-1-2008", None]:
        with pytest.raises(ValueError):
            parse_day_first(bad)
