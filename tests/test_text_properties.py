"""Text extraction on generated strings, checked against Python's regex engine.

Python's ``re`` scans left to right and takes the first listed alternative
that matches, the semantics the extractors promise; it serves as the
brute-force model. Strings are built from fragments that provoke the edge
cases: prefixes of terms, case variants, schemes, slashes, line breaks.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from threadlens.functions.text import HOST_REGEX, LANGUAGE_REGEX, language_terms, link_hosts

FRAGMENTS = [
    "Java", "script", "Javascript", "Py", "thon", "python", "C", "++", "#", "Go", "ogle",
    "Ruby", "PHP", "HTML", "CSS", "SQL", "My", "X", "http://", "https://", "HTTP://",
    "ftp://", "/", "//", "\n", "\r", " ", "a.example", ":80", '"', ">", "<", "é", "Ｐ",
]

texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=60))
def test_extractors_match_python_regex(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {
        r.i: (r.terms, r.hosts)
        for r in df.select("i", language_terms("t").alias("terms"), link_hosts("t").alias("hosts"))
        .collect()
    }
    for i, text in enumerate(batch):
        terms, hosts = got[i]
        if text is None:
            assert terms is None and hosts is None
            continue
        assert list(terms) == re.findall(LANGUAGE_REGEX, text), text
        assert list(hosts) == re.findall(HOST_REGEX, text), text
