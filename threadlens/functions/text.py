"""Extraction of language mentions and link hosts from post bodies.

Both are native regular expressions evaluated inside the JVM, so the scan of
bodies stays in whole-stage code generation with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Programming languages counted in post bodies, tried in this order at each
# position; the first that matches wins, so "Javascript" is read as "Java".
LANGUAGE_TERMS = (
    "Java",
    "Python",
    "C++",
    "C#",
    "Go",
    "Ruby",
    "Javascript",
    "PHP",
    "HTML",
    "CSS",
    "SQL",
)

_REGEX_SPECIAL = set("\\.^$|?*+()[]{}")


def regex_literal(text: str) -> str:
    """Escape a literal for use inside a regular expression."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in text)


def alternation(terms) -> str:
    """An ordered alternation: at each position the first listed term that matches wins."""
    return "|".join(regex_literal(t) for t in terms)


def guarded_alternation(terms) -> str:
    """The same alternation behind a look-ahead on the terms' first characters.

    Java's engine otherwise tries every branch at every position of the
    text; the look-ahead rejects most positions with one class test. The
    matches are unchanged: a match can only start at such a character.
    """
    firsts = "".join(sorted({("\\" + t[0]) if not t[0].isalnum() else t[0] for t in terms}))
    return f"(?=[{firsts}])(?:{alternation(terms)})"


LANGUAGE_REGEX = alternation(LANGUAGE_TERMS)

# A link is http:// or https:// (lower case), then the host: everything up to
# the next '/', which must come before any line feed. Case, port, quotes and
# carriage returns stay in the host.
HOST_REGEX = r"https?://([^/\n]*)/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def language_terms(c: Column | str, terms=LANGUAGE_TERMS) -> Column:
    """Every term mention in the text, in order, repeats kept; null for a null text."""
    return F.regexp_extract_all(_col(c), F.lit(guarded_alternation(terms)), F.lit(0))


def link_hosts(c: Column | str) -> Column:
    """Every linked host in the text, in order, repeats kept; null for a null text."""
    return F.regexp_extract_all(_col(c), F.lit(HOST_REGEX), F.lit(1))


def lower_words(c: Column | str) -> Column:
    """The words of a text in lower case, in order: runs of letters, numbers, ``+`` and ``#``."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{N}+#]+"), F.lit(0))


# DuckDB twins (RE2 also picks the leftmost, first-listed alternative).
LANGUAGE_TERMS_SQL = "regexp_extract_all({c}, '" + LANGUAGE_REGEX + "', 0)"
LINK_HOSTS_SQL = "regexp_extract_all({c}, '" + HOST_REGEX + "', 1)"
