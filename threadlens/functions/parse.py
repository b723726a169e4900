"""Parsing of raw text fields into typed values.

Every parser is lenient: a value that does not have the expected form becomes
null instead of failing the job, which matters because Spark runs with ANSI
mode on by default and a plain cast of ``NA`` would throw.

Each Spark expression has a DuckDB twin (``*_SQL`` templates with a ``{c}``
placeholder) used by the reference SQL that the tests compare against.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from owner ids: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# Post timestamps are written as yyyy-MM-ddTHH:mm:ssZ in UTC; anything else
# (date only, space for T, fractional seconds, +00:00 offset) is not read.
ISO_SECOND_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z$"
)

# Period bounds are written day first: dd-MM-yyyy.
DAY_FIRST_REGEX = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"

_DIGITS_REGEX = r"^-?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def owner_id(c: Column | str) -> Column:
    """Owner id text to BIGINT.

    Trimmed of white space, the text must be an optional minus sign and
    decimal digits that fit in 64 bits; ``NA``, empty, ``12.0``, ``NaN`` and
    letters give null.
    """
    trimmed = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(trimmed.rlike(_DIGITS_REGEX), trimmed.try_cast("bigint"))


def post_day(c: Column | str) -> Column:
    """Calendar date of a ``yyyy-MM-ddTHH:mm:ssZ`` timestamp, as written.

    The time must name a real instant (no 30 February, no hour 25). The date
    is taken from the text with no zone shift, so the result does not depend
    on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_SECOND_REGEX), F.substring(c, 1, 10).try_cast("date"))


def post_epoch_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01T00:00:00Z of a ``yyyy-MM-ddTHH:mm:ssZ`` text.

    Computed from the parsed date and the clock fields, so it is exact in
    every session time zone (no daylight-saving shifts).
    """
    c = _col(c)
    day = post_day(c)
    clock = (
        F.substring(c, 12, 2).cast("bigint") * 3600
        + F.substring(c, 15, 2).cast("bigint") * 60
        + F.substring(c, 18, 2).cast("bigint")
    )
    return F.when(day.isNotNull(), F.unix_date(day).cast("bigint") * 86400 + clock)


def day_first_date(c: Column | str) -> Column:
    """A ``dd-MM-yyyy`` text naming a real calendar day to DATE, else null."""
    c = _col(c)
    return F.when(
        c.rlike(DAY_FIRST_REGEX),
        F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2)).try_cast("date"),
    )


def parse_day_first(text: str) -> _dt.date:
    """Parse one ``dd-MM-yyyy`` parameter; a bound that is not a real date raises."""
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text):
        raise ValueError(f"date bound {text!r} is not written dd-MM-yyyy")
    return _dt.datetime.strptime(text, "%d-%m-%Y").date()


# DuckDB twins of the expressions above.
_WS_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
OWNER_SQL = (
    "CASE WHEN regexp_full_match(trim({c}, " + _WS_SQL + "), '-?[0-9]+') "
    "THEN TRY_CAST(trim({c}, " + _WS_SQL + ") AS BIGINT) END"
)
STRICT_TS_SQL = (
    "CASE WHEN regexp_full_match({c}, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
    "THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ') END"
)
DAY_SQL = "CAST(" + STRICT_TS_SQL + " AS DATE)"
EPOCH_SQL = "CAST(epoch(" + STRICT_TS_SQL + ") AS BIGINT)"
DAY_FIRST_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE) END"
)


def sql(template: str, column: str) -> str:
    """Fill a DuckDB template with a column name."""
    return template.format(c=column)
