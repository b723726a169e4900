"""Caller-supplied extractors applied to every row.

A plain Python function from text to a list of strings is wrapped in a
pandas UDF: rows travel to Python in Arrow batches and come back as one
array column, instead of one round trip per row. Prefer the native
extractors in ``threadlens.functions.text`` where they fit.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from threadlens.functions.text import LANGUAGE_REGEX

# Ship this module's functions to Python workers by value, so the extractor
# runs on executors where the package is not installed. A caller's own
# function must be importable there (installed, or sent with --py-files) or
# be defined in the calling script.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def text_extractor(fn: Callable[[str], Iterable[str] | None]) -> Callable[[Column | str], Column]:
    """Turn ``fn(text) -> strings`` into a column function; null text gives null."""

    def run(texts: pd.Series) -> pd.Series:
        def one(text):
            if text is None:
                return None
            found = fn(text)
            return None if found is None else [str(x) for x in found]

        return texts.map(one)

    udf = F.pandas_udf(run, ArrayType(StringType()))

    def apply(c: Column | str) -> Column:
        return udf(F.col(c) if isinstance(c, str) else c)

    return apply


_LANGUAGE_PATTERN = re.compile(LANGUAGE_REGEX)


def python_language_terms(text: str) -> list[str]:
    """Language mentions found by Python's ``re``; an example caller function.

    Python's and Java's engines both pick the first listed alternative at
    the leftmost position, so this equals the native ``language_terms``.
    """
    return _LANGUAGE_PATTERN.findall(text)


# The example extractor run over every question body, in DuckDB terms.
CUSTOM_BODY_EXTRACTOR_SQL = (
    "SELECT Id AS id, regexp_extract_all(Body, '" + LANGUAGE_REGEX + "', 0) AS extracted FROM questions"
)
