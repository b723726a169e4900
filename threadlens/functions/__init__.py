"""Column expressions shared by the analyses."""

from threadlens.functions.parse import (
    day_first_date,
    owner_id,
    parse_day_first,
    post_day,
    post_epoch_seconds,
)
from threadlens.functions.text import (
    LANGUAGE_TERMS,
    language_terms,
    link_hosts,
)

__all__ = [
    "LANGUAGE_TERMS",
    "day_first_date",
    "language_terms",
    "link_hosts",
    "owner_id",
    "parse_day_first",
    "post_day",
    "post_epoch_seconds",
]
