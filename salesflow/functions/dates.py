"""Strict date parsing for feed text and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day, nothing around them.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_date(c) -> Column:
    """The date written as yyyy-M-d when it is a real calendar date, else NULL.

    '2025-4-7' parses; '2025-02-30', '13/04/2025' and padded text do not.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def month_key(c) -> Column:
    """'yyyy-MM' of a date; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")
