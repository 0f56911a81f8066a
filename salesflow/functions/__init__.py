"""Column expressions shared by the jobs: text cleaning, number and date parsing, money."""

from salesflow.functions.text import (EMAIL_PATTERN, MISSING_TOKENS, WHITESPACE, is_blank,
                                      is_missing, matches_email, ustrip)
from salesflow.functions.numbers import (NUMBER_PATTERN, money, money_out_of_range, number,
                                         percent_change, truncated_int)
from salesflow.functions.dates import DATE_PATTERN, feed_date, month_key

__all__ = [
    "EMAIL_PATTERN", "MISSING_TOKENS", "WHITESPACE", "is_blank", "is_missing", "matches_email",
    "ustrip", "NUMBER_PATTERN", "money", "money_out_of_range", "number", "percent_change",
    "truncated_int", "DATE_PATTERN", "feed_date", "month_key",
]
