"""Text predicates with the whitespace and missing-value rules of the shop feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the feed loader reads as missing, besides NULL (the default
# missing-value tokens of the pandas CSV reader).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Unicode whitespace as Python's str.strip() sees it: tab to carriage return, the
# information separators \x1c-\x1f, space, next line, no-break space, ogham space
# mark, the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


# An address, one '@', a domain holding a dot, with nothing that is '@' or
# whitespace in any part; one trailing newline is tolerated, as Python's '$' does.
# Java's Unicode \s misses \x1c-\x1f, so they are listed by hand.
EMAIL_PATTERN = r"(?U)\A[^@\s\x1c-\x1f]+@[^@\s\x1c-\x1f]+\.[^@\s\x1c-\x1f]+\n?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` only removes spaces).

    ``btrim`` with the explicit character set runs natively, without a regex.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_missing(c) -> Column:
    """True for NULL or a missing-value token; never NULL."""
    c = _col(c)
    return c.isNull() | F.coalesce(c.isin(MISSING_TOKENS), F.lit(False))


def is_blank(c) -> Column:
    """Missing, or empty once surrounding whitespace is removed; never NULL."""
    return is_missing(c) | F.coalesce(ustrip(c) == "", F.lit(False))


def matches_email(c) -> Column:
    """The unstripped text is a well formed address; NULL gives False."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))
