"""Parsing numbers out of feed text, and money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesflow.functions.text import ustrip

# A number: optional sign, digits with an optional fraction, optional exponent.
# Anything else ('free', '1,250.00', 'NaN') is no number at all.
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact intermediate type used before rounding to cents.
_EXACT = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clean(c) -> Column:
    return ustrip(_col(c))


def number(c) -> Column:
    """The value as a double when the text is a number, else NULL."""
    s = _clean(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def truncated_int(c) -> Column:
    """The number truncated toward zero ('3.7' gives 3, '-2.0' gives -2)."""
    return number(c).try_cast("int")


def _rounded_cents(c) -> Column:
    s = _clean(c)
    return F.round(F.when(s.rlike(NUMBER_PATTERN), s.try_cast(_EXACT)), 2)


def money(c, precision: int = 10, scale: int = 2) -> Column:
    """The number rounded half away from zero to cents, as DECIMAL(precision, scale).

    Values whose rounded magnitude does not fit the type are NULL;
    ``money_out_of_range`` flags them.
    """
    r = _rounded_cents(c)
    return F.when(F.abs(r) < _limit(precision, scale), r.cast(f"decimal({precision},{scale})"))


def _limit(precision: int, scale: int):
    # A narrow literal type: comparing against DECIMAL(38,0) would widen past 38
    # digits and drop the cents of the other side before comparing.
    digits = precision - scale + 1
    return F.lit(10 ** (precision - scale)).cast(f"decimal({digits},0)")


def money_out_of_range(c, precision: int = 10, scale: int = 2) -> Column:
    """True when the text is a number whose rounded magnitude overflows the money type."""
    r = _rounded_cents(c)
    limit = 10 ** (precision - scale)
    too_big_exact = F.abs(r) >= _limit(precision, scale)
    # The exact parse gives NULL past 20 integer digits; the double still sees them.
    too_big_double = F.abs(number(c)) >= F.lit(float(limit))
    return F.coalesce(too_big_exact, too_big_double, F.lit(False))


def percent_change(current, previous) -> Column:
    """(current - previous) / previous * 100, half away from zero to two decimals.

    NULL when either side is NULL or the previous value is zero. Multiplying before
    dividing keeps the quotient's scale high enough that rounding happens once.
    """
    cur, prev = _col(current), _col(previous)
    ratio = (cur - prev) * F.lit(100) / F.nullif(prev, F.lit(0))
    return F.round(ratio, 2).cast("decimal(38,2)")
