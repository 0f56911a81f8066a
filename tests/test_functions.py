from decimal import Decimal

import datetime as dt

from pyspark.sql import functions as F

from salesflow.functions import (feed_date, is_blank, is_missing, matches_email, money, money_out_of_range,
                                 month_key, number, percent_change, truncated_int, ustrip)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_ustrip_removes_unicode_whitespace(spark):
    values = [" a ", "\ta b\t", " x ", "\x1cy\x1f", "\n\r z 　", "  ", None]
    assert one_col(spark, values, ustrip) == ["a", "a b", "x", "y", "z", "", None]


def test_missing_tokens_and_blanks(spark):
    values = [None, "", "NA", "n/a", "#N/A N/A", "None", "na", " NA", "\t", " ", "x"]
    assert one_col(spark, values, is_missing) == [True, True, True, True, True, True, False, False, False, False, False]
    assert one_col(spark, values, is_blank) == [True, True, True, True, True, True, False, False, True, True, False]


def test_email_pattern(spark):
    values = ["a@b.c", "a@b", "a@@b.c", " a@b.c", "a@b.c ", "a@b..c", "a@b.c\n", "a@b.c\r", "a b@c.d",
              "A@B.C", "a@b .c", None]
    assert one_col(spark, values, matches_email) == [True, False, False, False, False, True, True, False,
                                                     False, True, False, False]


def test_number_parsing(spark):
    values = ["3.0", " 2.7 ", "-0.001", "1e3", "+5", ".5", "5.", "free", "NaN", "1,250.00", "1d", "", None]
    assert one_col(spark, values, number) == [3.0, 2.7, -0.001, 1000.0, 5.0, 0.5, 5.0, None, None, None, None,
                                             None, None]
    assert one_col(spark, ["3.0", "3.7", "-2.0", "8", "2.7", "x"], truncated_int) == [3, 3, -2, 8, 2, None]


def test_money_rounds_half_away_from_zero(spark):
    values = ["1.005", "-1.005", "249.82", "0.00", "-0.001", "99999999.994", "99999999.995", "1e30", "free"]
    got = one_col(spark, values, money)
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("249.82"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("99999999.99"), None, None, None]
    assert one_col(spark, values, money_out_of_range) == [False, False, False, False, False, False, True, True,
                                                          False]


def test_feed_dates_are_strict(spark):
    values = ["2025-04-07", "2025-4-7", "2025-02-30", "13/04/2025", " 2025-04-07", "2025-04-07x", "", None]
    assert one_col(spark, values, feed_date) == [dt.date(2025, 4, 7), dt.date(2025, 4, 7), None, None, None,
                                                 None, None, None]
    assert one_col(spark, [dt.date(2025, 4, 7), None], month_key, "date") == ["2025-04", None]


def test_percent_change(spark):
    df = spark.createDataFrame([(Decimal("150.00"), Decimal("100.00")), (Decimal("0.00"), Decimal("150.00")),
                                (Decimal("50.00"), Decimal("0.00")), (Decimal("50.00"), None)],
                               "cur decimal(20,2), prev decimal(20,2)")
    got = [r[0] for r in df.select(percent_change("cur", "prev")).collect()]
    assert got == [Decimal("50.00"), Decimal("-100.00"), None, None]
