"""Column expressions for keys, date text and calendar arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run the same in every operator that uses them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text must be a four-digit year, then month and day of one or two digits
# separated by '-' or '/', or eight digits yyyyMMdd.
DELIMITED_DATE = r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}\z"
COMPACT_DATE = r"^[0-9]{8}\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def pad_key(c, width: int = 5) -> Column:
    """Left-pad a key with zeros to ``width``; longer keys are never cut."""
    k = col(c)
    return F.when(F.length(k) < width, F.lpad(k, width, "0")).otherwise(k)


def parse_date_text(c) -> Column:
    """Parse date text written yyyy-M-d, yyyy/M/d or yyyyMMdd; anything else,
    including impossible dates such as 2018-10-32, becomes NULL.

    Once the shape is checked, Spark's own date cast does the parsing and
    rejects impossible dates; it is much cheaper than a pattern formatter. Most
    dates are written yyyy-MM-dd, which their hyphens and last digit tell from all
    other text that the cast accepts, so that only the rest is matched with patterns."""
    s = col(c).cast("string")
    usual = ((F.length(s) == 10) & (F.substring(s, 5, 1) == "-") & (F.substring(s, 8, 1) == "-")
             & F.substring(s, -1, 1).between("0", "9"))
    compact = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    return (F.when(usual, s.try_cast("date"))
            .when(s.rlike(DELIMITED_DATE), F.translate(s, "/", "-").try_cast("date"))
            .when(s.rlike(COMPACT_DATE), compact.try_cast("date")))


def first_of_month(c) -> Column:
    return F.trunc(col(c), "month")


def month_diff(start, end) -> Column:
    """Whole months from ``start`` to ``end``, ignoring the day of the month."""
    a, b = col(start), col(end)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def sales_days_between(start, end) -> Column:
    """Days other than Sunday from ``start`` through ``end``, both included.

    Closed form: with n days in the interval and w the weekday of ``start``
    (Monday 0 ... Sunday 6), the interval holds (n + w) div 7 Sundays.
    NULL when an end is missing or the interval is reversed."""
    a, b = col(start), col(end)
    n = F.datediff(b, a) + 1
    return F.when(n >= 1, n - F.floor((n + F.weekday(a)) / 7).cast("int"))


def is_leap_year(year_col) -> Column:
    y = col(year_col)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


# English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def jan1_weekday(c) -> Column:
    """English weekday name of 1 January of the date's year, whatever the locale."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(F.trunc(col(c), "year")))


def calendar_key(c, prefix: str = "") -> list[Column]:
    """The calendar layout of a month: weekday of 1 January, month number, leap year.
    Months sharing a key have the same weekday layout."""
    d = col(c)
    return [jan1_weekday(d).alias(prefix + "jan1_day"),
            F.month(d).alias(prefix + "month_num"),
            is_leap_year(F.year(d)).alias(prefix + "leap_year")]


def is_reported(month, today: dt.date, actuals_day: int = 16) -> Column:
    """A month's actuals are known once the given day of the following month arrives."""
    return F.date_add(F.add_months(col(month), 1), actuals_day - 1) <= date_lit(today)
