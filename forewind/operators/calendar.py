"""The day calendar: typical selling days for each calendar layout.

A month's layout is the weekday of 1 January of its year, its month number and
whether the year is a leap year; months sharing a layout have the same weekdays
on the same dates. There are at most 7 x 12 x 2 = 168 layouts, so the calendar
is small by construction and every join against it is a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig
from forewind.functions.dates import WEEKDAY_NAMES, calendar_key, is_reported
from forewind.operators.dates import (add_month_info, add_year_info, leap_donor, leap_relabelled,
                                      relabel_leap_donors)

KEY = ["jan1_day", "month_num", "leap_year"]
CALENDAR_COLUMNS = KEY + ["year_ref", "days_max"]
# Upper bound on calendar rows: 7 weekdays x 12 months x 2 leap flags.
MAX_CALENDAR_ROWS = 7 * 12 * 2


def with_calendar_key(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Adds the layout columns ``jan1_day``, ``month_num`` and ``leap_year``."""
    return df.select("*", *calendar_key(month_col))


def filter_reported_months(history: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Keep history months whose actuals are known by ``cfg.today``."""
    return history.filter(is_reported("month", cfg.today, cfg.actuals_day))


def latest_analog_months(history: DataFrame) -> DataFrame:
    """For each calendar layout in history, its most recent month (``year_ref``).

    Works on the distinct months only, so the shuffle carries a few hundred
    rows whatever the size of history."""
    months = history.select("month").distinct()
    return (with_calendar_key(months)
            .groupBy(*KEY).agg(F.max("month").alias("year_ref")))


def latest_analog_rows(history: DataFrame) -> DataFrame:
    """Every history row of each layout's most recent month."""
    refs = latest_analog_months(history)
    rows = history.join(F.broadcast(refs), history["month"] == refs["year_ref"], "inner")
    return rows.select("loc_num", "year_ref", *KEY, "days")


def median_analog_days(rows: DataFrame) -> DataFrame:
    """Exact median of ``days`` per layout, NULLs ignored, truncated to an integer.

    Rows are counted by ``days`` first, a few dozen values per layout, so the
    median is taken over these counts and not row by row."""
    return (rows.groupBy(*KEY, "year_ref", "days").agg(F.count(F.lit(1)).alias("n_rows"))
            .groupBy(*KEY, "year_ref")
            .agg(F.percentile("days", 0.5, F.col("n_rows")).cast("int").alias("days_max"))
            .select(*CALENDAR_COLUMNS))


def patch_leap_calendar(calendar: DataFrame) -> DataFrame:
    """Add rows for a leap year starting on Wednesday, copied from donor
    layouts, where the calendar lacks them. Donor rows stay.

    Each row is emitted as itself and, for donors, as its relabelled copy;
    per layout an original row wins over a copy. One pass over the calendar."""
    relabelled = leap_relabelled("days_max")
    original = F.struct(*[F.col(c) for c in CALENDAR_COLUMNS], F.lit(0).alias("copy"))
    copy = F.struct(*[relabelled.get(c, F.col(c)).alias(c) for c in CALENDAR_COLUMNS],
                    F.lit(1).alias("copy"))
    both = calendar.select(F.explode(F.array(original, F.when(leap_donor(), copy))).alias("r")) \
        .filter(F.col("r").isNotNull()).select("r.*")
    best = both.groupBy(*KEY).agg(F.min_by(F.struct("year_ref", "days_max"), "copy").alias("v"))
    return best.select(*KEY, "v.year_ref", "v.days_max")


def patch_every_leap_year(calendar: DataFrame) -> DataFrame:
    """Add rows for leap years starting on any weekday, where the calendar lacks
    them: January and February from the common year that starts on that weekday,
    later months from the one that starts a weekday later. February gains a day
    unless its 29th, three weekdays after the first of January, is a Sunday."""
    jan1, month = F.col("jan1_day"), F.col("month_num")
    day_before = F.create_map(*[F.lit(d) for k, name in enumerate(WEEKDAY_NAMES) for d in (name, WEEKDAY_NAMES[k - 1])])
    sunday_29th = WEEKDAY_NAMES[-3]
    original = F.struct(*CALENDAR_COLUMNS, F.lit(0).alias("copy"))
    copy = F.struct(
        F.when(month <= 2, jan1).otherwise(day_before[jan1]).alias("jan1_day"), "month_num", F.lit(True).alias("leap_year"),
        "year_ref", F.when((month == 2) & (jan1 != sunday_29th), F.col("days_max") + 1).otherwise(F.col("days_max")).alias("days_max"),
        F.lit(1).alias("copy"))
    both = calendar.select(F.inline(F.array_compact(F.array(original, F.when(~F.col("leap_year"), copy)))))
    best = both.groupBy(*KEY).agg(F.min_by(F.struct("year_ref", "days_max"), "copy").alias("v"))
    return best.select(*KEY, "v.year_ref", "v.days_max")


def day_histogram(history: DataFrame) -> DataFrame:
    """Rows per (month, days): a few dozen per month whatever the number of
    locations, built by a partial aggregate before any shuffle."""
    return history.groupBy("month", "days").agg(F.count(F.lit(1)).alias("n_rows"))


def build_day_calendar(history: DataFrame, cfg: ForecastConfig = DEFAULT, patch=patch_leap_calendar) -> DataFrame:
    """Typical selling days per layout from the latest reported month with that
    layout, patched for leap years that history lacks. At most 168 rows.

    History is reduced to a day-count histogram per month first; the latest
    month per layout and the exact median (``percentile`` weighted by row
    counts, NULL days ignored) are then computed on that small table."""
    hist = day_histogram(filter_reported_months(history, cfg))
    refs = latest_analog_months(hist)
    rows = hist.join(F.broadcast(refs), hist["month"] == refs["year_ref"], "inner")
    medians = (rows.groupBy(*KEY, "year_ref")
               .agg(F.percentile("days", 0.5, F.col("n_rows")).cast("int").alias("days_max"))
               .select(*CALENDAR_COLUMNS))
    return patch(medians)


def join_day_calendar(df: DataFrame, calendar: DataFrame, month_col: str = "month") -> DataFrame:
    """Attach ``days_max`` by the layout of ``month_col``; months whose layout is
    not in the calendar are dropped."""
    cal = calendar.select(*[F.col(k).alias("_cal_" + k) for k in KEY], "days_max")
    keyed = df.select("*", *calendar_key(month_col, "_key_"))
    cond = [keyed["_key_" + k] == cal["_cal_" + k] for k in KEY]
    out = keyed.join(F.broadcast(cal), cond, "inner")
    return out.drop(*["_key_" + k for k in KEY], *["_cal_" + k for k in KEY])


def missing_calendar_keys(df: DataFrame, calendar: DataFrame, month_col: str = "month") -> DataFrame:
    """Months whose layout has no calendar row, with the number of input rows
    each would lose in ``join_day_calendar``."""
    keyed = df.select(F.col(month_col).alias("month"), *calendar_key(month_col))
    lost = keyed.join(F.broadcast(calendar.select(*KEY)), KEY, "left_anti")
    return lost.groupBy("month", *KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def enrich_monthly_sales(history: DataFrame) -> DataFrame:
    """History with month and year attributes; donor months are relabelled as
    a Wednesday leap year (February gaining a day). Kept apart from the
    calendar build, which must see every month under its true layout."""
    out = add_year_info(add_month_info(history))
    out = relabel_leap_donors(out, "days_in_month")
    return out.select("loc_num", "month", "open_date", "days", "inflation_factor_ending",
                      "month_num", "days_in_month", "year_num", "leap_year", "jan1_day")
