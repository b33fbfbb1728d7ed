"""Table operators that add calendar attributes, day counts and month offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewind.functions.dates import (date_lit, first_of_month, is_leap_year, jan1_weekday,
                                      month_diff, sales_days_between)


def _require_date(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise ValueError(f"column {column!r} not found in {df.columns}")
    typ = df.schema[column].dataType.simpleString()
    if typ != "date":
        raise TypeError(f"column {column!r} must be a date, found {typ}")


def add_year_info(df: DataFrame, date_col: str = "month") -> DataFrame:
    """Adds ``year_num``, the Gregorian ``leap_year`` flag and ``jan1_day``, the
    English name of the weekday of 1 January of the year."""
    _require_date(df, date_col)
    d = F.col(date_col)
    return df.withColumns({"year_num": F.year(d),
                           "leap_year": is_leap_year(F.year(d)),
                           "jan1_day": jan1_weekday(d)})


def add_month_info(df: DataFrame, date_col: str = "month") -> DataFrame:
    """Adds ``month_num`` (1-12) and ``days_in_month`` (28-31)."""
    _require_date(df, date_col)
    d = F.col(date_col)
    return df.withColumns({"month_num": F.month(d),
                           "days_in_month": F.dayofmonth(F.last_day(d))})


def leap_donor() -> F.Column:
    """Rows whose layout can stand in for a leap year starting on Wednesday:
    January and February of a common year starting on Wednesday, and March
    to December of a common year starting on Thursday."""
    leap, jan1, mon = F.col("leap_year"), F.col("jan1_day"), F.col("month_num")
    return ~leap & (((mon <= 2) & (jan1 == "Wednesday")) | ((mon > 2) & (jan1 == "Thursday")))


def leap_relabelled(days_col: str) -> dict:
    """A donor row's values once relabelled: leap year, 1 January a
    Wednesday, and one more day in February."""
    days = F.col(days_col)
    return {"leap_year": F.lit(True),
            "jan1_day": F.lit("Wednesday"),
            days_col: F.when(F.col("month_num") == 2, days + 1).otherwise(days)}


def relabel_leap_donors(df: DataFrame, days_col: str) -> DataFrame:
    """Rewrite donor rows (see ``leap_donor``) as a leap year starting on
    Wednesday. Every condition reads the original values."""
    donor = leap_donor()
    return df.withColumns({c: F.when(donor, v).otherwise(F.col(c))
                           for c, v in leap_relabelled(days_col).items()})


def add_sales_days(df: DataFrame, start: str, end: str, out: str = "sales_days") -> DataFrame:
    """Days other than Sunday from ``start`` through ``end``, both included;
    NULL when the interval is reversed or an end is missing."""
    return df.withColumn(out, sales_days_between(start, end))


def add_month_distance(df: DataFrame, start: str, end: str, out: str = "month_distance") -> DataFrame:
    """Signed whole-month distance, ignoring the day of the month."""
    return df.withColumn(out, month_diff(start, end))


def explode_sequence(df: DataFrame, length_col: str, out: str = "seq_row") -> DataFrame:
    """Repeat each row once per integer 0..length inclusive; a NULL or negative
    length yields no rows."""
    n = F.col(length_col)
    return df.withColumn(out, F.explode(F.when(n >= 0, F.sequence(F.lit(0), n))))


def month_spine(spark: SparkSession, as_of: dt.date, months: int) -> DataFrame:
    """Months 0..``months`` inclusive, counted from the month of ``as_of``."""
    return (spark.range(months + 1)
            .select(F.add_months(first_of_month(date_lit(as_of)), F.col("id").cast("int"))
                    .alias("month"),
                    date_lit(as_of).alias("date_forecast")))
