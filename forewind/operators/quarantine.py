"""Rows whose date text cannot be read, which conforming would drop or blank."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewind.functions.dates import pad_key, parse_date_text
from forewind.schemas import DATE_COLUMNS

# Texts that say in a column that there is no date.
NO_DATE = {"close_date": ("null", "NULL", "")}


def is_unreadable(column: str) -> Column:
    """Whether a stored text is neither a date nor a marker for none."""
    bad = F.col(column).isNotNull() & parse_date_text(column).isNull()
    return bad & ~F.col(column).isin(*NO_DATE[column]) if column in NO_DATE else bad


def rows_with_unreadable_dates(raw: DataFrame, name: str) -> DataFrame:
    """The rows of the raw table ``name`` with any unreadable date, as stored."""
    return raw.where(reduce(or_, map(is_unreadable, DATE_COLUMNS[name])))


def unreadable_dates(raw: DataFrame, name: str, key_width: int = 5) -> DataFrame:
    """Each unreadable text of the raw table ``name`` by column and location, with
    the number of rows that have it. A row counts under each of its columns."""
    found = F.array_compact(F.array(*(F.when(is_unreadable(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_text")))
                                      for c in DATE_COLUMNS[name])))
    return (raw.select(F.lit(name).alias("table_name"), pad_key("loc_num", key_width).alias("loc_num"), F.inline(found))
            .groupBy("table_name", "column_name", "loc_num", "bad_text").agg(F.count("*").alias("n_rows")))
