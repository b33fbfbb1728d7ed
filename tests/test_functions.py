import datetime as dt

import pytest
from pyspark.sql import functions as F

from forewind.functions.dates import (is_leap_year, jan1_weekday, month_diff, pad_key,
                                      parse_date_text, sales_days_between)

D = dt.date


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_sales_days_examples(spark):
    rows = [(D(2024, 7, 1), D(2024, 7, 31)),   # July 2024: 27
            (D(2025, 6, 1), D(2025, 6, 1)),    # a Sunday alone: 0
            (D(2025, 6, 2), D(2025, 6, 8)),    # Monday to the next Sunday: 6
            (D(2025, 6, 8), D(2025, 6, 2)),    # reversed: NULL
            (None, D(2025, 6, 2))]             # missing end: NULL
    got = one(spark, sales_days_between("a", "b"), "a date, b date", rows)
    assert got == [27, 0, 6, None, None]


def test_sales_days_matches_enumeration(spark):
    start = D(2023, 12, 20)
    rows = [(start + dt.timedelta(days=i), start + dt.timedelta(days=i + n))
            for i in range(0, 14) for n in range(0, 40, 3)]
    got = one(spark, sales_days_between("a", "b"), "a date, b date", rows)
    expected = [sum(1 for k in range((b - a).days + 1)
                    if (a + dt.timedelta(days=k)).weekday() != 6) for a, b in rows]
    assert got == expected


def test_month_distance_ignores_day(spark):
    rows = [(D(2025, 1, 31), D(2025, 2, 1)), (D(2024, 12, 1), D(2024, 12, 31)),
            (D(2025, 3, 1), D(2024, 12, 31))]
    assert one(spark, month_diff("a", "b"), "a date, b date", rows) == [1, 0, -3]


def test_pad_key_never_shortens(spark):
    rows = [("417",), ("00417",), ("1000417",), ("0",), ("",), (None,)]
    got = one(spark, pad_key("k"), "k string", rows)
    assert got == ["00417", "00417", "1000417", "00000", "00000", None]


@pytest.mark.parametrize("text,expected", [
    ("2024-05-20", D(2024, 5, 20)), ("2024/5/20", D(2024, 5, 20)), ("20240520", D(2024, 5, 20)),
    ("2024-2-3", D(2024, 2, 3)), ("2024-02-30", None), ("2018-10-32", None), ("null", None),
    ("NULL", None), ("", None), (None, None), (" 2024-05-20", None), ("2024-05-20T00:00", None),
    ("24-05-20", None), ("2024.05.20", None), ("202405201", None), ("2023-02-29", None),
    ("2024-05-2 ", None), ("2024-05-2T", None), (" 024-05-20", None), ("2024-5-20T", None),
])
def test_parse_date_text(spark, text, expected):
    assert one(spark, parse_date_text("s"), "s string", [(text,)]) == [expected]


def test_jan1_weekday_and_leap(spark):
    rows = [(D(2025, 7, 1),), (D(2024, 3, 1),), (D(2000, 1, 1),), (D(1900, 6, 1),)]
    df = spark.createDataFrame(rows, "d date")
    got = df.select(jan1_weekday("d"), is_leap_year(F.year("d"))).collect()
    assert [tuple(r) for r in got] == [("Wednesday", False), ("Monday", True),
                                       ("Saturday", True), ("Monday", False)]
