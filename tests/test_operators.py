"""Worked examples for single operators on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from forewind.config import DEFAULT
from forewind.operators import calendar as cal
from forewind.operators import factors, horizon, inflation, selling_days
from forewind.operators.dates import explode_sequence, month_spine

D = dt.date
CAL_SCHEMA = "jan1_day string, month_num int, leap_year boolean, year_ref date, days_max int"


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_reporting_cutoff_examples(spark):
    locs = spark.createDataFrame([("a", D(2025, 3, 15)), ("b", D(2025, 3, 16)),
                                  ("c", D(2024, 9, 10))], "loc_num string, date_forecast date")
    got = rows_of(horizon.add_reporting_cutoff(locs), "loc_num", "month_start", "reported_month")
    assert got == [("a", -1, D(2025, 1, 1)), ("b", 0, D(2025, 2, 1)), ("c", -1, D(2024, 7, 1))]


def test_operating_window_examples(spark):
    locs = spark.createDataFrame(
        [("a", D(2025, 3, 20), D(2010, 5, 9), D(2026, 3, 19)),
         ("b", D(2025, 3, 20), D(2010, 5, 9), D(2026, 3, 20)),
         ("c", D(2024, 2, 29), None, D(2025, 2, 27)),     # 29 February plus 12 months
         ("d", D(2024, 2, 29), D(2030, 1, 2), D(2200, 1, 1))],
        "loc_num string, date_forecast date, open_date date, close_date date")
    got = rows_of(horizon.add_operating_window(locs), "loc_num", "month_open", "month_close")
    assert got == [("a", D(2010, 5, 1), D(2026, 3, 1)), ("b", D(2010, 5, 1), D(2200, 1, 1)),
                   ("c", D(1900, 1, 1), D(2025, 2, 1)), ("d", D(2030, 1, 1), D(2200, 1, 1))]


def test_expand_horizon_lengths(spark):
    locs = spark.createDataFrame([("a", D(2025, 3, 15), 120, "OCL", "PG1"),
                                  ("b", D(2025, 3, 16), 120, "STD", None),
                                  ("c", D(2025, 3, 16), 0, "STD", None)],
                                 "loc_num string, date_forecast date, months_predict int, "
                                 "location_type_code string, price_group string")
    out = horizon.expand_horizon(horizon.add_reporting_cutoff(locs))
    stats = {r["loc_num"]: (r["n"], r["lo"], r["hi"]) for r in out.groupBy("loc_num").agg(
        F.count(F.lit(1)).alias("n"), F.min("month").alias("lo"), F.max("month").alias("hi")).collect()}
    assert stats["a"] == (121, D(2025, 2, 1), D(2035, 2, 1))
    assert stats["b"] == (120, D(2025, 3, 1), D(2035, 2, 1))
    assert "c" not in stats
    assert out.filter(F.col("concept_code") != F.col("location_type_code")).count() == 0


def test_open_close_days(spark):
    locs = spark.createDataFrame(
        [("a", D(2025, 6, 10), D(2025, 6, 20)), ("b", D(2025, 6, 1), D(2200, 1, 1))],
        "loc_num string, open_date date, close_date date")
    got = rows_of(horizon.add_open_close_sales_days(locs), "loc_num", "days_before_open",
                  "days_after_close")
    jan_2200 = sum(1 for d in range(1, 32) if D(2200, 1, d).weekday() != 6)
    assert got == [("a", 8, 9), ("b", 0, jan_2200)]


def test_age_bands(spark):
    df = spark.createDataFrame([(3,), (11,), (12,), (600,), (1200,), (-1,), (9,)], "age int")
    got = [tuple(r) for r in horizon.add_age_bands(df).select("age", "age_years", "age_group")
           .collect()]
    assert got == [(3, 0.2, "<1"), (11, 0.9, "<1"), (12, 1.0, "1-5"), (600, 50.0, "50+"),
                   (1200, 100.0, None), (-1, -0.1, None), (9, 0.8, "<1")]


def test_median_truncates_and_ignores_nulls(spark):
    rows = spark.createDataFrame([("a", D(2025, 2, 1), "Wednesday", 2, False, d)
                                  for d in (25, 26, None)] +
                                 [("a", D(2025, 3, 1), "Wednesday", 3, False, d)
                                  for d in (24, 25, 26)],
                                 "loc_num string, year_ref date, jan1_day string, month_num int, "
                                 "leap_year boolean, days int")
    got = rows_of(cal.median_analog_days(rows), "month_num", "days_max")
    assert got == [(2, 25), (3, 25)]


def test_patch_leap_calendar_adds_only_missing(spark):
    calendar = spark.createDataFrame([
        ("Wednesday", 2, False, D(2025, 2, 1), 24),
        ("Wednesday", 1, False, D(2025, 1, 1), 26),
        ("Thursday", 3, False, D(2026, 3, 1), 26),
        ("Wednesday", 3, True, D(2020, 3, 1), 25),       # already present: kept
        ("Monday", 2, True, D(2024, 2, 1), 25)], CAL_SCHEMA)
    got = rows_of(cal.patch_leap_calendar(calendar), *cal.CALENDAR_COLUMNS)
    assert ("Wednesday", 2, True, D(2025, 2, 1), 25) in got
    assert ("Wednesday", 1, True, D(2025, 1, 1), 26) in got
    assert ("Wednesday", 3, True, D(2020, 3, 1), 25) in got
    assert ("Wednesday", 2, False, D(2025, 2, 1), 24) in got
    assert len(got) == 7


def test_calendar_from_histogram_matches_rows(spark):
    history = spark.createDataFrame(
        [(f"{k:05d}", D(2025, 6, 1), None, d, 1.0) for k, d in enumerate([25, 26, None, 24, 27, 25])] +
        [(f"{k:05d}", D(2014, 6, 1), None, 20, 1.0) for k in range(3)] +      # older, same layout
        [("00001", D(2026, 12, 1), None, None, 1.0), ("00002", D(2026, 12, 1), None, None, 1.0)],
        "loc_num string, month date, open_date date, days int, inflation_factor_ending double")
    built = rows_of(cal.build_day_calendar(history, DEFAULT), *cal.CALENDAR_COLUMNS)
    assert ("Wednesday", 6, False, D(2025, 6, 1), 25) in built
    assert ("Thursday", 12, False, D(2026, 12, 1), None) in built


def test_project_losses(spark):
    calendar = spark.createDataFrame([("Wednesday", m, False, D(2025, m, 1), 25)
                                      for m in range(1, 13)], CAL_SCHEMA)
    projects = spark.createDataFrame([("00001", D(2025, 3, 20), D(2025, 5, 10)),
                                      ("00001", D(2025, 3, 10), D(2025, 3, 15)),
                                      ("00002", D(2025, 5, 10), D(2025, 3, 20))],  # reversed
                                     "loc_num string, shutdown date, reopen date")
    months = selling_days.expand_project_months(projects)
    per_project = rows_of(selling_days.add_project_days_lost(months, calendar),
                          "shutdown", "month", "days_lost")
    assert per_project == [(D(2025, 3, 10), D(2025, 3, 1), 6),
                           (D(2025, 3, 20), D(2025, 3, 1), 10),
                           (D(2025, 3, 20), D(2025, 4, 1), 25),
                           (D(2025, 3, 20), D(2025, 5, 1), 9)]
    consolidated = rows_of(selling_days.project_days_lost(projects, calendar), "month", "days_lost")
    assert consolidated == [(D(2025, 3, 1), 10), (D(2025, 4, 1), 25), (D(2025, 5, 1), 9)]


def test_apply_days_lost_examples(spark):
    base = dict(loc_num="00001", date_forecast=D(2025, 1, 20), month=D(2025, 6, 1), days_max=25,
                month_close=D(2200, 1, 1), days_after_close=26)
    rows = [dict(base, loc_num="a", month_open=D(2025, 6, 1), days_before_open=8),   # opens 10th
            dict(base, loc_num="b", month_open=D(2025, 6, 1), days_before_open=0),   # Sunday 1st
            dict(base, loc_num="c", month_open=D(2010, 1, 1), days_before_open=3,
                 month_close=D(2025, 6, 1), days_after_close=9),                    # closes 20th
            dict(base, loc_num="d", month_open=D(2010, 1, 1), days_before_open=3, days_max=None)]
    df = spark.createDataFrame(rows, "loc_num string, date_forecast date, month date, days_max int, "
                                     "month_open date, month_close date, days_before_open int, "
                                     "days_after_close int")
    lost = spark.createDataFrame([], "loc_num string, month date, days_lost int")
    got = rows_of(selling_days.apply_days_lost(df, lost), "loc_num", "days")
    assert got == [("a", 18), ("b", 26), ("c", 16), ("d", None)]


def test_cap_by_history_only_for_capped_type(spark):
    rows = spark.createDataFrame([("1", D(2025, 1, 20), D(2025, 6, 1), 25, "OCL"),
                                  ("2", D(2025, 1, 20), D(2025, 6, 1), 25, "OCL "),
                                  ("3", D(2025, 1, 20), D(2025, 6, 1), 25, "OCL"),
                                  ("4", D(2025, 1, 20), D(2025, 6, 1), None, "OCL")],
                                 "loc_num string, date_forecast date, month date, days_max int, "
                                 "location_type_code string")
    trailing = spark.createDataFrame([("1", 6, 20), ("2", 6, 20), ("3", 6, None), ("4", 6, 20)],
                                     "loc_num string, month_num int, days int")
    got = rows_of(selling_days.cap_days_by_history(rows, trailing), "loc_num", "days_max")
    assert got == [("1", 20), ("2", 25), ("3", 25), ("4", None)]


def test_trailing_history_latest_twelve(spark):
    months = [D(2023 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(1, 16)]
    rows = [("00001", m, None, i, 1.0) for i, m in enumerate(months)]              # 15 rows
    rows += [("00002", m, None, 1, 1.0) for m in months[:11]]                       # 11 rows
    gap = months[:3] + months[12:]   # 2023-01..03 and 2024-01..03: month numbers repeat
    rows += [("00003", m, None, i, 1.0) for i, m in enumerate(gap * 2)][:6]
    rows += [("00003", D(2021, m, 1), None, 0, 1.0) for m in range(1, 8)]
    history = spark.createDataFrame(rows, "loc_num string, month date, open_date date, days int, "
                                          "inflation_factor_ending double")
    locations = spark.createDataFrame([("00001",), ("00002",), ("00003",)], "loc_num string")
    got = rows_of(selling_days.trailing_history(history, locations), "loc_num", "month_num", "days")
    one = [r for r in got if r[0] == "00001"]
    assert len(one) == 12 and ("00001", 3, 14) in one and ("00001", 4, 3) in one
    assert not [r for r in got if r[0] == "00002"]
    three = {r[1]: r[2] for r in got if r[0] == "00003"}
    assert three[1] == 3 and three[2] == 4 and three[3] == 5   # 2024 wins over 2023


def test_inflation_curve_worked_values(spark):
    vintage = D(2025, 3, 20)
    months = spark.createDataFrame(
        [(D(2025 + (k + 2) // 12, (k + 2) % 12 + 1, 1), vintage) for k in range(0, 120)],
        "month date, date_forecast date")
    for cfg, expected in [
        (DEFAULT, {D(2025, 4, 1): 1.0, D(2025, 5, 1): 1.000830, D(2025, 12, 1): 1.006656,
                   D(2026, 1, 1): 1.007595, D(2026, 6, 1): 1.013864, D(2026, 12, 1): 1.024892,
                   D(2035, 2, 1): 1.253881}),
        (DEFAULT.backtest(), {D(2025, 5, 1): 1.002060, D(2025, 12, 1): 1.016598,
                              D(2026, 12, 1): 1.042013, D(2035, 2, 1): 1.274827})]:
        curve = {r["month"]: r["incremental_time_inflation"]
                 for r in inflation.inflation_curve(months, cfg).collect()}
        for m, v in expected.items():
            assert abs(curve[m] - v) < 5e-7, (cfg.scope, m, curve[m], v)


def test_annual_rate_by_month(spark):
    df = spark.createDataFrame([(D(2025, 4, 1),), (D(2025, 5, 1),), (D(2025, 12, 1),),
                                (D(2026, 1, 1),), (D(2026, 12, 1),), (D(2030, 1, 1),)], "month date")
    got = [round(r[0], 6) for r in df.select(inflation.annual_rate(DEFAULT)).collect()]
    assert got == [1.0, 1.01, 1.01, 1.01125, 1.025, 1.025]


def test_lagged_inflation_counts_rows(spark):
    df = spark.createDataFrame([("1", D(2024, 5, 20), D(2024, m, 1), 1.0, c)
                                for m, c in [(5, 10.0), (6, 20.0), (7, 30.0), (8, 40.0)]],
                               "loc_num string, date_forecast date, month date, "
                               "inflation_factor double, incremental_time_inflation double")
    shifts = spark.createDataFrame([(D(2024, 5, 20), 2)], "date_forecast date, shift int")
    got = [r[0] for r in inflation.apply_lagged_inflation(df, shifts).orderBy("month")
           .select("inflation_factor").collect()]
    assert got == [1.0, 1.0, 10.0, 20.0]


def test_prorate_price_change_mid_month(spark):
    cfg = DEFAULT.__class__(price_change_date=D(2024, 7, 15))
    rows = spark.createDataFrame([("1", D(2024, 5, 20), D(2024, m, 1), "PG1") for m in (6, 7, 8)] +
                                 [("2", D(2024, 9, 10), D(2024, 10, 1), "PG1"),
                                  ("3", D(2024, 5, 20), D(2024, 8, 1), None),
                                  ("4", D(2024, 5, 20), D(2024, 8, 1), "PG9")],
                                 "loc_num string, date_forecast date, month date, price_group string")
    prices = spark.createDataFrame([("PG1", 0.03), ("PG9", None)], "price_group string, inc double")
    got = {(r["loc_num"], r["month"]): r["inc_applied"]
           for r in inflation.prorate_price_change(rows, prices, cfg).collect()}
    assert got[("1", D(2024, 6, 1))] == 0.0
    assert abs(got[("1", D(2024, 7, 1))] - 0.03 * 15 / 27) < 1e-12
    assert got[("1", D(2024, 8, 1))] == 0.03
    assert got[("2", D(2024, 10, 1))] is None
    assert got[("3", D(2024, 8, 1))] is None and got[("4", D(2024, 8, 1))] is None


def test_fill_forward_and_mask(spark):
    df = spark.createDataFrame([("1", D(2024, 5, 20), D(2024, m, 1), v)
                                for m, v in [(6, None), (7, 5.0), (8, None)]],
                               "loc_num string, date_forecast date, month date, gocf double")
    got = [r[0] for r in factors.fill_forward(df, "gocf").orderBy("month").select("gocf").collect()]
    assert got == [None, 5.0, 5.0]
    masked = spark.createDataFrame([("1", D(2024, 5, 20), D(2025, 5, 1), 1.0),
                                    ("1", D(2024, 5, 20), D(2025, 6, 1), 2.0)],
                                   "loc_num string, date_forecast date, month date, gocf double")
    back = factors.mask_beyond_vision(masked, "gocf", 12, DEFAULT.backtest())
    assert [r[0] for r in back.orderBy("month").select("gocf").collect()] == [1.0, None]
    live = factors.mask_beyond_vision(masked, "gocf", 12, DEFAULT)
    assert [r[0] for r in live.orderBy("month").select("gocf").collect()] == [1.0, 2.0]


def test_explode_sequence_and_spine(spark):
    df = spark.createDataFrame([("a", 2), ("b", 0), ("c", None), ("d", -1), ("a", 2)],
                               "loc_num string, months_predict int")
    got = explode_sequence(df, "months_predict").groupBy("loc_num").count().collect()
    assert sorted(tuple(r) for r in got) == [("a", 6), ("b", 1)]
    spine = month_spine(spark, D(2027, 1, 18), 120)
    assert spine.count() == 121
    assert spine.agg(F.min("month"), F.max("month")).first() == (D(2027, 1, 1), D(2037, 1, 1))
