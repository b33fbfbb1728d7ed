"""The fused forecast plan against the same steps composed from the single
operators (joins and windows over forecast rows, the brute-force way)."""

import os

import pytest
from pyspark.sql import functions as F

from forewind.config import DEFAULT
from forewind.operators import factors, horizon, inflation, selling_days
from forewind.operators.calendar import join_day_calendar
from forewind.plans.forecast import ForecastInputs, ForecastPlan
from tests.compare import compare_rows

KEY = ["loc_num", "date_forecast", "month"]


@pytest.fixture(scope="module", params=["forecast", "backtest"])
def composed(request, spark, data_root):
    cfg = DEFAULT if request.param == "forecast" else DEFAULT.backtest()
    inp = ForecastInputs.read(spark, os.path.join(data_root, "sf0.001"), cfg)
    plan = ForecastPlan(inp, cfg)
    locs = horizon.add_open_close_sales_days(
        horizon.add_operating_window(horizon.add_reporting_cutoff(inp.locations, cfg), cfg))
    rows = horizon.filter_operating_months(horizon.expand_horizon(locs, cfg))
    rows = join_day_calendar(rows, plan.calendar)
    rows = selling_days.cap_days_by_history(rows, selling_days.trailing_history(
        inp.sales_monthly, inp.locations, cfg), cfg)
    rows = selling_days.apply_days_lost(rows, plan.project_days_lost())
    rows = horizon.add_age(rows)
    rows = inflation.join_base_inflation(rows, inp.sales_monthly)
    rows = inflation.impute_group_mean(rows)
    vm = inflation.distinct_vintage_months(rows)
    rows = inflation.join_inflation_curve(rows, inflation.inflation_curve(vm, cfg))
    rows = inflation.apply_lagged_inflation(rows, inflation.price_shift_months(rows, cfg))
    rows = inflation.apply_price_change(inflation.prorate_price_change(rows, inp.price_changes, cfg))
    rows = factors.attach_cannibalization(rows, inp.cannibalization, cfg)
    rows = factors.attach_reinvestment_factor(rows, inp.reinvestment_factors, cfg)
    return plan, rows


def same(a, b, cols):
    got = [tuple(r) for r in a.select(*cols).collect()]
    expected = [tuple(r) for r in b.select(*cols).collect()]
    problems = compare_rows(expected, got)
    assert not problems, problems[:5]


def test_days_and_age(composed):
    plan, rows = composed
    same(plan.rows(), rows, KEY + ["days_max", "days", "age"])


def test_inflation(composed):
    plan, rows = composed
    same(plan.rows(), rows, KEY + ["inflation_factor"])


def test_factors(composed):
    plan, rows = composed
    same(plan.rows(), rows, KEY + ["gocf", "reinvestment_factor"])


def test_first_rows_and_shift(composed):
    plan, rows = composed
    same(horizon.first_row_per_location(plan.rows()), horizon.first_row_per_location(rows),
         ["loc_num", "date_forecast", "first_month"])
    shifts = plan.vintage_facts().select("date_forecast", "shift")
    same(shifts, inflation.price_shift_months(rows, plan.cfg), ["date_forecast", "shift"])


def test_results_do_not_depend_on_input_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    inp = ForecastInputs.read(spark, folder)
    shuffled = inp.replace(**{n: getattr(inp, n).repartition(5).orderBy(F.rand(7))
                              for n in ("locations", "sales_monthly", "projects",
                                        "cannibalization", "reinvestment_factors")})
    same(ForecastPlan(shuffled).forecast(), ForecastPlan(inp).forecast(),
         list(ForecastPlan(inp).forecast().columns))


def test_vintages_apart_equal_together(spark, data_root):
    """Running one vintage alone gives its rows of the joint run, when no other
    vintage shares its reported month (group means pool those that do)."""
    folder = os.path.join(data_root, "sf0.001")
    inp = ForecastInputs.read(spark, folder)
    joint = ForecastPlan(inp).forecast()
    vintage = inp.locations.agg(F.max("date_forecast")).first()[0]
    alone = ForecastPlan(inp.replace(locations=inp.locations.filter(
        F.col("date_forecast") == vintage))).forecast()
    same(alone, joint.filter(F.col("date_forecast") == vintage), list(joint.columns))


def test_forecast_laws(spark, data_root):
    rows = ForecastPlan(ForecastInputs.read(spark, os.path.join(data_root, "sf0.01"))).forecast()
    assert rows.groupBy(*KEY).count().filter("count > 1").count() == 0
    stats = rows.agg(F.min("days"), F.sum(F.col("days").isNull().cast("int")),
                     F.max("inflation_factor"),
                     F.sum(F.col("inflation_factor").isNull().cast("int"))).first()
    assert stats[0] >= 0 and stats[1] == 0 and stats[2] <= 10 and stats[3] == 0
    assert rows.filter(F.col("gocf").isNull() | F.col("reinvestment_factor").isNull()).count() == 0
    assert rows.filter(F.year("month").isin(2028, 2032, 2036)).count() == 0
