"""Spark results against the DuckDB statement of the same computation."""

import os

import pytest

from forewind.config import DEFAULT
from forewind.plans import forecast_sql
from forewind.plans.forecast import ForecastInputs, ForecastPlan
from tests.compare import assert_same


@pytest.fixture(scope="module")
def plans(spark, data_root):
    cache = {}

    def get(folder: str, scope: str = "forecast"):
        key = (folder, scope)
        if key not in cache:
            cfg = DEFAULT if scope == "forecast" else DEFAULT.backtest()
            path = os.path.join(data_root, folder)
            cache[key] = (ForecastPlan(ForecastInputs.read(spark, path, cfg), cfg), path)
        return cache[key]
    return get


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_calendar(plans, folder):
    plan, path = plans(folder)
    assert_same(plan.calendar, path, forecast_sql.DAY_CALENDAR_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_project_days_lost(plans, folder):
    plan, path = plans(folder)
    assert_same(plan.project_days_lost(), path, forecast_sql.PROJECT_DAYS_LOST_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_selling_days(plans, folder):
    plan, path = plans(folder)
    assert_same(plan.selling_days(), path, forecast_sql.FORECAST_SELLING_DAYS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_inflation_curve(plans, folder):
    plan, path = plans(folder)
    assert_same(plan.inflation_curve(), path, forecast_sql.INFLATION_CURVE_SQL)


@pytest.mark.parametrize("folder,scope", [("sf0.001", "forecast"), ("sf0.01", "forecast"),
                                          ("sf0.001", "backtest"), ("sf0.01", "backtest")])
def test_forecast(plans, folder, scope):
    plan, path = plans(folder, scope)
    sql = forecast_sql.FORECAST_LIVE_SQL if scope == "forecast" else forecast_sql.FORECAST_BACKTEST_SQL
    assert_same(plan.forecast(), path, sql)


def test_backtest_equals_live_inside_vision(plans):
    live, _ = plans("sf0.01")
    back, _ = plans("sf0.01", "backtest")
    from pyspark.sql import functions as F
    key = ["loc_num", "date_forecast", "month"]
    inside = F.col("month") < F.add_months("date_forecast", 12)
    a = live.forecast().filter(inside).select(*key, "gocf", "reinvestment_factor", "days", "age")
    b = back.forecast().filter(inside).select(*key, "gocf", "reinvestment_factor", "days", "age")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
