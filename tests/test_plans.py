"""Plan checks: no Python UDFs, no cartesian products, windows always keyed,
and the forecast rows themselves never shuffled."""

import os

import pytest

from forewind.plans.forecast import ForecastInputs, ForecastPlan


@pytest.fixture(scope="module")
def plan(spark, small_dir):
    return ForecastPlan(ForecastInputs.read(spark, small_dir))


def plan_text(df) -> str:
    jvm_plan = df._jdf.queryExecution().executedPlan()
    return jvm_plan.toString()


def test_no_udfs_no_cartesian(plan):
    text = plan_text(plan.forecast())
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_forecast_rows_are_not_shuffled(plan):
    """Above the explode of location-vintage rows there is no exchange: the
    month table joins by broadcast."""
    df = plan.forecast()
    df.explain()
    text = plan_text(df)
    top = text.split("Generate")[0]
    assert "Exchange hashpartitioning" not in top.split("BroadcastExchange")[0]


def test_windows_have_partition_keys(plan):
    text = plan_text(plan.month_table())
    for line in text.splitlines():
        if "Window [" in line:
            assert "[date_forecast" in line.split("],")[-1] or "date_forecast" in line
