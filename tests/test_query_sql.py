"""Every named query against the DuckDB statement of its result."""

import os

import pytest

from forewind.plans import forecast_sql, queries
from tests.compare import assert_same

SLOW = {"forecast_live", "forecast_backtest", "refresh_forecast_after_restatements"}


@pytest.mark.parametrize("name", sorted(forecast_sql.QUERY_SQL))
def test_query_matches_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    df = getattr(queries, name)(spark, folder)
    assert_same(df, folder, forecast_sql.QUERY_SQL[name])
