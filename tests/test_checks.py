"""Each input check on rows made up for the test, with faults planted among valid rows."""

import datetime as dt
import os

import pytest

from forewind.operators import checks
from forewind.plans import forecast_sql, queries
from tests.compare import assert_same

D = dt.date
ROWS = ("loc_num string, date_forecast date, month date, days int, inflation_factor double, "
        "location_type_code string, concept_code string")
V, M = D(2027, 1, 18), D(2027, 3, 1)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([
        ("00001", V, M, 26, 1.7, "STD", "STD"),
        ("00002", V, M, None, 10.0, "STD", "STD"),
        ("00003", V, M, 0, None, "STD", "STD"),
        ("00004", V, M, 26, float("nan"), None, None),
        ("00005", V, M, 26, 10.5, "STD", None)], ROWS)


def found(df):
    return sorted(r["loc_num"] for r in df.collect())


def test_forecast_row_checks(rows):
    assert found(checks.check_days_present(rows)) == ["00002"]
    assert found(checks.check_inflation_present(rows)) == ["00003", "00004"]
    assert found(checks.check_inflation_ceiling(rows)) == ["00005"]
    assert found(checks.check_location_codes(rows.union(rows))) == ["00004", "00005"]


def test_interval_order(spark):
    projects = spark.createDataFrame([
        ("00001", D(2026, 5, 1), D(2026, 5, 1)), ("00002", D(2026, 5, 2), D(2026, 5, 1)),
        ("00003", D(2026, 5, 1), None)], "loc_num string, shutdown date, reopen date")
    assert [tuple(r) for r in checks.check_interval_order(projects).collect()] == [
        ("00002", D(2026, 5, 2), D(2026, 5, 1))]


@pytest.mark.parametrize("name", ["check_unique_keys"])
def test_irregular_inputs_match_sql(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    df = getattr(queries, name)(spark, folder)
    assert not df.isEmpty()
    assert_same(df, folder, forecast_sql.QUERY_SQL[name])
