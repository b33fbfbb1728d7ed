"""Queries read only the tables they need, and the forecast's files follow its rows."""

import os
import tempfile

import pytest

from forewind.plans import forecast, jobs, queries

NEEDS = {
    "inflation_curve": (), "price_shift_months": (), "distinct_vintage_months": (), "join_day_calendar": (),
    "add_age_bands": (), "cap_days_by_history": (), "apply_lagged_inflation": (), "forecast_selling_days": ("projects",),
    "apply_price_change": ("price_changes",), "attach_cannibalization": ("cannibalization",),
    "attach_reinvestment_factor": ("reinvestment_factors",),
}


@pytest.mark.parametrize("name", sorted(NEEDS))
def test_other_tables_may_be_absent(spark, small_dir, scratch, name):
    folder = tempfile.mkdtemp(prefix="few-", dir=scratch)
    for table in ("locations", "sales_monthly", *NEEDS[name]):
        os.symlink(f"{small_dir}/{table}.parquet", f"{folder}/{table}.parquet")
    assert not getattr(queries, name)(spark, folder).isEmpty()


def test_files_follow_rows_and_not_tasks_times_vintages(spark, medium_dir, scratch, monkeypatch):
    monkeypatch.setattr(forecast, "ROWS_PER_TASK", 10_000)
    out = tempfile.mkdtemp(prefix="files-", dir=scratch)
    rows = jobs.forecast_job(spark, medium_dir, out + "/work", out + "/table")
    per_vintage = {str(r.date_forecast): r["count"] for r in rows.groupBy("date_forecast").count().collect()}
    files = {v: sum(f.endswith(".parquet") for f in os.listdir(f"{out}/table/date_forecast={v}")) for v in per_vintage}
    assert len(files) > 3 and max(files.values()) > 3
    for vintage, n in files.items():
        assert n <= per_vintage[vintage] / 5_000 + 1
