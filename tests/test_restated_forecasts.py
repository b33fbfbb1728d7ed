"""Forecasts from history as known, updates after restatements, and caps of young locations."""

import datetime as dt
import os
import tempfile
from forewind.plans import forecast_sql, jobs, queries
from forewind.schemas import FORECAST_COLUMNS, FORECAST_OUTPUT, RAW
from tests.compare import assert_same, compare_rows, duck_rows


def test_backtest_as_known_equals_its_statement(spark, small_dir):
    df = queries.forecast_backtest_as_known(spark, small_dir)
    got = [tuple(r) for r in df.collect()]
    expected = []
    for vintage in sorted({str(r[df.columns.index("date_forecast")]) for r in got}):
        names, rows = duck_rows(small_dir, forecast_sql.backtest_as_known_sql(vintage))
        expected += [tuple(r[names.index(c)] for c in df.columns) for r in rows]
    assert not compare_rows(expected, got)


def copied_inputs(spark, small_dir, scratch, restatements):
    folder = tempfile.mkdtemp(prefix="restated-", dir=scratch)
    for name in jobs.INPUT_TABLES:
        os.symlink(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.createDataFrame(restatements, RAW["sales_restatements"]).coalesce(1).write.parquet(f"{folder}/sales_restatements.parquet")
    return folder


def test_update_rewrites_only_vintages_that_change(spark, small_dir, scratch):
    locations = queries.add_reporting_cutoff(spark, small_dir)
    last = locations.agg({"date_forecast": "max"}).first()[0]
    row = (queries.filter_reported_months(spark, small_dir).join(locations.where(locations.date_forecast == last), "loc_num")
           .where("month = reported_month AND loc_num <> '00000' AND days IS NOT NULL").orderBy("loc_num").first())
    # A made-up correction of one price level, which only the last forecast starts from.
    correction = (row.loc_num, str(row.month), row.days, row.inflation_factor_ending * 1.1, dt.datetime(2027, 1, 17))
    folder = copied_inputs(spark, small_dir, scratch, [correction])
    out = tempfile.mkdtemp(prefix="published-", dir=scratch)
    changes = jobs.update_forecast_job(spark, folder, out + "/work", out + "/table").collect()
    # Locations without a level of their own take the mean, so they change too.
    assert {r.date_forecast for r in changes} == {last} and row.loc_num in {r.loc_num for r in changes}
    assert all(r.days_before == r.days_after and r.inflation_after > r.inflation_before for r in changes)
    written = {p: max(os.path.getmtime(f"{out}/table/{p}/{f}") for f in os.listdir(f"{out}/table/{p}"))
               for p in os.listdir(out + "/table") if p.startswith("date_forecast=")}
    changed = written.pop(f"date_forecast={last}")
    assert written and all(when < changed for when in written.values())


def test_updated_table_equals_a_full_refresh(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="updated-", dir=scratch)
    assert jobs.update_forecast_job(spark, small_dir, out + "/work", out + "/table").count() > 0
    table = spark.read.schema(FORECAST_OUTPUT).parquet(out + "/table").select(*FORECAST_COLUMNS)
    assert_same(table, small_dir, forecast_sql.REFRESHED_FORECAST_SQL)


def test_no_restatements_change_nothing(spark, small_dir, scratch):
    folder = copied_inputs(spark, small_dir, scratch, [])
    out = tempfile.mkdtemp(prefix="same-", dir=scratch)
    assert jobs.update_forecast_job(spark, folder, out + "/work", out + "/table").collect() == []
