import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from forewind.config import DEFAULT
from forewind.operators.checks import ValidationError
from forewind.plans import jobs
from forewind.plans.forecast import INPUT_TABLES
from forewind.schemas import RAW


def test_forecast_job_writes_vintages_and_reruns_cleanly(spark, small_dir, scratch):
    work = tempfile.mkdtemp(prefix="job-", dir=scratch)
    first = jobs.forecast_job(spark, small_dir, work + "/work", work + "/out", DEFAULT)
    n = first.count()
    assert n > 0
    parts = sorted(p for p in os.listdir(work + "/out") if p.startswith("date_forecast="))
    assert len(parts) == first.select("date_forecast").distinct().count()
    again = jobs.forecast_job(spark, small_dir, work + "/work", work + "/out", DEFAULT)
    assert again.count() == n
    assert spark.read.parquet(work + "/out").count() == n


def test_vintage_without_rows_disappears_on_rerun(spark, small_dir, scratch):
    closed = tempfile.mkdtemp(prefix="closed-", dir=scratch)
    for name in INPUT_TABLES:
        df = spark.read.schema(RAW[name]).parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "locations":
            old = F.regexp_replace("date_forecast", "[-/]", "").isin("20240520", "2024520")
            df = df.withColumn("close_date", F.when(old, F.lit("2013-01-31")).otherwise(F.col("close_date")))
        df.write.parquet(os.path.join(closed, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="job-", dir=scratch)
    vintage = F.col("date_forecast") == F.lit(dt.date(2024, 5, 20))
    assert jobs.forecast_job(spark, small_dir, out + "/work", out + "/out", DEFAULT).where(vintage).count() > 0
    again = jobs.forecast_job(spark, closed, out + "/work", out + "/out", DEFAULT)
    assert again.where(vintage).count() == 0 and again.count() > 0
    assert spark.read.parquet(out + "/out").where(vintage).count() == 0


def test_forecast_job_stops_on_findings(spark, small_dir, scratch):
    # Copy of the inputs with one location's opening date made unreadable.
    bad = tempfile.mkdtemp(prefix="bad-", dir=scratch)
    for name in INPUT_TABLES:
        df = spark.read.schema(RAW[name]).parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "locations":
            first = df.agg(F.min("loc_num")).first()[0]
            df = df.withColumn("open_date", F.when(F.col("loc_num") == first, F.lit("2001-13-01"))
                               .otherwise(F.col("open_date")))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="out-", dir=scratch)
    with pytest.raises(ValidationError, match="check_open_dates"):
        jobs.forecast_job(spark, bad, out + "/work", out + "/out", DEFAULT)
    assert not os.path.exists(out + "/out")


def test_odd_inputs_fail_validation(spark, data_root, scratch):
    out = tempfile.mkdtemp(prefix="odd-", dir=scratch)
    with pytest.raises(ValidationError, match="check_unique_keys"):
        jobs.forecast_job(spark, os.path.join(data_root, "odd"), out + "/w", out + "/o", DEFAULT)


def test_stage_job(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="stage-", dir=scratch)
    locs = jobs.stage_forecast_inputs_job(spark, small_dir, out, DEFAULT)
    assert locs.filter(~F.col("horizon_months").isin(120, 121)).count() == 0
    curve = spark.read.parquet(out + "/inflation_curve")
    assert curve.count() == 121
    first = curve.orderBy("month").first()
    assert first["month"] == dt.date(2027, 1, 1) and first["incremental_time_inflation"] > 1.0
    assert spark.read.parquet(out + "/project_months").count() > 0


def test_conform_job_reports_counts(spark, small_dir, scratch):
    out = tempfile.mkdtemp(prefix="conf-", dir=scratch)
    report = {r["table_name"]: (r["rows_in"], r["rows_out"])
              for r in jobs.conform_inputs_job(spark, small_dir, out).collect()}
    assert set(report) == set(jobs.CONFORM_TABLES)
    assert all(n_out <= n_in for n_in, n_out in report.values())
    assert spark.read.parquet(out + "/sales_monthly").schema["month"].dataType.simpleString() == "date"


def test_candidate_checks_find_what_all_rows_find(spark, small_dir):
    from forewind.operators.checks import forecast_row_findings
    from forewind.plans.forecast import ForecastInputs, ForecastPlan
    inp = ForecastInputs.read(spark, small_dir)
    locs = [r[0] for r in inp.locations.select("loc_num").distinct().orderBy("loc_num").limit(3)
            .collect()]
    # Made-up faults: an outsized price level, a month whose days are all unknown,
    # and a missing type code.
    sales = inp.sales_monthly.withColumns({
        "inflation_factor_ending": F.when(F.col("loc_num") == locs[0], F.lit(50.0))
        .otherwise(F.col("inflation_factor_ending")),
        "days": F.when(F.col("month") == dt.date(2026, 12, 1), F.lit(None).cast("int"))
        .otherwise(F.col("days"))})
    loc_rows = inp.locations.withColumn(
        "location_type_code", F.when(F.col("loc_num") == locs[1], F.lit(None).cast("string"))
        .otherwise(F.col("location_type_code")))
    plan = ForecastPlan(inp.replace(sales_monthly=sales, locations=loc_rows), DEFAULT)
    cols = ["check_name", "loc_num", "n_rows"]
    fast = sorted(tuple(r) for r in forecast_row_findings(
        plan.rows(suspect_only=True), DEFAULT).select(*cols).collect())
    full = sorted(tuple(r) for r in forecast_row_findings(plan.rows(), DEFAULT).select(*cols)
                  .collect())
    assert fast == full
    names = {r[0] for r in full}
    assert {"check_inflation_ceiling", "check_days_present", "check_location_codes"} <= names
