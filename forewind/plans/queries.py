"""Named queries over an input folder: each takes ``(spark, data_dir)`` and
returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. Queries for a single
step return that step's result on the real inputs, built the way the full
forecast builds it, so each can be inspected or tested on its own. Queries for
whole jobs also write their tables, to folders under the session's shared
checkpoint folder keyed by the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewind.config import DEFAULT
from forewind.operators import calendar as cal_ops
from forewind.operators import checks as check_ops
from forewind.operators import dates as date_ops
from forewind.operators import factors as factor_ops
from forewind.operators import horizon as horizon_ops
from forewind.operators import inflation as inflation_ops
from forewind.operators import price_growth as growth_ops
from forewind.operators import selling_days as selling_ops
from forewind.plans import jobs
from forewind.plans.forecast import ATTACHMENTS, ForecastInputs, ForecastPlan
from forewind.sources import conform as conform_ops
from forewind.sources import readers
from forewind.streaming import history as history_stream
from forewind.streaming import restatements as stream_ops
from forewind.streaming.source import stream_source
from forewind.workspace import size_shuffles, staged, table_dir

LIVE = DEFAULT
BACKTEST = DEFAULT.backtest()
FORECAST_KEY = ["loc_num", "date_forecast", "month"]
# What the columns of a forecast row are made from (see ``ATTACHMENTS``).
DAYS = ("hist_days_by_month", "lost_by_month")
BASE = ("base_inflation",)
PRICED = ("base_inflation", "price_inc")


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return readers.read_raw_inputs(spark, data_dir, (name,))[name]


def _conformed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return conform_ops.conform_table(_raw(spark, data_dir, name), name, LIVE)


def _plan(spark: SparkSession, data_dir: str, *attach: str, cfg=LIVE) -> ForecastPlan:
    """A plan that attaches only the named inputs and reads no other tables."""
    names = ("locations", "sales_monthly", *filter(None, map(ATTACHMENTS.get, attach)))
    size_shuffles(spark, [f"{data_dir}/{name}.parquet" for name in names])
    return ForecastPlan(ForecastInputs.read(spark, data_dir, LIVE, names, stage_history=True), cfg, attach=attach)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir, "sales_monthly")


# -- sources -------------------------------------------------------------------

def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history exactly as stored."""
    return readers.scan_parquet(spark, f"{data_dir}/sales_monthly.parquet")


def normalize_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_ops.normalize_location_key(_raw(spark, data_dir, "locations"))


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_ops.parse_date_columns(
        _raw(spark, data_dir, "locations"), ("date_forecast", "open_date", "close_date"),
        {"close_date": LIVE.close_sentinel})


def conform_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every conformed table and reports row counts per table."""
    return jobs.conform_inputs_job(spark, data_dir, table_dir(spark, "conformed", data_dir))


# -- calendar attributes ---------------------------------------------------------

def add_year_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_ops.add_year_info(_history(spark, data_dir)).select(
        "loc_num", "month", "year_num", "leap_year", "jan1_day")


def add_month_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_ops.add_month_info(_history(spark, data_dir)).select(
        "loc_num", "month", "month_num", "days_in_month")


def filter_reported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal_ops.filter_reported_months(_history(spark, data_dir), LIVE)


def latest_analog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    size_shuffles(spark, [f"{data_dir}/sales_monthly.parquet"])
    # History is read twice, for its latest months and for their rows, so repeats are dropped before.
    reported = filter_reported_months(spark, data_dir).select("loc_num", "month", "days")
    return cal_ops.latest_analog_rows(staged(reported, "reported_days"))


def median_analog_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal_ops.median_analog_days(latest_analog_rows(spark, data_dir))


def relabel_leap_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_ops.relabel_leap_donors(median_analog_days(spark, data_dir), "days_max") \
        .select(*cal_ops.CALENDAR_COLUMNS)


def patch_leap_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal_ops.patch_leap_calendar(median_analog_days(spark, data_dir))


def build_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal_ops.build_day_calendar(_history(spark, data_dir), LIVE)


def enrich_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cal_ops.enrich_monthly_sales(_history(spark, data_dir))


# -- locations and horizon -------------------------------------------------------

def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir, "locations")


def add_reporting_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_ops.add_reporting_cutoff(_locations(spark, data_dir), LIVE).select(
        "loc_num", "date_forecast", "month_start", "reported_month")


def add_operating_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_ops.add_operating_window(_locations(spark, data_dir), LIVE).select(
        "loc_num", "date_forecast", "month_open", "month_close")


def add_open_close_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_ops.add_open_close_sales_days(_locations(spark, data_dir)).select(
        "loc_num", "date_forecast", "days_before_open", "days_after_close")


def add_open_close_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = horizon_ops.add_operating_window(_locations(spark, data_dir), LIVE)
    return horizon_ops.add_open_close_calendar_days(locs).select(
        "loc_num", "date_forecast", "days_before_open", "days_after_close")


def flag_price_change_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return inflation_ops.flag_price_change_window(_locations(spark, data_dir), LIVE).select(
        "loc_num", "date_forecast", "in_price_window")


def expand_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = horizon_ops.add_reporting_cutoff(_locations(spark, data_dir), LIVE)
    return horizon_ops.expand_horizon(locs, LIVE).select(
        "loc_num", "date_forecast", "month", "concept_code", "location_type_code", "price_group")


def _operating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = horizon_ops.add_operating_window(
        horizon_ops.add_reporting_cutoff(_locations(spark, data_dir), LIVE), LIVE)
    return horizon_ops.filter_operating_months(horizon_ops.expand_horizon(locs, LIVE))


def filter_operating_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return _operating_rows(spark, data_dir).select(
        "loc_num", "date_forecast", "month", "month_open", "month_close")


def missing_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = cal_ops.build_day_calendar(_history(spark, data_dir), LIVE)
    return cal_ops.missing_calendar_keys(_operating_rows(spark, data_dir), calendar)


def enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched locations; stops with an error if an opening date is missing."""
    locs = _locations(spark, data_dir)
    check_ops.raise_on_findings(check_ops.findings_by_location(
        "check_open_dates", check_ops.check_open_dates(locs)))
    return horizon_ops.enrich_locations(locs, LIVE)


def explode_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_ops.explode_sequence(_raw(spark, data_dir, "locations"), "months_predict").select(
        "loc_num", "date_forecast", "months_predict", "seq_row")


# -- projects --------------------------------------------------------------------

def _projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conformed(spark, data_dir, "projects")


def add_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_ops.add_sales_days(_projects(spark, data_dir), "shutdown", "reopen").select(
        "loc_num", "shutdown", "reopen", "sales_days")


def add_month_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_ops.add_month_distance(_projects(spark, data_dir), "shutdown", "reopen").select(
        "loc_num", "shutdown", "reopen", "month_distance")


def expand_project_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return selling_ops.expand_project_months(_projects(spark, data_dir))


def add_project_days_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = cal_ops.build_day_calendar(_history(spark, data_dir), LIVE)
    months = selling_ops.expand_project_months(_projects(spark, data_dir))
    return selling_ops.add_project_days_lost(months, calendar)


def consolidate_days_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    return selling_ops.consolidate_days_lost(add_project_days_lost(spark, data_dir))


def project_days_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = cal_ops.build_day_calendar(_history(spark, data_dir), LIVE)
    return selling_ops.project_days_lost(_projects(spark, data_dir), calendar)


def trailing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return selling_ops.trailing_history(_history(spark, data_dir), _locations(spark, data_dir), LIVE)


# -- forecast rows ---------------------------------------------------------------

def _rows(spark: SparkSession, data_dir: str, *attach: str, cfg=LIVE) -> DataFrame:
    return _plan(spark, data_dir, *attach, cfg=cfg).rows()


def join_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select(*FORECAST_KEY, F.col("days_max_calendar").alias("days_max"))


def cap_days_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, "hist_days_by_month").select(*FORECAST_KEY, "days_max")


def first_row_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_ops.first_row_per_location(_rows(spark, data_dir))


def apply_days_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, *DAYS).select(*FORECAST_KEY, "days")


def forecast_selling_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir, *DAYS).selling_days()


def add_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select(*FORECAST_KEY, "age", "age_years", "age_group")


def distinct_vintage_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).vintage_months()


def add_inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    months = _plan(spark, data_dir).vintage_months()
    return inflation_ops.add_inflation_rates(months, LIVE).select(
        "month", "date_forecast", "months_out", "annual_rate", "monthly_rate")


def cumulative_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = inflation_ops.add_inflation_rates(_plan(spark, data_dir).vintage_months(), LIVE)
    return inflation_ops.cumulative_inflation(rates).select(
        "month", "date_forecast", "incremental_time_inflation")


def inflation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).inflation_curve()


def price_shift_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).vintage_facts().select(
        "date_forecast", F.col("first_forecast_month").alias("first_month"), "shift")


def join_base_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, *BASE).select(*FORECAST_KEY, "reported_month",
                                         F.col("base_inflation").alias("inflation_factor"))


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, *BASE).select(*FORECAST_KEY, "reported_month", "concept_code",
                                         F.col("inflation_base").alias("inflation_factor"))


def join_inflation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, *BASE).select(*FORECAST_KEY,
                                         F.col("inflation_base").alias("inflation_factor"),
                                         "incremental_time_inflation")


def apply_lagged_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, *BASE).select(*FORECAST_KEY,
                                         F.col("inflation_lagged").alias("inflation_factor"))


def prorate_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, "price_inc").select(*FORECAST_KEY, "inc_applied")


def apply_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir, *PRICED).select(*FORECAST_KEY, "inflation_factor")


def mask_beyond_vision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest: cannibalization values beyond the opening vision hidden."""
    rows = _rows(spark, data_dir, "gocf_by_month", cfg=BACKTEST).withColumn("gocf", F.coalesce("gocf_raw", F.lit(0.0)))
    return factor_ops.mask_beyond_vision(rows, "gocf", BACKTEST.opening_vision, BACKTEST) \
        .select(*FORECAST_KEY, "gocf")


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return factor_ops.fill_forward(mask_beyond_vision(spark, data_dir), "gocf")


def attach_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest scope: factors frozen past the opening vision."""
    return _rows(spark, data_dir, "gocf_by_month", cfg=BACKTEST).select(*FORECAST_KEY, "gocf")


def attach_reinvestment_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest scope: factors frozen past the reinvestment vision."""
    return _rows(spark, data_dir, "factor_by_month", cfg=BACKTEST).select(*FORECAST_KEY, "reinvestment_factor")


# -- checks ----------------------------------------------------------------------

def check_open_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_ops.check_open_dates(_locations(spark, data_dir))


def check_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_ops.check_location_codes(_rows(spark, data_dir))


def check_interval_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_ops.check_interval_order(_projects(spark, data_dir))


def check_inflation_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_ops.check_inflation_present(_rows(spark, data_dir, *PRICED))


def check_inflation_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_ops.check_inflation_ceiling(_rows(spark, data_dir, *PRICED), LIVE)


def check_days_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_ops.check_days_present(_rows(spark, data_dir, *DAYS))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("locations", "sales_monthly", "cannibalization", "reinvestment_factors")
    return check_ops.check_unique_keys(*[_conformed(spark, data_dir, name) for name in names])


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All checks as (check_name, loc_num, n_rows); empty when inputs pass.
    The forecast jobs raise on any row of this result."""
    return jobs.validation_findings(_plan(spark, data_dir, *ATTACHMENTS))


# -- jobs ------------------------------------------------------------------------

def forecast_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.forecast_job(spark, data_dir, table_dir(spark, "forecast_live_work", data_dir),
                             table_dir(spark, "forecast_live", data_dir), LIVE)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.forecast_job(spark, data_dir, table_dir(spark, "forecast_backtest_work", data_dir),
                             table_dir(spark, "forecast_backtest", data_dir), BACKTEST)


def refresh_forecast_after_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.refresh_forecast_job(
        spark, data_dir, table_dir(spark, "refresh_forecast_work", data_dir),
        table_dir(spark, "refreshed_forecast", data_dir), LIVE)


def upsert_history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.upsert_history_job(spark, data_dir, table_dir(spark, "merged_history", data_dir))


def stage_forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stage_forecast_inputs_job(spark, data_dir, table_dir(spark, "staged", data_dir))


def stream_latest_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restatements table, a file or a folder of files, read as a stream into
    a table of the latest correction per location-month."""
    out = table_dir(spark, "latest_restatements", data_dir)
    source = stream_source(spark, f"{data_dir}/sales_restatements.parquet")
    return stream_ops.stream_latest_restatements(
        spark, source.folder, f"{out}/table-{source.version}", f"{out}/progress-{source.version}",
        file_glob=source.file_glob)


def stream_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly history, a file or a folder of files, read as a stream: loads new
    rows once, sets unreadable ones aside and returns the network's monthly figures."""
    out = table_dir(spark, "history_load", data_dir)
    source = stream_source(spark, f"{data_dir}/sales_monthly.parquet")
    return history_stream.stream_history_load(spark, source.folder, f"{out}/{source.version}", file_glob=source.file_glob)


def quarantine_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes rows with unreadable dates to a quarantine and reports them."""
    return jobs.quarantine_inputs_job(spark, data_dir, table_dir(spark, "quarantine", data_dir))


def measure_project_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selling days that overlapping projects really take from each month."""
    return selling_ops.project_downtime(_projects(spark, data_dir))


def fit_inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price growth of each vintage's last twelve reported months beside the assumed rate."""
    return growth_ops.fitted_inflation_rates(_locations(spark, data_dir), _history(spark, data_dir), LIVE)


def segment_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady price growth per location."""
    return growth_ops.price_growth_segments(_history(spark, data_dir), LIVE)


def forecast_backtest_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest, each vintage built from only what was known on its date."""
    return jobs.backtest_as_known_job(spark, data_dir, table_dir(spark, "backtest_as_known_work", data_dir),
                                      table_dir(spark, "backtest_as_known", data_dir), LIVE)


def update_forecast_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast rows that restatements change, which the published table then has."""
    return jobs.update_forecast_job(spark, data_dir, table_dir(spark, "updated_forecast_work", data_dir),
                                    table_dir(spark, "updated_forecast", data_dir), LIVE)
