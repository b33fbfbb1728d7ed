"""Per-location horizon: reporting cutoff, operating window, the months to
forecast, opening and closing offsets, and age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig
from forewind.functions.dates import date_lit, first_of_month, month_diff, sales_days_between


def add_reporting_cutoff(locations: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """``month_start`` is -1 when the vintage falls before the day actuals of
    the previous month are reported (the horizon starts a month early), else 0.
    ``reported_month`` is the latest month with actuals, the month before the
    first horizon month."""
    d = F.col("date_forecast")
    return locations.withColumns({
        "month_start": F.when(F.dayofmonth(d) < cfg.actuals_day, F.lit(-1)).otherwise(F.lit(0)),
        "reported_month": F.add_months(first_of_month(F.date_sub(d, cfg.actuals_day - 1)), -1),
    })


def add_operating_window(locations: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """``month_open`` is the opening month; ``month_close`` the closing month
    when the closing is known within the vision, else the far-future sentinel."""
    close = F.col("close_date")
    return locations.withColumns({
        "month_open": F.coalesce(first_of_month("open_date"), date_lit(cfg.open_sentinel)),
        "month_close": F.when(close < F.add_months("date_forecast", cfg.closing_vision),
                              first_of_month(close)).otherwise(date_lit(cfg.close_sentinel)),
    })


def horizon_offsets(cfg: ForecastConfig = DEFAULT):
    """First and last month offsets (from the vintage's month) of the horizon."""
    return F.col("month_start"), F.col("months_predict") - 1


def expand_horizon(locations: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """One row per location, vintage and horizon month; ``concept_code``
    copies ``location_type_code``. Expects ``add_reporting_cutoff`` columns."""
    lo, hi = horizon_offsets(cfg)
    k = F.explode(F.when(hi >= lo, F.sequence(lo, hi)))
    base = first_of_month("date_forecast")
    return (locations.withColumn("_k", k)
            .withColumn("month", F.add_months(base, F.col("_k")))
            .withColumn("concept_code", F.col("location_type_code"))
            .drop("_k"))


def filter_operating_months(df: DataFrame) -> DataFrame:
    """Keep months inside the operating window, both ends included."""
    return df.filter(F.col("month").between(F.col("month_open"), F.col("month_close")))


def add_open_close_sales_days(locations: DataFrame) -> DataFrame:
    """Selling days missed in the opening month before opening (1st through
    ``open_date``) and in the closing month after closing (``close_date``
    through month end), both ends included."""
    return locations.withColumns({
        "days_before_open": sales_days_between(first_of_month("open_date"), "open_date"),
        "days_after_close": sales_days_between("close_date", F.last_day("close_date")),
    })


def add_open_close_calendar_days(locations: DataFrame) -> DataFrame:
    """Calendar-day variant, measured from ``month_open`` and to the end of
    ``month_close`` (see ``add_operating_window``)."""
    return locations.withColumns({
        "days_before_open": F.datediff("open_date", "month_open"),
        "days_after_close": F.datediff(F.last_day("month_close"), "close_date"),
    })


def add_age(df: DataFrame) -> DataFrame:
    """Months since the opening month."""
    return df.withColumn("age", month_diff("month_open", "month"))


def add_age_bands(df: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """``age_years`` is age in years to one decimal, halves to even; ``age_group``
    its left-closed band, NULL outside the bands."""
    years = F.bround(F.col("age") / 12.0, 1)
    band = None
    breaks = cfg.age_breaks
    for lo, hi, label in zip(breaks[:-1], breaks[1:], cfg.age_labels):
        cond = (years >= lo) & (years < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return df.withColumns({"age_years": years, "age_group": band})


def first_row_per_location(df: DataFrame) -> DataFrame:
    """Each location's first forecast month within each vintage."""
    return df.groupBy("loc_num", "date_forecast").agg(F.min("month").alias("first_month"))


def enrich_locations(locations: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Locations with reporting cutoff, operating window, horizon length and
    calendar-day offsets. Callers run ``check_open_dates`` first."""
    out = add_operating_window(add_reporting_cutoff(locations, cfg), cfg)
    out = out.withColumn("horizon_months", F.col("months_predict") - F.col("month_start"))
    out = add_open_close_calendar_days(out)
    return out.select("loc_num", "date_forecast", "months_predict", "open_date", "close_date",
                      "location_type_code", "price_group", "month_start", "reported_month",
                      "month_open", "month_close", "horizon_months",
                      "days_before_open", "days_after_close")
