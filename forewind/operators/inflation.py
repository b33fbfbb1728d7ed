"""Inflation: the monthly rate curve, its compounding per vintage, the base
price level of each location, and the July 2024 price change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig
from forewind.functions.dates import date_lit, first_of_month, month_diff, sales_days_between


def distinct_vintage_months(rows: DataFrame) -> DataFrame:
    """Distinct (month, vintage) pairs of the forecast rows: the curve's domain."""
    return rows.select("month", "date_forecast").distinct()


def annual_rate(cfg: ForecastConfig = DEFAULT) -> F.Column:
    """Annual rate of a month: 1.0 before inflation starts, then the near-term
    rate, ramping linearly to the long-run rate over ``ramp_months`` from
    ``ramp_start``. Depends on the month only."""
    month = F.col("month")
    begin = F.when(month < date_lit(cfg.inflation_start), F.lit(1.0)) \
        .otherwise(F.lit(cfg.near_term_rate))
    steps = month_diff(date_lit(cfg.ramp_start), month) + 1
    ramp = begin + (F.lit(cfg.long_run_rate) - begin) * steps / F.lit(float(cfg.ramp_months))
    return F.least(F.greatest(ramp, begin), F.lit(cfg.long_run_rate))


def add_inflation_rates(vintage_months: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """``months_out`` (0 for the month before the vintage), ``annual_rate`` and
    ``monthly_rate`` (1 for the month before the vintage)."""
    out = vintage_months.withColumns({
        "months_out": month_diff("date_forecast", "month") + 1,
        "annual_rate": annual_rate(cfg),
    })
    return out.withColumn("monthly_rate",
                          F.when(F.col("months_out") == 0, F.lit(1.0))
                          .otherwise(F.pow(F.col("annual_rate"), F.lit(1.0 / 12.0))))


def cumulative_inflation(rates: DataFrame) -> DataFrame:
    """Running product of ``monthly_rate`` within each vintage, in month order.
    The window partitions by vintage, each holding one row per horizon month."""
    w = (Window.partitionBy("date_forecast").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rates.withColumn("incremental_time_inflation", F.product("monthly_rate").over(w))


def inflation_curve(vintage_months: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Cumulative inflation multiplier per vintage and month; months absent
    from the input do not compound."""
    curve = cumulative_inflation(add_inflation_rates(vintage_months, cfg))
    return curve.select("month", "date_forecast", "incremental_time_inflation")


def price_shift_months(rows: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Per vintage, how many rows the curve is delayed so that further increases
    wait until ``price_change_date`` plus ``price_hold_months``."""
    first = rows.groupBy("date_forecast").agg(F.min("month").alias("first_month"))
    shift = F.greatest(F.lit(0), month_diff("first_month", date_lit(cfg.price_release_month)))
    return first.withColumn("shift", shift.cast("int"))


def base_inflation_by_month(history: DataFrame) -> DataFrame:
    """One price level per (location, month); repeated keys keep the largest
    value (such repeats are reported by the unique-key check)."""
    return history.groupBy("loc_num", "month").agg(
        F.max("inflation_factor_ending").alias("inflation_factor"))


def join_base_inflation(rows: DataFrame, history: DataFrame) -> DataFrame:
    """``inflation_factor`` is the location's price level at the vintage's
    ``reported_month``: exact month, no earlier fallback."""
    levels = base_inflation_by_month(history).withColumnRenamed("month", "reported_month")
    return rows.join(levels, ["loc_num", "reported_month"], "left")


def impute_group_mean(df: DataFrame, value: str = "inflation_factor",
                      keys=("reported_month", "concept_code")) -> DataFrame:
    """Fill a NULL ``value`` with the mean of its group over all rows (each row
    counting once); NULL if the group has no value."""
    means = df.groupBy(*keys).agg(F.avg(value).alias("_group_mean"))
    out = df.join(means, list(keys), "left")
    return out.withColumn(value, F.coalesce(F.col(value), F.col("_group_mean"))).drop("_group_mean")


def join_inflation_curve(df: DataFrame, curve: DataFrame) -> DataFrame:
    """Attach the vintage's cumulative multiplier; unmatched rows drop."""
    return df.join(curve, ["month", "date_forecast"], "inner")


def lagged_curve(shift: F.Column) -> F.Column:
    """The curve value ``shift`` rows earlier within the location and vintage,
    or 1 when there is no such row. ``lag`` needs a constant offset, so the
    running list of the curve is indexed from its end instead."""
    w = (Window.partitionBy("loc_num", "date_forecast").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    history = F.collect_list("incremental_time_inflation").over(w)
    return F.coalesce(F.try_element_at(history, -(shift + 1)), F.lit(1.0))


def apply_lagged_inflation(df: DataFrame, shifts: DataFrame) -> DataFrame:
    """Multiply ``inflation_factor`` by the curve taken the vintage's shift rows earlier."""
    out = df.join(shifts.select("date_forecast", "shift"), "date_forecast", "left")
    return out.withColumn("inflation_factor",
                          F.col("inflation_factor") * lagged_curve(F.col("shift")))


def flag_price_change_window(locations: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """True while the price change is announced but not yet in reported actuals."""
    d = F.col("date_forecast")
    flag = (d >= date_lit(cfg.price_known_date)) & (d < date_lit(cfg.price_visible_date))
    return locations.withColumn("in_price_window", flag)


def price_change_share(cfg: ForecastConfig = DEFAULT) -> F.Column:
    """Share of the increase that applies in ``month``: all of it after the
    change month, the affected share of selling days in the change month,
    none before."""
    change = date_lit(cfg.price_change_date)
    change_month = first_of_month(change)
    affected = sales_days_between(change, F.last_day(change))
    total = sales_days_between(change_month, F.last_day(change))
    month = F.col("month")
    return (F.when(month > change_month, F.lit(1.0))
            .when(month == change_month, affected / total)
            .otherwise(F.lit(0.0)))


def prorate_price_change(rows: DataFrame, price_changes: DataFrame,
                         cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """``inc_applied``: the group's increase, prorated by month, for vintages in
    the price window; NULL outside it or without an increase. The price table
    holds one row per pricing group; the planner picks the join by its size."""
    pc = price_changes.select(F.col("price_group").alias("_pg"), F.col("inc").alias("_inc"))
    flagged = flag_price_change_window(rows, cfg)
    out = flagged.join(pc, flagged["price_group"] == pc["_pg"], "left")
    applied = F.when(F.col("in_price_window"), F.col("_inc") * price_change_share(cfg))
    return out.withColumn("inc_applied", applied).drop("_pg", "_inc", "in_price_window")


def apply_price_change(df: DataFrame) -> DataFrame:
    """Multiply by ``1 + inc_applied`` where an increase applies."""
    return df.withColumn("inflation_factor", F.col("inflation_factor") *
                         F.coalesce(1 + F.col("inc_applied"), F.lit(1.0)))
