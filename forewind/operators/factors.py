"""Cannibalization and reinvestment factors, and the backtest vision mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig


def factor_by_month(factors: DataFrame, value: str, out: str) -> DataFrame:
    """One factor per (location, month); repeated keys keep the largest value
    (such repeats are reported by the unique-key check)."""
    return factors.groupBy("loc_num", "month").agg(F.max(value).alias(out))


def attach_factor(rows: DataFrame, factors: DataFrame, value: str, out: str) -> DataFrame:
    """Join a factor by (location, month); a missing row or NULL value gives 0."""
    f = factor_by_month(factors, value, out)
    joined = rows.join(f, ["loc_num", "month"], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0.0)))


def mask_beyond_vision(df: DataFrame, column: str, months: int,
                       cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """In a backtest, NULL the value for months on or after the vintage plus
    ``months``: the vintage could not know them. No effect when live."""
    if cfg.is_live:
        return df
    keep = F.col("month") < F.add_months("date_forecast", months)
    return df.withColumn(column, F.when(keep, F.col(column)))


def fill_forward(df: DataFrame, column: str) -> DataFrame:
    """Carry the last non-NULL value forward within each location and vintage,
    by month; leading NULLs stay NULL."""
    w = (Window.partitionBy("loc_num", "date_forecast").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(column, F.last(column, ignorenulls=True).over(w))


def attach_cannibalization(rows: DataFrame, cannibalization: DataFrame,
                           cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """``gocf`` per row; in a backtest, frozen past the opening vision."""
    out = attach_factor(rows, cannibalization, "gocf", "gocf")
    if cfg.is_live:
        return out
    return fill_forward(mask_beyond_vision(out, "gocf", cfg.opening_vision, cfg), "gocf")


def attach_reinvestment_factor(rows: DataFrame, reinvestment: DataFrame,
                               cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """``reinvestment_factor`` per row; in a backtest, frozen past the
    reinvestment vision."""
    out = attach_factor(rows, reinvestment, "factor", "reinvestment_factor")
    if cfg.is_live:
        return out
    out = mask_beyond_vision(out, "reinvestment_factor", cfg.reinvestment_vision, cfg)
    return fill_forward(out, "reinvestment_factor")
