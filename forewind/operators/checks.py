"""Data-quality checks. Each returns the offending rows; ``raise_on_findings``
turns a non-empty result into an error that stops the forecast run.

Checks are plain queries, so they must be run as actions: a check hidden in a
column that nothing reads would be optimized away.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig
from forewind.operators.narrow import looked_up

SAMPLE_ROWS = 20


class ValidationError(RuntimeError):
    """Inputs or intermediate results failed one or more checks."""

    def __init__(self, failed: list, sample: list):
        self.failed = failed
        self.sample = sample
        lines = "\n".join(f"  {r}" for r in sample)
        super().__init__(f"forecast inputs failed checks: {', '.join(failed)}\n"
                         f"first offending rows:\n{lines}")


def check_open_dates(locations: DataFrame) -> DataFrame:
    """Location rows without an opening date (including unparseable text)."""
    return locations.filter(F.col("open_date").isNull()).select("loc_num", "date_forecast")


def check_location_codes(rows: DataFrame) -> DataFrame:
    """Locations with a missing type or concept code among forecast rows."""
    bad = F.col("location_type_code").isNull() | F.col("concept_code").isNull()
    return rows.filter(bad).select("loc_num").distinct()


def check_interval_order(projects: DataFrame, start: str = "shutdown",
                         end: str = "reopen") -> DataFrame:
    """Projects that reopen before they shut down; a same-day project is valid."""
    return projects.filter(F.col(start) > F.col(end)).select("loc_num", start, end)


def inflation_missing() -> F.Column:
    x = F.col("inflation_factor")
    return x.isNull() | F.isnan(x)


def inflation_too_high(cfg: ForecastConfig = DEFAULT) -> F.Column:
    x = F.col("inflation_factor")
    return (x > cfg.max_inflation_factor) & ~F.isnan(x)


def check_inflation_present(rows: DataFrame) -> DataFrame:
    """Forecast rows still without an inflation factor after imputation."""
    return rows.filter(inflation_missing()).select("loc_num", "date_forecast", "month")


def check_inflation_ceiling(rows: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Forecast rows with an inflation factor above the ceiling (NaN excluded)."""
    return rows.filter(inflation_too_high(cfg)).select(
        "loc_num", "date_forecast", "month", "inflation_factor")


def check_days_present(rows: DataFrame) -> DataFrame:
    """Forecast rows without a selling-day figure."""
    return rows.filter(F.col("days").isNull()).select("loc_num", "date_forecast", "month")


def _conflicts(df: DataFrame, table: str, key_date: str) -> DataFrame:
    return (df.groupBy("loc_num", F.col(key_date).alias("key_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(table).alias("table_name"), "loc_num", "key_date", "n_rows"))


def _perhaps_repeated(history: DataFrame, keys: DataFrame) -> DataFrame:
    """The history of the locations in ``keys`` that have two rows in one month, and
    some others. A location's months are the bits of a few numbers, one for every
    five years, so that it sends a few rows and not all its months."""
    at = F.year("month") * 12 + F.month("month")
    month = F.call_function("shiftleft", F.lit(1).cast("long"), at % 60)
    crowded = (history.groupBy("loc_num", F.floor(at / 60).alias("years"))
               .agg(F.count(F.lit(1)).alias("n"), F.bit_count(F.bit_or(month)).alias("n_months"))
               .where("n > n_months").join(keys, "loc_num", "left_semi"))
    return looked_up(history, crowded, ["loc_num"], True)


def check_unique_keys(locations: DataFrame, history: DataFrame, cannibalization: DataFrame,
                      reinvestment: DataFrame) -> DataFrame:
    """Keys with two or more conformed rows, which would multiply forecast rows.
    History counts only for locations being forecast, and only those with two rows
    in a month are counted by month."""
    keys = locations.select("loc_num").distinct()
    hist = _conflicts(_perhaps_repeated(history, keys), "sales_monthly", "month").join(keys, "loc_num", "left_semi")
    return (_conflicts(locations, "locations", "date_forecast")
            .unionByName(hist)
            .unionByName(_conflicts(cannibalization, "cannibalization", "month"))
            .unionByName(_conflicts(reinvestment, "reinvestment_factors", "month")))


def findings_by_location(check_name: str, offending: DataFrame) -> DataFrame:
    """One row per location an offending-rows result names, with its row count."""
    return (offending.groupBy("loc_num").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(check_name).alias("check_name"), "loc_num", "n_rows"))


def forecast_row_findings(rows: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The four checks on forecast rows in one pass: rows failing any of them
    are filtered first, then counted per location and check. A location with
    a missing code counts once, as ``check_location_codes`` returns it once."""
    codes_null = F.col("location_type_code").isNull() | F.col("concept_code").isNull()
    flags = {
        "check_location_codes": codes_null,
        "check_inflation_present": inflation_missing(),
        "check_inflation_ceiling": inflation_too_high(cfg),
        "check_days_present": F.col("days").isNull(),
    }
    any_bad = None
    for cond in flags.values():
        any_bad = cond if any_bad is None else any_bad | cond
    bad = rows.filter(any_bad).select(
        "loc_num", *[F.when(c, 1).otherwise(0).alias(n) for n, c in flags.items()])
    per_loc = bad.groupBy("loc_num").agg(
        *[(F.max(n) if n == "check_location_codes" else F.sum(n)).cast("bigint").alias(n)
          for n in flags])
    pairs = ", ".join(f"'{n}', {n}" for n in flags)
    long = per_loc.select("loc_num", F.expr(
        f"stack({len(flags)}, {pairs}) AS (check_name, n_rows)"))
    return (long.filter(F.col("n_rows") > 0)
            .select("check_name", "loc_num", F.col("n_rows").cast("bigint").alias("n_rows")))


def collect_findings(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union of (check_name, loc_num, n_rows) results."""
    out = None
    for df in parts.values():
        out = df if out is None else out.unionByName(df)
    return out


def raise_on_findings(findings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> None:
    """Raise ``ValidationError`` naming every failed check, with a bounded
    sample of offending rows. Only the names of failed checks and the sample
    reach the driver."""
    failed = [r["check_name"] for r in findings.select("check_name").distinct().collect()]
    if failed:
        sample = [r.asDict() for r in findings.limit(sample_rows).collect()]
        raise ValidationError(sorted(failed), sample)
