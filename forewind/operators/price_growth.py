"""How fast prices really grew: fitted rates per vintage, and periods of steady
growth per location, to check the rates that the forecast assumes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig
from forewind.functions.dates import month_diff
from forewind.operators.calendar import filter_reported_months
from forewind.operators.horizon import add_reporting_cutoff
from forewind.operators.inflation import annual_rate

WINDOW_MONTHS = 12
ADJUSTMENTS = "00000"


def price_level() -> Column:
    """The stored price level if it is a finite number above 0, else NULL."""
    level = F.col("inflation_factor_ending")
    return F.when((level > 0) & (level < math.inf), level)


def fitted_inflation_rates(locations: DataFrame, history: DataFrame, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Yearly price growth per vintage and location type in the last twelve
    reported months, beside the rate that the live forecast assumes next.

    One slope is fitted to the logarithms of all price levels, with a constant for
    each location. Least squares need only sums, which combine across tasks: first
    per location and month, then per location, then per group."""
    logs = (history.select("loc_num", "month", F.ln(price_level()).alias("y")).where("y IS NOT NULL")
            .groupBy("loc_num", "month").agg(F.count("*").alias("n"), F.sum("y").alias("y")))
    vintages = add_reporting_cutoff(locations, cfg).select(
        "loc_num", "date_forecast", "location_type_code", "reported_month").distinct()
    back = F.explode(F.sequence(F.lit(1 - WINDOW_MONTHS), F.lit(0)))
    sample = (vintages.withColumn("t", back).withColumn("month", F.add_months("reported_month", F.col("t")))
              .join(logs, ["loc_num", "month"]))
    t, n, y = F.col("t"), F.col("n"), F.col("y")
    group = ["date_forecast", "location_type_code", "reported_month"]
    each = sample.groupBy("loc_num", *group).agg(
        F.sum("n").alias("n"), F.sum("y").alias("y"), F.sum(t * n).alias("t"), F.sum(t * y).alias("ty"),
        F.sum(t * t * n).alias("tt"), (F.max("t") > F.min("t")).alias("spread"))
    slope = F.sum(F.col("ty") - t * y / n) / F.sum(F.when(F.col("spread"), F.col("tt") - t * t / n))
    fitted = each.groupBy(*group).agg(F.exp(12 * slope).alias("fitted_rate"), F.sum("n").alias("n_rows"),
                                      F.count("*").alias("n_locations"), F.bool_or("spread").alias("spread"))
    return fitted.where("spread").withColumn("month", F.add_months("reported_month", 1)).select(
        "date_forecast", "location_type_code", "fitted_rate", annual_rate(cfg.live()).alias("assumed_rate"),
        "n_rows", "n_locations")


def steady_segments(growth: np.ndarray, sizes: np.ndarray, least: int, penalty: float) -> list[list[int]]:
    """Where each series' segments begin, and its end. ``growth`` has one series a
    row, padded beyond its size. For every prefix of all series at once, the best
    last segment is looked for among all starts."""
    n, longest = growth.shape
    zero = np.zeros((n, 1))
    sums = np.concatenate((zero, np.cumsum(growth, axis=1)), axis=1)
    squares = np.concatenate((zero, np.cumsum(growth * growth, axis=1)), axis=1)
    cost = np.full((n, longest + 1), np.inf)
    cost[:, 0] = 0
    start = np.zeros((n, longest + 1), np.int64)
    for end in range(least, longest + 1):
        begin = np.arange(end - least + 1)
        spread = squares[:, [end]] - squares[:, begin] - (sums[:, [end]] - sums[:, begin]) ** 2 / (end - begin)
        total = cost[:, begin] + spread + penalty
        start[:, end] = total.argmin(axis=1)
        cost[:, end] = total.min(axis=1)
    found = []
    for row, size in enumerate(sizes):
        edges = [int(size)]
        while edges[-1] > 0:
            edges.append(int(start[row, edges[-1]]))
        found.append(edges[::-1])
    return found


def price_growth_segments(history: DataFrame, cfg: ForecastConfig = DEFAULT, least: int = 12,
                          penalty: float = 0.0001) -> DataFrame:
    """Split each location's monthly price growth into periods of steady growth of
    at least ``least`` values: the split with the smallest sum of squared deviations
    from the periods' means plus ``penalty`` for each period.

    A location's levels are one array, bounded by the number of months. Locations
    with fewer values give no rows."""
    reported = filter_reported_months(history.where(F.col("loc_num") != ADJUSTMENTS), cfg)
    levels = (reported.select("loc_num", "month", price_level().alias("level")).where("level IS NOT NULL")
              .groupBy("loc_num", "month").agg(F.avg("level").alias("level")))
    series = (levels.groupBy("loc_num").agg(F.array_sort(F.collect_list(F.struct(
        month_diff(F.lit("1970-01-01").cast("date"), "month").alias("at"), "level"))).alias("levels"))
        .where(F.size("levels") > least).select("loc_num", "levels.at", "levels.level"))

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                at = [np.array(a) for a in part.column("at").to_pylist()]
                growth = [np.diff(np.log(level)) / np.diff(a) for level, a in zip(part.column("level").to_pylist(), at)]
                sizes = np.array([len(g) for g in growth])
                padded = np.zeros((len(growth), sizes.max()))
                for row, g in enumerate(growth):
                    padded[row, :len(g)] = g
                rows = [(key, int(a[lo + 1]), int(a[hi]), hi - lo, math.exp(12 * g[lo:hi].mean()))
                        for key, a, g, edges in zip(part.column("loc_num").to_pylist(), at, growth,
                                                    steady_segments(padded, sizes, least, penalty))
                        for lo, hi in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64()))],
                    names=["loc_num", "first", "last", "n_values", "annual_rate"])
    found = series.mapInArrow(run, "loc_num string, first int, last int, n_values int, annual_rate double")
    epoch = F.lit("1970-01-01").cast("date")
    return found.select("loc_num", F.add_months(epoch, F.col("first")).alias("first_month"),
                        F.add_months(epoch, F.col("last")).alias("last_month"), "n_values", "annual_rate")
