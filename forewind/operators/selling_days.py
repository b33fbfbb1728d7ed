"""Selling days: project shutdowns, history caps and the final day count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig
from forewind.functions.dates import first_of_month, sales_days_between
from forewind.operators.calendar import join_day_calendar


def expand_project_months(projects: DataFrame) -> DataFrame:
    """One row per project and month it touches, shutdown month to reopen
    month inclusive; a reversed project yields none."""
    m0, m1 = first_of_month("shutdown"), first_of_month("reopen")
    months = F.when(F.col("reopen") >= F.col("shutdown"),
                    F.sequence(m0, m1, F.expr("INTERVAL 1 MONTH")))
    return projects.select("loc_num", "shutdown", "reopen", F.explode(months).alias("month"))


def project_month_loss() -> F.Column:
    """Selling days a project takes from one of its months: the shutdown month
    loses shutdown through the earlier of month end and reopening, the reopen
    month its 1st through reopening, and a month in between all of
    ``days_max``."""
    month, shut, reopen = F.col("month"), F.col("shutdown"), F.col("reopen")
    return (F.when(month == first_of_month(shut),
                   sales_days_between(shut, F.least(F.last_day(month), reopen)))
            .when(month == first_of_month(reopen), sales_days_between(month, reopen))
            .otherwise(F.col("days_max")))


def add_project_days_lost(project_months: DataFrame, calendar: DataFrame) -> DataFrame:
    """Days lost per project and month; months without a calendar layout drop."""
    rows = join_day_calendar(project_months, calendar)
    return rows.select("loc_num", "shutdown", "reopen", "month",
                       project_month_loss().cast("int").alias("days_lost"))


def consolidate_days_lost(df: DataFrame) -> DataFrame:
    """Overlapping projects in a location-month take the largest loss, not the sum."""
    return df.groupBy("loc_num", "month").agg(F.max("days_lost").alias("days_lost"))


def project_days_lost(projects: DataFrame, calendar: DataFrame) -> DataFrame:
    return consolidate_days_lost(add_project_days_lost(expand_project_months(projects), calendar))


def project_downtime(projects: DataFrame) -> DataFrame:
    """Per location and month, the days other than Sunday on which any project
    closes it, beside the most that one project takes: what the month loses, and
    what taking only the largest loss leaves out.

    A project's days of a month are the bits of one number. Overlapping projects
    are merged by an OR over these, a partial aggregate, however many there are."""
    month = F.col("month")
    # Bits are days counted from 0; every seventh one from the first Sunday is a Sunday.
    sundays = F.call_function("shiftleft", F.lit(sum(1 << 7 * k for k in range(5))).cast("long"), 6 - F.weekday(month))
    first = F.datediff(F.greatest("shutdown", month), month)
    after = F.datediff(F.least("reopen", F.last_day(month)), month) + 1
    one = F.lit(1).cast("long")
    days = F.call_function("shiftleft", one, after) - F.call_function("shiftleft", one, first)
    closed = (expand_project_months(projects).select("loc_num", "month", days.bitwiseAND(F.bitwise_not(sundays)).alias("days"))
              .where("days <> 0"))
    return (closed.groupBy("loc_num", "month").agg(
        F.count("*").cast("int").alias("n_projects"), F.bit_count(F.bit_or("days")).cast("int").alias("days_closed"),
        F.max(F.bit_count("days")).cast("int").alias("largest_loss"))
        .withColumn("days_understated", F.col("days_closed") - F.col("largest_loss")))


def trailing_history(history: DataFrame, locations: DataFrame,
                     cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Selling days of each location's latest twelve history rows, one value per
    month number (that of the latest such month), for locations with at least
    twelve rows.

    The top twelve per location are taken with a ranking window that Spark
    limits before the shuffle, so a key with a very large history (such as
    adjustment lines) sends only twelve rows per task across the network. A
    location has at least twelve rows if one ranks twelfth."""
    n = cfg.history_months
    w = Window.partitionBy("loc_num").orderBy(
        F.col("month").desc(), F.col("days").desc_nulls_last(),
        F.col("inflation_factor_ending").desc_nulls_last())
    latest = (history.select("loc_num", "month", "days", "inflation_factor_ending")
              .withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") <= n))
    latest = latest.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("loc_num"))).filter(F.col("_rows") == n)
    keys = locations.select("loc_num").distinct()
    return (latest.join(keys, "loc_num", "left_semi").groupBy("loc_num", F.month("month").alias("month_num"))
            .agg(F.min_by("days", "_rank").alias("days")))


def cap_days_by_history(df: DataFrame, trailing: DataFrame,
                        cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """For locations of the capped type, ``days_max`` becomes the smaller of
    itself and the location's own days in that month number; no history, no cap."""
    th = trailing.select("loc_num", "month_num", F.col("days").alias("_hist_days"))
    rows = df.withColumn("_month_num", F.month("month"))
    joined = rows.join(th, (rows["loc_num"] == th["loc_num"]) &
                       (rows["_month_num"] == th["month_num"]), "left").drop(th["loc_num"]) \
        .drop("month_num")
    return joined.withColumn("days_max", capped_days_max(F.col("_hist_days"), cfg)) \
        .drop("_hist_days", "_month_num")


def capped_days_max(hist_days: F.Column, cfg: ForecastConfig = DEFAULT) -> F.Column:
    """``days_max`` capped by a history value; NULLs never hide a missing figure."""
    dm = F.col("days_max")
    cap = (F.col("location_type_code") == cfg.capped_type) & hist_days.isNotNull() & dm.isNotNull()
    return F.when(cap, F.least(dm, hist_days)).otherwise(dm)


def selling_days(lost: F.Column) -> F.Column:
    """``days_max`` less project, pre-opening and post-closing days, floored at 0;
    NULL when ``days_max`` is NULL. A missing deduction counts 0."""
    before = F.when(F.col("month") == F.col("month_open"),
                    F.coalesce(F.col("days_before_open"), F.lit(0)) - 1).otherwise(0)
    after = F.when(F.col("month") == F.col("month_close"),
                   F.coalesce(F.col("days_after_close"), F.lit(0))).otherwise(0)
    raw = F.col("days_max") - F.coalesce(lost, F.lit(0)) - before - after
    return F.when(F.col("days_max").isNotNull(), F.greatest(raw, F.lit(0))).cast("int")


def apply_days_lost(df: DataFrame, lost: DataFrame) -> DataFrame:
    """Selling days per row: ``df`` carries ``days_max``, the operating window
    and the opening and closing offsets; ``lost`` is ``project_days_lost``."""
    lost = lost.select("loc_num", "month", F.col("days_lost").alias("_lost"))
    out = df.join(lost, ["loc_num", "month"], "left")
    return out.withColumn("days", selling_days(F.col("_lost"))).drop("_lost")
