"""The forecast-driver plan: one row per location, vintage and future month.

The output is about 120 rows per location and vintage, so it is by far the
largest table of the job. The plan never shuffles it:

1. Everything keyed by location is brought to the location-vintage grain
   first: the twelve-month history cap, project losses and both factor tables
   are pre-aggregated to one row per location (a map from month to value,
   bounded by the months in the data), base inflation is joined at the
   vintage's reported month, and all are joined to the locations on
   ``loc_num``.
2. Per-vintage facts (which months survive, the curve, the price-change shift,
   the month factors freeze at in a backtest, group means for missing base
   inflation) are computed from location spans, an aggregate of the
   location-vintage rows by (vintage, first month, last month, concept), and
   joined back at that grain.
3. Each location-vintage row is then exploded into its months, looking its
   month values up in its own maps, and meets a single broadcast table keyed
   by (vintage, month) that holds the calendar's days, the curve and the
   lagged curve. The join drops months without a calendar layout.

The only tables broadcast are the calendar (at most 168 rows) and per-vintage
tables, whose size is checked against the number of vintages before the plan
is built.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig
from forewind.functions.dates import date_lit, first_of_month, month_diff
from forewind.operators.calendar import build_day_calendar, join_day_calendar
from forewind.operators.factors import factor_by_month
from forewind.operators.horizon import (add_age_bands, add_open_close_sales_days,
                                        add_operating_window, add_reporting_cutoff)
from forewind.operators.inflation import (add_inflation_rates, base_inflation_by_month,
                                          cumulative_inflation, price_change_share)
from forewind.operators.selling_days import (capped_days_max, project_days_lost, selling_days,
                                             trailing_history)
from forewind.schemas import FORECAST_COLUMNS
from forewind.sources.conform import conform_table
from forewind.sources.readers import read_raw_inputs
from forewind.workspace import materialize, partitions_for, staged

INPUT_TABLES = ("locations", "sales_monthly", "projects", "cannibalization",
                "reinvestment_factors", "price_changes")
# Tables whose row count is at most this are broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Target forecast rows per task, and so per written file, when the
# location-vintage table is exploded.
ROWS_PER_TASK = 4_000_000
# What a plan can attach to its location-vintage rows, and the input that each
# needs beside locations and history. A plan reads only what it is asked to attach.
ATTACHMENTS = {"base_inflation": None, "hist_days_by_month": None, "lost_by_month": "projects",
               "gocf_by_month": "cannibalization", "factor_by_month": "reinvestment_factors", "price_inc": "price_changes"}
ATTACHED_TYPES = {"base_inflation": "double", "hist_days_by_month": "map<int,int>", "lost_by_month": "map<date,int>",
                  "gocf_by_month": "map<date,double>", "factor_by_month": "map<date,double>", "price_inc": "double"}


@dataclasses.dataclass
class ForecastInputs:
    """Conformed input tables. A full forecast needs all but ``price_changes``; a
    plan for some of its columns, only those that it attaches (``ATTACHMENTS``)."""
    locations: DataFrame
    sales_monthly: DataFrame
    projects: DataFrame | None = None
    cannibalization: DataFrame | None = None
    reinvestment_factors: DataFrame | None = None
    price_changes: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str, cfg: ForecastConfig = DEFAULT,
             names=INPUT_TABLES, fmt: str = "parquet", stage_history: bool = False
             ) -> "ForecastInputs":
        """Read and conform the inputs lazily. ``stage_history`` writes the
        conformed history, which several steps read, so its dedupe runs once."""
        raw = read_raw_inputs(spark, folder, names, fmt)
        tables = {n: conform_table(df, n, cfg) for n, df in raw.items()}
        if stage_history and "sales_monthly" in tables:
            tables["sales_monthly"] = staged(tables["sales_monthly"], "history")
        return cls(**tables)

    def replace(self, **tables) -> "ForecastInputs":
        return dataclasses.replace(self, **tables)


@dataclasses.dataclass(frozen=True)
class SizeBounds:
    """Counts that bound the per-vintage tables before they are broadcast."""
    location_rows: int
    vintages: int
    concepts: int
    horizon_months: int
    price_groups: int = 0

    @property
    def vintage_month_rows(self) -> int:
        return self.vintages * (self.horizon_months + 1)

    @property
    def group_rows(self) -> int:
        return self.vintages * max(1, self.concepts)


def size_bounds(locations: DataFrame, cfg: ForecastConfig = DEFAULT,
                price_changes: DataFrame | None = None) -> SizeBounds:
    """One aggregate over the location list (and a count of the price list);
    only these numbers reach the driver."""
    r = locations.agg(F.count(F.lit(1)).alias("n"),
                      F.countDistinct("date_forecast").alias("v"),
                      F.countDistinct("location_type_code").alias("c")).first()
    groups = price_changes.count() if price_changes is not None else 0
    return SizeBounds(r["n"], r["v"], r["c"] + 1, cfg.months_predict, groups)


def broadcast_if_bounded(df: DataFrame, max_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its row count is known to be at most ``limit``;
    otherwise leave the join strategy to the planner."""
    return F.broadcast(df) if max_rows <= limit else df


def by_location(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One row per location holding a map from ``key`` to ``value``. Input must
    be unique per (location, key); its size per location is bounded by the
    number of distinct keys (months or month numbers), not by row counts."""
    return df.groupBy("loc_num").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value)))).alias(name))


class ForecastPlan:
    """Builds the forecast-driver table and its intermediate results lazily."""

    def __init__(self, inputs: ForecastInputs, cfg: ForecastConfig = DEFAULT,
                 calendar: DataFrame | None = None, bounds: SizeBounds | None = None,
                 attach=tuple(ATTACHMENTS)):
        self.inputs = inputs
        self.cfg = cfg
        self.attach = attach
        # The calendar has at most 168 rows and feeds several branches of every
        # plan; computing it once saves as many passes over history.
        self.calendar = calendar if calendar is not None else \
            materialize(build_day_calendar(inputs.sales_monthly, cfg))
        self.bounds = bounds if bounds is not None else \
            size_bounds(inputs.locations, cfg, inputs.price_changes)
        self._lv = None
        self._spans = None

    # -- location-vintage grain -------------------------------------------------

    def location_vintages(self) -> DataFrame:
        """Locations with cutoff, window, offsets and first and last horizon
        months clamped to the window (``first_month``, ``last_month``)."""
        cfg = self.cfg
        lv = add_reporting_cutoff(self.inputs.locations, cfg)
        lv = add_open_close_sales_days(add_operating_window(lv, cfg))
        start = first_of_month("date_forecast")
        return lv.withColumns({
            "concept_code": F.col("location_type_code"),
            "first_month": F.greatest(F.add_months(start, F.col("month_start")), F.col("month_open")),
            "last_month": F.least(F.add_months(start, F.col("months_predict") - 1),
                                  F.col("month_close")),
        })

    def project_days_lost(self) -> DataFrame:
        return project_days_lost(self.inputs.projects, self.calendar)

    def trailing_history(self) -> DataFrame:
        return trailing_history(self.inputs.sales_monthly, self.inputs.locations, self.cfg)

    def base_inflation(self, lv: DataFrame) -> DataFrame:
        """Price level of each location at its vintages' reported months.
        History is first cut to the reported months (a handful, one per
        vintage), so only that slice is shuffled."""
        months = broadcast_if_bounded(
            lv.select(F.col("reported_month").alias("month")).distinct(), self.bounds.vintages)
        hist = self.inputs.sales_monthly.join(months, "month", "left_semi")
        return base_inflation_by_month(hist).select(
            "loc_num", F.col("month").alias("reported_month"),
            F.col("inflation_factor").alias("base_inflation"))

    def price_increase(self, lv: DataFrame) -> DataFrame:
        """``price_inc``: the group's increase for vintages in the price window."""
        cfg = self.cfg
        d = F.col("date_forecast")
        in_window = (d >= date_lit(cfg.price_known_date)) & (d < date_lit(cfg.price_visible_date))
        if self.inputs.price_changes is None:
            return lv.withColumn("price_inc", F.lit(None).cast("double"))
        pc = self.inputs.price_changes.select(F.col("price_group").alias("_pg"),
                                              F.col("inc").alias("_inc"))
        # One row per pricing group: a short list that does not grow with the data.
        pc = broadcast_if_bounded(pc, self.bounds.price_groups)
        out = lv.join(pc, lv["price_group"] == pc["_pg"], "left")
        return out.withColumn("price_inc", F.when(in_window, F.col("_inc"))).drop("_pg", "_inc")

    def lv(self) -> DataFrame:
        """The location-vintage table with the per-location inputs that the plan
        attaches; the columns of the others are NULL."""
        if self._lv is not None:
            return self._lv
        inp = self.inputs
        sides = {
            "lost_by_month": lambda: by_location(self.project_days_lost(), "month", "days_lost", "lost_by_month"),
            "hist_days_by_month": lambda: by_location(self.trailing_history(), "month_num", "days", "hist_days_by_month"),
            "gocf_by_month": lambda: by_location(factor_by_month(inp.cannibalization, "gocf", "v"), "month", "v", "gocf_by_month"),
            "factor_by_month": lambda: by_location(factor_by_month(inp.reinvestment_factors, "factor", "v"),
                                                   "month", "v", "factor_by_month"),
        }
        lv = self.location_vintages()
        if "base_inflation" in self.attach:
            lv = lv.join(self.base_inflation(lv), ["loc_num", "reported_month"], "left")
        for name, side in sides.items():
            if name in self.attach:
                lv = lv.join(side(), "loc_num", "left")
        if "price_inc" in self.attach:
            lv = self.price_increase(lv)
        lv = lv.withColumns({name: F.lit(None).cast(kind) for name, kind in ATTACHED_TYPES.items() if name not in self.attach})
        # Every later step starts from this table: checkpoint it once.
        self._lv = materialize(self.by_vintage_and_location(lv))
        return self._lv

    def by_vintage_and_location(self, lv: DataFrame) -> DataFrame:
        """Deal rows to partitions that each hold locations of one vintage only, as
        many per vintage as its share of the forecast rows needs. The forecast is
        written from these partitions, so it has one file for each."""
        spark = lv.sparkSession
        n = partitions_for(self.bounds.location_rows * (self.cfg.months_predict + 1), ROWS_PER_TASK,
                           spark.sparkContext.defaultParallelism)
        parts, total = [], 0
        for vintage, rows in self.inputs.locations.groupBy("date_forecast").count().collect():
            share = max(1, round(n * rows / self.bounds.location_rows))
            parts.append((vintage, total, share))
            total += share
        table = spark.createDataFrame(parts, "_vintage date, _first int, _share int")
        dealt = lv.join(broadcast_if_bounded(table, self.bounds.vintages), lv["date_forecast"].eqNullSafe(table["_vintage"]))
        part = F.col("_first") + F.pmod(F.xxhash64("loc_num"), F.col("_share")).cast("int")
        return dealt.repartitionById(max(1, total), part).drop("_vintage", "_first", "_share")

    # -- per-vintage tables ------------------------------------------------------

    def spans(self) -> DataFrame:
        """Location-vintage rows pre-aggregated by (vintage, first month, last
        month, concept) and exploded into months with a calendar layout. Far
        fewer rows than the forecast, same months and same weights. All
        per-vintage tables derive from it, so it is checkpointed once."""
        if self._spans is not None:
            return self._spans
        grouped = self.lv().groupBy("date_forecast", "reported_month", "concept_code",
                                    "first_month", "last_month").agg(
            F.sum("base_inflation").alias("base_sum"),
            F.count("base_inflation").alias("base_n"))
        self._spans = materialize(self.span_months(grouped))
        return self._spans

    def span_months(self, spans: DataFrame) -> DataFrame:
        """Spans exploded into their months with a calendar layout."""
        months = F.when(F.col("last_month") >= F.col("first_month"),
                        F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH")))
        return join_day_calendar(spans.select("*", F.explode(months).alias("month")), self.calendar)

    def vintage_months(self) -> DataFrame:
        """Distinct (month, vintage) pairs that survive into the forecast. They need
        no per-location inputs, so a plan for them alone attaches none."""
        rows = self._spans
        if rows is None:
            rows = self.span_months(self.location_vintages().select("date_forecast", "first_month", "last_month").distinct())
        return rows.select("month", "date_forecast").distinct()

    def group_means(self) -> DataFrame:
        """Mean base inflation per (reported month, concept) over forecast rows."""
        g = self.spans().groupBy("reported_month", "concept_code").agg(
            F.sum("base_sum").alias("s"), F.sum("base_n").alias("n"))
        return g.select("reported_month", "concept_code",
                        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("group_mean"))

    def vintage_facts(self) -> DataFrame:
        """Per vintage: first month and price shift, and the last month before
        each vision cutoff (where backtest factors freeze)."""
        cfg = self.cfg
        vm = self.vintage_months()
        m, d = F.col("month"), F.col("date_forecast")
        facts = vm.groupBy("date_forecast").agg(
            F.min("month").alias("first_forecast_month"),
            F.max(F.when(m < F.add_months(d, cfg.opening_vision), m)).alias("gocf_freeze_month"),
            F.max(F.when(m < F.add_months(d, cfg.reinvestment_vision), m))
            .alias("factor_freeze_month"))
        shift = F.greatest(F.lit(0), month_diff("first_forecast_month",
                                                date_lit(cfg.price_release_month)))
        return facts.withColumn("shift", shift.cast("int"))

    def inflation_curve(self) -> DataFrame:
        rates = add_inflation_rates(self.vintage_months(), self.cfg)
        return cumulative_inflation(rates).select("month", "date_forecast",
                                                  "incremental_time_inflation")

    def month_table(self) -> DataFrame:
        """Per (vintage, month): calendar days, curve, and the curve ``shift``
        rows earlier with that row's month. Rows are the curve's months, which
        for a location are exactly its forecast months, so counting rows here
        counts the location's rows as long as the earlier month is not before
        the location's first month."""
        spans = self.spans()
        curve = self.inflation_curve()
        shifts = self.vintage_facts().select("date_forecast", "shift")
        w = (Window.partitionBy("date_forecast").orderBy("month")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        seen = F.collect_list(F.struct("month", "incremental_time_inflation")).over(w)
        shifts = broadcast_if_bounded(shifts, self.bounds.vintages)
        lagged = curve.join(shifts, "date_forecast").withColumn(
            "_lag", F.try_element_at(seen, -(F.col("shift") + 1)))
        days = spans.select("date_forecast", "month", "days_max").distinct()
        return (lagged.select("date_forecast", "month", "incremental_time_inflation",
                              F.col("_lag.month").alias("lag_month"),
                              F.col("_lag.incremental_time_inflation").alias("lag_inflation"))
                .join(days, ["date_forecast", "month"]))

    # -- forecast grain ----------------------------------------------------------

    def lv_with_facts(self) -> DataFrame:
        """Location-vintage rows with their vintage's facts and imputed base."""
        b = self.bounds
        self.spans()
        facts = broadcast_if_bounded(self.vintage_facts().drop("first_forecast_month"),
                                     b.vintages)
        means = broadcast_if_bounded(self.group_means(), b.group_rows)
        lv = self.lv().join(facts, "date_forecast", "left") \
            .join(means, ["reported_month", "concept_code"], "left")
        return lv.withColumn("inflation_base", F.coalesce("base_inflation", "group_mean"))

    def suspect(self, lv: DataFrame) -> DataFrame:
        """Keep location-vintage rows that could hold a forecast row failing a check.

        A row's inflation is its base times a lagged multiplier of at most the
        vintage's largest curve value, times one plus its increase; its days are
        NULL only in months whose calendar days are NULL. So a location-vintage
        without a missing or outsized base, missing code, or such month cannot
        fail, and only the rest need to be expanded and checked row by row."""
        per_vintage = self.month_table().groupBy("date_forecast").agg(
            F.max(F.coalesce("lag_inflation", F.lit(1.0))).alias("_max_lag"),
            F.max(F.col("days_max").isNull().cast("int")).alias("_null_days"))
        lv = lv.join(broadcast_if_bounded(per_vintage, self.bounds.vintages), "date_forecast", "left")
        base = F.col("inflation_base")
        bound = F.abs(base) * F.greatest(F.col("_max_lag"), F.lit(1.0)) * F.greatest(
            F.abs(1 + F.coalesce(F.col("price_inc"), F.lit(0.0))), F.lit(1.0))
        cond = (base.isNull() | F.isnan(base) | (bound > self.cfg.max_inflation_factor)
                | F.col("location_type_code").isNull() | F.col("concept_code").isNull()
                | (F.col("_null_days") == 1))
        return lv.filter(cond).drop("_max_lag", "_null_days")

    def rows(self, suspect_only: bool = False) -> DataFrame:
        """Forecast rows with their intermediate columns; with ``suspect_only``,
        only the rows of location-vintages that could fail a check."""
        lv = self.lv_with_facts()
        if suspect_only:
            lv = self.suspect(lv)
        return self.expanded(lv, broadcast_if_bounded(self.month_table(), self.bounds.vintage_month_rows))

    def expanded(self, lv: DataFrame, table: DataFrame, *tags: str) -> DataFrame:
        """The forecast rows of location-vintage rows with facts, given the month
        table. Both may hold rows of several plans, told apart by ``tags``."""
        cfg = self.cfg
        lv = lv.withColumns({
            "gocf_frozen": F.when(F.col("gocf_freeze_month") >= F.col("first_month"), F.coalesce(
                F.col("gocf_by_month")[F.col("gocf_freeze_month")], F.lit(0.0))),
            "factor_frozen": F.when(F.col("factor_freeze_month") >= F.col("first_month"), F.coalesce(
                F.col("factor_by_month")[F.col("factor_freeze_month")], F.lit(0.0))),
        })

        months = F.when(F.col("last_month") >= F.col("first_month"),
                        F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH")))
        keep = [*tags, "loc_num", "date_forecast", "reported_month", "concept_code", "location_type_code",
                "price_group", "open_date", "close_date", "month_open", "month_close",
                "first_month", "days_before_open", "days_after_close", "base_inflation",
                "inflation_base", "price_inc", "gocf_frozen", "factor_frozen"]
        maps = ["lost_by_month", "hist_days_by_month", "gocf_by_month", "factor_by_month"]
        # Explode, then look each month up in the location's maps: both steps
        # stay in generated code, and the maps are dropped before any copy.
        m = F.col("month")
        exploded = lv.select(*keep, *maps, F.explode(months).alias("month")).select(
            *keep, "month",
            F.col("lost_by_month")[m].alias("days_lost"),
            F.col("hist_days_by_month")[F.month(m)].alias("hist_days"),
            F.col("gocf_by_month")[m].alias("gocf_raw"),
            F.col("factor_by_month")[m].alias("factor_raw"))
        rows = exploded.join(table, [*tags, "date_forecast", "month"], "inner")
        m, d = F.col("month"), F.col("date_forecast")
        lag = F.when(F.col("lag_month") >= F.col("first_month"), F.col("lag_inflation")) \
            .otherwise(F.lit(1.0))
        inc = F.col("price_inc") * price_change_share(cfg)
        rows = rows.withColumns({
            "days_max_calendar": F.col("days_max"),
            "days_max": capped_days_max(F.col("hist_days"), cfg),
        })
        rows = rows.withColumns({
            "days": selling_days(F.col("days_lost")),
            "age": month_diff("month_open", "month"),
            "inc_applied": inc,
            "inflation_lagged": F.col("inflation_base") * lag,
        })
        rows = rows.withColumn("inflation_factor", F.col("inflation_lagged") *
                               F.coalesce(1 + F.col("inc_applied"), F.lit(1.0)))
        gocf = F.coalesce("gocf_raw", F.lit(0.0))
        factor = F.coalesce("factor_raw", F.lit(0.0))
        if not cfg.is_live:
            gocf = F.when(m < F.add_months(d, cfg.opening_vision), gocf) \
                .otherwise(F.col("gocf_frozen"))
            factor = F.when(m < F.add_months(d, cfg.reinvestment_vision), factor) \
                .otherwise(F.col("factor_frozen"))
        rows = rows.withColumns({"gocf": gocf, "reinvestment_factor": factor})
        return add_age_bands(rows, cfg)

    def forecast(self) -> DataFrame:
        """The forecast-driver table in its published column order."""
        return self.rows().select(*FORECAST_COLUMNS)

    def selling_days(self) -> DataFrame:
        return self.rows().select("loc_num", "date_forecast", "month", "days", "age",
                                  "location_type_code")


def forecast_selling_days(inputs: ForecastInputs, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Selling days and age per location, vintage and month."""
    return ForecastPlan(inputs, cfg).selling_days()


def forecast_live(inputs: ForecastInputs, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The live forecast-driver table, unchecked and unwritten (see the jobs)."""
    return ForecastPlan(inputs, cfg.live()).forecast()


def forecast_backtest(inputs: ForecastInputs, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """The backtest forecast-driver table, unchecked and unwritten (see the jobs)."""
    return ForecastPlan(inputs, cfg.backtest()).forecast()
