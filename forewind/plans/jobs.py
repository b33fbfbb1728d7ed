"""Batch jobs: read inputs, conform, check, build and write.

Jobs take their input folder and output folders as arguments. Intermediate
tables go to the shared checkpoint folder, so a lost executor never forces
a long recompute, and every write replaces what a previous run of the same
job wrote: reruns never duplicate rows.
"""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig
from forewind.operators import checks
from forewind.operators.calendar import (build_day_calendar, enrich_monthly_sales, filter_reported_months,
                                         patch_every_leap_year)
from forewind.operators.horizon import enrich_locations
from forewind.operators.inflation import inflation_curve
from forewind.operators.narrow import looked_up
from forewind.operators.quarantine import rows_with_unreadable_dates, unreadable_dates
from forewind.operators.dates import month_spine
from forewind.operators.restatements import history_as_known, split_restated, upsert_history_restatements
from forewind.operators.selling_days import expand_project_months
from forewind.plans.changes import forecast_changes
from forewind.plans.forecast import (INPUT_TABLES, ForecastInputs, ForecastPlan,
                                     broadcast_if_bounded)
from forewind.schemas import CONFORMED, FORECAST_COLUMNS, FORECAST_OUTPUT
from forewind.sources.conform import conform_report, conform_table
from forewind.sources.readers import read_raw_inputs
from forewind.workspace import COMPRESSION, keep_partitions_open, materialize, size_shuffles, staged

CONFORM_TABLES = ("locations", "sales_monthly", "projects", "cannibalization",
                  "reinvestment_factors", "sales_restatements")

# Vintages that a backtest from known history builds at the same time.
VINTAGES_AT_ONCE = 4


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` and return it as written. With
    ``partition_by``, only the partitions present in ``df`` are replaced."""
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        keep_partitions_open(df.sparkSession)
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _size_for(spark: SparkSession, data_dir: str, names) -> None:
    size_shuffles(spark, [f"{data_dir}/{n}.parquet" for n in names])


def stage_conformed(spark: SparkSession, raw: dict, out_dir: str,
                    cfg: ForecastConfig = DEFAULT) -> dict:
    """Conform each raw table and write it to ``out_dir/<name>``; returns the
    written tables. Repeats are dropped once here, and later steps read the
    written copies. The tables are independent, so their writes run as
    concurrent Spark jobs and small tables fill cores the large one leaves idle."""
    def stage(name: str) -> DataFrame:
        return write_table(conform_table(raw[name], name, cfg), f"{out_dir}/{name}")
    with ThreadPoolExecutor(max_workers=max(1, len(raw))) as pool:
        written = dict(zip(raw, pool.map(stage, raw)))
    return written


def read_conformed(spark: SparkSession, work_dir: str, name: str) -> DataFrame:
    """An input table as the last forecast job with this ``work_dir`` conformed it."""
    return spark.read.schema(CONFORMED[name]).parquet(f"{work_dir}/conformed/{name}")


def conform_inputs_job(spark: SparkSession, data_dir: str, out_dir: str,
                       cfg: ForecastConfig = DEFAULT, names=CONFORM_TABLES) -> DataFrame:
    """Write every conformed input and report row counts before and after."""
    _size_for(spark, data_dir, names)
    raw = read_raw_inputs(spark, data_dir, names)
    conformed = stage_conformed(spark, raw, out_dir, cfg)
    return conform_report(raw, conformed)


def quarantine_inputs_job(spark: SparkSession, data_dir: str, out_dir: str, names=CONFORM_TABLES) -> DataFrame:
    """Write every row with an unreadable date once, as stored, to
    ``out_dir/<name>``, replacing the last run's, and report the unreadable values.
    Each table is scanned once; the report reads the few rows set aside."""
    raw = read_raw_inputs(spark, data_dir, names)

    def set_aside(name: str) -> DataFrame:
        return unreadable_dates(write_table(rows_with_unreadable_dates(raw[name], name), f"{out_dir}/{name}"), name)
    with ThreadPoolExecutor(max_workers=len(raw)) as pool:
        return reduce(DataFrame.unionByName, pool.map(set_aside, raw))


def validation_findings(plan: ForecastPlan) -> DataFrame:
    """Every input and intermediate check as (check_name, loc_num, n_rows);
    empty when the inputs pass. Checks on forecast rows share one pass over the
    rows of location-vintages that could fail only (``ForecastPlan.suspect``)."""
    inp, cfg = plan.inputs, plan.cfg
    by_loc = checks.findings_by_location
    unique = checks.check_unique_keys(inp.locations, inp.sales_monthly, inp.cannibalization,
                                      inp.reinvestment_factors)
    return checks.collect_findings({
        "open_dates": by_loc("check_open_dates", checks.check_open_dates(inp.locations)),
        "interval_order": by_loc("check_interval_order",
                                 checks.check_interval_order(inp.projects)),
        "unique_keys": by_loc("check_unique_keys", unique),
        "forecast_rows": checks.forecast_row_findings(plan.rows(suspect_only=True), cfg),
    })


def forecast_vintages(plan: ForecastPlan) -> DataFrame:
    return plan.inputs.locations.select("date_forecast").distinct()


def write_forecast(plan: ForecastPlan, out_dir: str, vintages: list | None = None) -> None:
    """Write the plan's forecast partitioned by vintage, replacing these vintages;
    with ``vintages``, only the listed ones."""
    written_rows = Observation()
    rows = plan.forecast()
    if vintages is None:
        vintages = [r.date_forecast for r in forecast_vintages(plan).collect()]
    else:
        rows = rows.where(F.col("date_forecast").isin(vintages))
    counts = [F.count_if(F.col("date_forecast") == F.lit(v)).alias(str(v)) for v in vintages]
    write_table(rows.observe(written_rows, *counts) if vintages else rows, out_dir, partition_by="date_forecast")
    for vintage in vintages:
        # Overwriting replaces only partitions that have rows; a vintage that lost its last one is emptied.
        if not written_rows.get[str(vintage)]:
            (rows.sparkSession.createDataFrame([], FORECAST_OUTPUT).drop("date_forecast").write.mode("overwrite")
             .parquet(f"{out_dir}/date_forecast={vintage}"))


def read_forecast(spark: SparkSession, out_dir: str, vintages: DataFrame) -> DataFrame:
    """The written forecast of the vintages listed in ``vintages``."""
    written = spark.read.schema(FORECAST_OUTPUT).parquet(out_dir).select(*FORECAST_COLUMNS)
    return written.join(vintages, "date_forecast", "left_semi").select(*FORECAST_COLUMNS)


def publish(plan: ForecastPlan, out_dir: str) -> DataFrame:
    """Validate, then write the forecast-driver table partitioned by vintage.
    Fails with ``ValidationError`` before writing anything if a check finds a
    row. Returns this run's vintages as written."""
    checks.raise_on_findings(validation_findings(plan))
    write_forecast(plan, out_dir)
    return read_forecast(plan.inputs.locations.sparkSession, out_dir,
                         broadcast_if_bounded(forecast_vintages(plan), plan.bounds.vintages))


def run_forecast(spark: SparkSession, inputs: ForecastInputs, out_dir: str,
                 cfg: ForecastConfig = DEFAULT) -> DataFrame:
    return publish(ForecastPlan(inputs, cfg), out_dir)


def forecast_job(spark: SparkSession, data_dir: str, work_dir: str, out_dir: str,
                 cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Read the six inputs under declared schemas, stage the conformed tables
    in ``work_dir``, check, and write the forecast to ``out_dir``."""
    _size_for(spark, data_dir, INPUT_TABLES)
    raw = read_raw_inputs(spark, data_dir, INPUT_TABLES)
    tables = stage_conformed(spark, raw, f"{work_dir}/conformed", cfg)
    return run_forecast(spark, ForecastInputs(**tables), out_dir, cfg)


def upsert_history_job(spark: SparkSession, data_dir: str, out_dir: str,
                       cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Merge restatements into monthly history and write the merged history,
    replacing the previous version."""
    _size_for(spark, data_dir, ("sales_monthly", "sales_restatements"))
    raw = read_raw_inputs(spark, data_dir, ("sales_monthly", "sales_restatements"))
    # Merging reads the history twice: once for the few restated months, once for the rest.
    history = staged(conform_table(raw["sales_monthly"], "sales_monthly", cfg), "history")
    restated = conform_table(raw["sales_restatements"], "sales_restatements", cfg)
    return write_table(upsert_history_restatements(history, restated), out_dir)


def refresh_forecast_job(spark: SparkSession, data_dir: str, work_dir: str, out_dir: str,
                         cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Write the merged history first, then rebuild the forecast from it."""
    _size_for(spark, data_dir, INPUT_TABLES + ("sales_restatements",))
    merged = upsert_history_job(spark, data_dir, f"{work_dir}/merged_history", cfg)
    names = tuple(n for n in INPUT_TABLES if n != "sales_monthly")
    raw = read_raw_inputs(spark, data_dir, names)
    tables = stage_conformed(spark, raw, f"{work_dir}/conformed", cfg)
    tables["sales_monthly"] = merged
    return run_forecast(spark, ForecastInputs(**tables), out_dir, cfg)


def backtest_as_known_job(spark: SparkSession, data_dir: str, work_dir: str, out_dir: str,
                          cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Backtest each vintage from the history that was known on its date: months
    and corrections that came later change nothing. Nothing is written unless the
    checks of all vintages pass."""
    _size_for(spark, data_dir, INPUT_TABLES + ("sales_restatements",))
    tables = stage_conformed(spark, read_raw_inputs(spark, data_dir, INPUT_TABLES + ("sales_restatements",)),
                             f"{work_dir}/conformed", cfg)
    restatements = tables.pop("sales_restatements")
    inputs = ForecastInputs(**tables)
    # Months that are never restated, nearly all, are the same for every vintage that knows them.
    lasting, restated = (staged(part, "history") for part in split_restated(inputs.sales_monthly, restatements))

    def plan_of(vintage) -> ForecastPlan:
        known_cfg = dataclasses.replace(cfg.backtest(), today=vintage)
        corrected = staged(history_as_known(restated, restatements, known_cfg), "corrected_history")
        history = filter_reported_months(lasting, known_cfg).unionByName(corrected)
        calendar = materialize(build_day_calendar(history, known_cfg, patch_every_leap_year))
        # All locations count for the calendar; for the rest, only those that the vintage forecasts.
        locations = inputs.locations.where(F.col("date_forecast") == F.lit(vintage))
        own = staged(looked_up(history, locations, ["loc_num"], True), "known_history")
        return ForecastPlan(inputs.replace(locations=locations, sales_monthly=own), known_cfg, calendar)
    vintages = inputs.locations.where("date_forecast IS NOT NULL").select("date_forecast").distinct()
    dates = [row.date_forecast for row in vintages.orderBy("date_forecast").collect()]
    if not dates:
        return spark.createDataFrame([], FORECAST_OUTPUT)
    # Vintages are independent, so a few are built at a time and share the cluster.
    with ThreadPoolExecutor(max_workers=VINTAGES_AT_ONCE) as pool:
        plans = list(pool.map(plan_of, dates))
        list(pool.map(lambda plan: checks.raise_on_findings(validation_findings(plan)), plans))
        list(pool.map(lambda plan: write_forecast(plan, out_dir), plans))
    return read_forecast(spark, out_dir, vintages)


def update_forecast_job(spark: SparkSession, data_dir: str, work_dir: str, out_dir: str,
                        cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Publish the live forecast, then bring it up to date with restatements:
    rewrite only the vintages in which they change a row, and return the changed
    rows. The changes are found from the two histories and not from the published
    table, so a rerun after a stop returns all of them."""
    _size_for(spark, data_dir, INPUT_TABLES + ("sales_restatements",))
    tables = stage_conformed(spark, read_raw_inputs(spark, data_dir, INPUT_TABLES + ("sales_restatements",)),
                             f"{work_dir}/conformed", cfg)
    restatements = tables.pop("sales_restatements")
    before = ForecastPlan(ForecastInputs(**tables), cfg)
    merged = write_table(upsert_history_restatements(tables["sales_monthly"], restatements), f"{work_dir}/merged_history")
    after = ForecastPlan(before.inputs.replace(sales_monthly=merged), cfg, bounds=before.bounds)
    for plan in (before, after):
        checks.raise_on_findings(validation_findings(plan))
    write_forecast(before, out_dir)
    changes = staged(forecast_changes(before, after), "changes")
    changed = [row.date_forecast for row in changes.select("date_forecast").distinct().collect()]
    if changed:
        write_forecast(after, out_dir, changed)
    return changes


def stage_forecast_inputs_job(spark: SparkSession, data_dir: str, out_dir: str,
                              cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Staging: enriched history, project months and a live inflation curve
    over ``months_predict`` months from today are written; the enriched
    locations are returned. Stops on a missing opening date."""
    _size_for(spark, data_dir, ("sales_monthly", "locations", "projects"))
    raw = read_raw_inputs(spark, data_dir, ("sales_monthly", "locations", "projects"))
    c = {n: conform_table(df, n, cfg) for n, df in raw.items()}
    checks.raise_on_findings(checks.findings_by_location(
        "check_open_dates", checks.check_open_dates(c["locations"])))
    write_table(enrich_monthly_sales(c["sales_monthly"]), f"{out_dir}/monthly_sales")
    write_table(expand_project_months(c["projects"]), f"{out_dir}/project_months")
    spine = month_spine(spark, cfg.today, cfg.months_predict)
    write_table(inflation_curve(spine, cfg.live()), f"{out_dir}/inflation_curve")
    return write_table(enrich_locations(c["locations"], cfg), f"{out_dir}/locations")
