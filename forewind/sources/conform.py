"""Conforming raw inputs into typed tables.

Exports write location numbers with and without zero padding and dates in
several spellings, and re-send rows. Conforming pads keys, parses dates,
fixes the horizon and keeps exact repeats once, so that tables join and the
forecast grain holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.config import DEFAULT, ForecastConfig
from forewind.functions.dates import date_lit, pad_key, parse_date_text
from forewind.schemas import ADJUSTMENTS, CONFORMED, DATE_COLUMNS, REQUIRED_DATES


def normalize_location_key(df: DataFrame, column: str = "loc_num", width: int = 5) -> DataFrame:
    """Left-pad location numbers with zeros so '417' and '00417' join; never shortens."""
    return df.withColumn(column, pad_key(column, width))


def parse_date_columns(df: DataFrame, columns: Iterable[str],
                       fill: Mapping | None = None) -> DataFrame:
    """Parse date text into dates; ``fill`` maps a column to the date that
    replaces NULL after parsing (the no-closing marker becomes a far-future date)."""
    fill = dict(fill or {})
    parsed = {}
    for c in columns:
        v = parse_date_text(c)
        if c in fill:
            v = F.coalesce(v, date_lit(fill[c]))
        parsed[c] = v
    return df.withColumns(parsed)


def conform_table(df: DataFrame, name: str, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Conform one raw table: padded key, parsed dates, fixed horizon, rows
    without their month or project dates dropped, exact repeats kept once."""
    fill = {"close_date": cfg.close_sentinel} if name == "locations" else {}
    out = parse_date_columns(df, DATE_COLUMNS[name], fill)
    if "loc_num" in df.columns:
        out = normalize_location_key(out, "loc_num", cfg.key_width)
    if name == "locations":
        out = out.withColumn("months_predict", F.lit(cfg.months_predict).cast("int"))
    required = REQUIRED_DATES.get(name, ())
    if required:
        out = out.dropna(subset=list(required))
    schema = CONFORMED[name]
    out = out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return history_without_repeats(out) if name == "sales_monthly" else out.dropDuplicates()


def history_without_repeats(history: DataFrame) -> DataFrame:
    """History rows, exact repeats once, with each location's rows together.

    Few rows repeat, so comparing them before the shuffle would only fill memory.
    Rows are dealt by location first, which lets later steps reduce a location's
    rows where they are read; adjustment lines, a large share of all rows, are
    dealt by month as well. Columns that differ from row to row lie side by side
    on the way, which compresses better."""
    spread = F.when(F.col("loc_num").isNull() | (F.col("loc_num") == ADJUSTMENTS), F.col("month"))
    rows = history.select("open_date", spread.alias("_spread"), "month", "days", "inflation_factor_ending", "loc_num")
    return rows.repartition("loc_num", "_spread").dropDuplicates().select(*history.columns)


def conform_inputs(raw: Mapping[str, DataFrame], cfg: ForecastConfig = DEFAULT) -> dict:
    """Conform every given raw table; returns a dict of lazy DataFrames."""
    return {name: conform_table(df, name, cfg) for name, df in raw.items()}


def conform_report(raw: Mapping[str, DataFrame], conformed: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts per table before and after conforming."""
    counts = []
    for name, df in raw.items():
        # Ungrouped counts have a row for an empty table too.
        n_in, n_out = (t.agg(F.count(F.lit(1)).alias("n")) for t in (df, conformed[name]))
        table = F.lit(name).alias("table_name")
        counts += [n_in.select(table, F.col("n").alias("rows_in"), F.lit(0).cast("long").alias("rows_out")),
                   n_out.select(table, F.lit(0).cast("long").alias("rows_in"), F.col("n").alias("rows_out"))]
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name")
            .agg(F.sum("rows_in").alias("rows_in"), F.sum("rows_out").alias("rows_out")))
