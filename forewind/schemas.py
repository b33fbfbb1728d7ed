"""Declared schemas of the raw inputs and of their conformed forms.

Raw inputs arrive as exported: keys and dates are text. Reading them under a
declared schema skips the inference pass over the data and fixes the types a
job can rely on, whatever the file format.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, DT, B, TS = (T.StringType(), T.IntegerType(), T.DoubleType(),
                      T.DateType(), T.BooleanType(), T.TimestampType())


# Lines under this key are adjustments and belong to no location.
ADJUSTMENTS = "00000"


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


RAW = {
    "locations": struct(("loc_num", S), ("date_forecast", S), ("months_predict", I),
                        ("open_date", S), ("close_date", S),
                        ("location_type_code", S), ("price_group", S)),
    "sales_monthly": struct(("loc_num", S), ("month", S), ("open_date", S),
                            ("days", I), ("inflation_factor_ending", D)),
    "projects": struct(("loc_num", S), ("shutdown", S), ("reopen", S)),
    "cannibalization": struct(("loc_num", S), ("month", S), ("gocf", D)),
    "reinvestment_factors": struct(("loc_num", S), ("month", S), ("factor", D)),
    "price_changes": struct(("price_group", S), ("inc", D)),
    "sales_restatements": struct(("loc_num", S), ("month", S), ("days", I),
                                 ("inflation_factor_ending", D), ("restated_at", TS)),
}

CONFORMED = {
    "locations": struct(("loc_num", S), ("date_forecast", DT), ("months_predict", I),
                        ("open_date", DT), ("close_date", DT),
                        ("location_type_code", S), ("price_group", S)),
    "sales_monthly": struct(("loc_num", S), ("month", DT), ("open_date", DT),
                            ("days", I), ("inflation_factor_ending", D)),
    "projects": struct(("loc_num", S), ("shutdown", DT), ("reopen", DT)),
    "cannibalization": struct(("loc_num", S), ("month", DT), ("gocf", D)),
    "reinvestment_factors": struct(("loc_num", S), ("month", DT), ("factor", D)),
    "price_changes": struct(("price_group", S), ("inc", D)),
    "sales_restatements": struct(("loc_num", S), ("month", DT), ("days", I),
                                 ("inflation_factor_ending", D), ("restated_at", TS)),
}

# Date-typed columns of each table, parsed from text when conforming.
DATE_COLUMNS = {
    "locations": ("date_forecast", "open_date", "close_date"),
    "sales_monthly": ("month", "open_date"),
    "projects": ("shutdown", "reopen"),
    "cannibalization": ("month",),
    "reinvestment_factors": ("month",),
    "price_changes": (),
    "sales_restatements": ("month",),
}

# Columns whose null after parsing drops the row: a row without its month or
# project dates cannot be placed in time.
REQUIRED_DATES = {
    "sales_monthly": ("month",),
    "projects": ("shutdown", "reopen"),
    "cannibalization": ("month",),
    "reinvestment_factors": ("month",),
    "sales_restatements": ("month",),
}

FORECAST_OUTPUT = struct(
    ("loc_num", S), ("month", DT), ("date_forecast", DT), ("days", I),
    ("inflation_factor", D), ("age", I), ("concept_code", S), ("location_type_code", S),
    ("gocf", D), ("reinvestment_factor", D), ("age_years", D), ("age_group", S))

FORECAST_COLUMNS = tuple(FORECAST_OUTPUT.fieldNames())
