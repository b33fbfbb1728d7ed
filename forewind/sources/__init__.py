"""Inputs: format readers, conforming of raw exports, and table writers."""

from forewind.sources.conform import (conform_inputs, conform_report, conform_table,
                                      normalize_location_key, parse_date_columns)
from forewind.sources.readers import (InputLoadError, load_table, read_raw_inputs,
                                      scan_csv_inferred, scan_csv_schema, scan_json,
                                      scan_orc, scan_parquet)

__all__ = ["InputLoadError", "conform_inputs", "conform_report", "conform_table", "load_table",
           "normalize_location_key", "parse_date_columns", "read_raw_inputs",
           "scan_csv_inferred", "scan_csv_schema", "scan_json", "scan_orc", "scan_parquet"]
