"""Readers for the input formats a forecast team receives: CSV, Parquet, JSON
Lines and ORC, chosen by file extension.

Readers are lazy like any Spark read, but a path that does not exist or cannot
be opened fails at once with an error naming the file, never as an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import PySparkException

from forewind.workspace import size_scans

FORMATS = {".csv": "csv", ".parquet": "parquet", ".json": "json", ".orc": "orc"}


class InputLoadError(RuntimeError):
    """An input file has an unsupported extension or cannot be read."""


def _read(spark: SparkSession, fmt: str, path: str, schema: T.StructType | None = None,
          **options) -> DataFrame:
    if fmt in ("csv", "json"):
        # Unreadable lines stop the read; Spark would turn them into rows of NULL.
        options["mode"] = "FAILFAST"
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        # Resolving the plan lists the files, so a missing or empty path fails here.
        df.schema
    except PySparkException as exc:
        raise InputLoadError(f"cannot read {path!r} as {fmt}: {exc}") from exc
    return df


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row; column types are inferred from the values.
    Inference costs an extra pass over the file, so jobs use a declared schema."""
    return _read(spark, "csv", path, header=True, inferSchema=True)


def scan_csv_schema(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row under a declared schema; columns bind by position."""
    return _read(spark, "csv", path, schema, header=True)


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    return _read(spark, "parquet", path, schema)


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines: one object per line; omitted fields read as NULL."""
    return _read(spark, "json", path, schema)


def scan_orc(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    return _read(spark, "orc", path, schema)


def load_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Load ``folder/name`` with the reader its extension names (compared
    without case). Any other extension is rejected."""
    ext = os.path.splitext(name)[1].lower()
    if ext not in FORMATS:
        raise InputLoadError(f"unsupported input file {name!r}: expected one of "
                             f"{', '.join(sorted(FORMATS))}")
    path = folder.rstrip("/") + "/" + name
    fmt = FORMATS[ext]
    if fmt == "csv":
        return scan_csv_schema(spark, path, schema) if schema is not None \
            else scan_csv_inferred(spark, path)
    return _read(spark, fmt, path, schema)


def read_raw_inputs(spark: SparkSession, folder: str, names, fmt: str = "parquet") -> dict:
    """Read the named raw inputs ``folder/<name>.<fmt>`` under their declared schemas."""
    from forewind.schemas import RAW
    size_scans(spark)
    return {n: load_table(spark, folder, f"{n}.{fmt}", RAW[n]) for n in names}
