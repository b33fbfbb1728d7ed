"""Tables read as streams: which files to watch, and when to start afresh."""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class StreamSource(NamedTuple):
    """The folder to watch, the files in it that count, and a tag that changes when
    the table is rewritten. Progress and results are kept under that tag, so rows
    that a rewritten table no longer has are forgotten."""

    folder: str
    file_glob: str
    version: str


def stream_source(spark: SparkSession, table: str) -> StreamSource:
    """The source of a table that is one file or a folder of files; fails if it
    does not exist. A folder counts as rewritten once its oldest file is another
    one: files that are added to it keep the tag, replaced ones change it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    status = fs.getFileStatus(path)
    if not status.isDirectory():
        folder, _, name = table.rpartition("/")
        return StreamSource(folder, name, f"{status.getModificationTime()}-{status.getLen()}")
    files = [f for f in fs.listStatus(path) if f.isFile() and not f.getPath().getName().startswith(("_", "."))]
    oldest = min(((f.getModificationTime(), f.getPath().getName()) for f in files), default=(0, "empty"))
    return StreamSource(table, "*", f"{oldest[0]}-{crc32(oldest[1].encode()):08x}")


def table_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; empty if nothing has been written there yet."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)
