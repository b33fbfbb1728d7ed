"""Intermediate tables, written once to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from forewind.workspace import shared_dir

# Whole texts that Python gets at once; with Spark's 10,000, each worker keeps memory for all of them.
TEXTS_PER_BATCH = 1000


def limit_batches(spark) -> None:
    """Hand texts to Python in batches of at most ``TEXTS_PER_BATCH``. Never raises the setting."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXTS_PER_BATCH:
        spark.conf.set(key, str(TEXTS_PER_BATCH))


def new_folder(spark, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again: later steps reuse the files, and
    a lost executor costs no earlier work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: DataFrame) -> DataFrame:
    """A small ``df`` checkpointed to the shared folder: as safe as ``stored``,
    and cheaper where a loop leaves few rows in many partitions."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
