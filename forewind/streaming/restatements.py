"""Keep the latest correction per location-month from a stream of restatements.

Each micro-batch is reduced to its winners per key and written to a folder of
its own; reading the table picks the winners among all batches. The rule is a
maximum, so arrival order, batch split and re-sent copies do not change the
result. A batch that is repeated after a crash rewrites its own folder and
touches no other, so no correction is lost or applied twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewind.functions.dates import pad_key, parse_date_text
from forewind.operators.restatements import latest_restatements
from forewind.schemas import CONFORMED, RAW
from forewind.streaming.source import read_table
from forewind.workspace import shared_dir

RESULT_COLUMNS = ["loc_num", "month", "days", "inflation_factor_ending", "restated_at"]


def conform_restatement_stream(stream: DataFrame, key_width: int = 5) -> DataFrame:
    return (stream.withColumns({"loc_num": pad_key("loc_num", key_width),
                                "month": parse_date_text("month")})
            .filter(F.col("month").isNotNull())
            .select(*RESULT_COLUMNS))


def write_batch(batch: DataFrame, batch_id: int, result_dir: str, checkpoint_dir: str) -> None:
    """Write one micro-batch's winners to its own folder of the result table."""
    run = hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:8]
    latest_restatements(batch).write.mode("overwrite").parquet(f"{result_dir}/batch={run}-{batch_id}")


def stream_latest_restatements(spark: SparkSession, source_dir: str, result_dir: str,
                               checkpoint_dir: str, file_glob: str = "*",
                               files_per_batch: int | None = None) -> DataFrame:
    """Process every restatement file available in ``source_dir`` (matching
    ``file_glob``) and return the result table: one row per (loc_num, month)."""
    shared_dir(spark)
    reader = spark.readStream.schema(RAW["sales_restatements"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = conform_restatement_stream(reader.parquet(source_dir))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: write_batch(df, batch_id, result_dir, checkpoint_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_latest_restatements(spark, result_dir)


def read_latest_restatements(spark: SparkSession, result_dir: str) -> DataFrame:
    return latest_restatements(read_table(spark, result_dir, CONFORMED["sales_restatements"])).select(*RESULT_COLUMNS)
