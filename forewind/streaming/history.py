"""Load monthly history as it arrives and keep network-wide monthly figures.

Each micro-batch is compared only with the years that it has rows of: rows that
were loaded before are dropped, however long ago they came, and the rest is added
to the history. The batch's share of every monthly figure is added to the figures
as of the batch before, so old history is never read again to update them.

All tables are written by batch. A batch that is repeated after a stop sees only
what earlier batches wrote and replaces its own part, so no row is lost or counted
twice. Under the result folder lie ``history`` (by year and batch), ``quarantine``
(rows without a readable month, as received) and ``figures`` (by batch; the last
one holds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forewind.config import DEFAULT, ForecastConfig
from forewind.functions.dates import parse_date_text
from forewind.schemas import ADJUSTMENTS, CONFORMED, RAW, struct
from forewind.sources.conform import conform_table
from forewind.streaming.source import read_table
from forewind.workspace import keep_partitions_open, shared_dir

COLUMNS = CONFORMED["sales_monthly"].fieldNames()
HISTORY = T.StructType(CONFORMED["sales_monthly"].fields + struct(("year", T.IntegerType()), ("batch", T.LongType())).fields)
COUNTS = ("n_rows", "n_locations", "total_days", "n_levels")
FIGURES = struct(("month", T.DateType()), *((name, T.LongType()) for name in COUNTS), ("level_sum", T.DoubleType()),
                 ("batch", T.LongType()))


def figures_of(rows: DataFrame) -> DataFrame:
    """What ``rows`` add to each month's figures. A row with ``new_location`` is no
    history row but stands for a location that now has selling days in the month."""
    days, level = F.col("days"), F.col("inflation_factor_ending")
    located = F.col("loc_num") != ADJUSTMENTS
    level = F.when(located & ~F.isnan(level), level)
    return rows.groupBy("month").agg(
        F.count_if(~F.col("new_location")).alias("n_rows"), F.count_if("new_location").alias("n_locations"),
        F.coalesce(F.sum(F.when(located, days)), F.lit(0)).alias("total_days"),
        F.count(level).alias("n_levels"), F.coalesce(F.sum(level), F.lit(0.0)).alias("level_sum"))


def with_new_locations(rows: DataFrame, before: DataFrame) -> DataFrame:
    """``rows`` with one more for each location and month that has selling days in
    them and had none in ``before``."""
    reports = F.col("days").isNotNull() & (F.col("loc_num") != ADJUSTMENTS)
    known = before.where(reports).select("loc_num", "month").distinct()
    first = rows.where(reports).select("loc_num", "month").distinct().join(known, ["loc_num", "month"], "left_anti")
    marks = first.select("month", F.lit(True).alias("new_location"))
    return rows.select("month", "loc_num", "days", "inflation_factor_ending", F.lit(False).alias("new_location")).unionByName(
        marks, allowMissingColumns=True)


def load_batch(batch: DataFrame, number: int, out_dir: str, cfg: ForecastConfig = DEFAULT) -> None:
    """Load one micro-batch of raw history rows."""
    spark = batch.sparkSession
    batch.where(parse_date_text("month").isNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={number}")
    arrived = conform_table(batch, "sales_monthly", cfg).withColumn("year", F.year("month"))
    # Repeats need not be compared to know the years.
    years = [row.year for row in batch.select(F.year(parse_date_text("month")).alias("year")).distinct().collect() if row.year is not None]
    before = read_table(spark, f"{out_dir}/history", HISTORY).where(F.col("year").isin(years) & (F.col("batch") < number))
    if not before.isEmpty():
        arrived = arrived.join(before, [arrived[c].eqNullSafe(before[c]) for c in COLUMNS], "left_anti")
    keep_partitions_open(spark)
    (arrived.withColumn("batch", F.lit(number).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "batch").parquet(f"{out_dir}/history"))
    loaded = read_table(spark, f"{out_dir}/history", HISTORY).where(F.col("year").isin(years) & (F.col("batch") == number))
    added = figures_of(with_new_locations(loaded, before))
    old = read_table(spark, f"{out_dir}/figures", FIGURES).where(F.col("batch") == number - 1).drop("batch")
    names = (*COUNTS, "level_sum")
    (old.unionByName(added).groupBy("month").agg(*(F.sum(name).alias(name) for name in names))
     .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/figures/batch={number}"))


def monthly_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """The figures after the last batch: one row per month."""
    figures = read_table(spark, f"{out_dir}/figures", FIGURES)
    last = figures.agg(F.max("batch")).first()[0]
    return figures.where(F.col("batch") == F.lit(last)).select(
        "month", "n_rows", "n_locations", "total_days",
        F.when(F.col("n_levels") > 0, F.col("level_sum") / F.col("n_levels")).alias("mean_price_level"))


def stream_history_load(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*",
                        files_per_batch: int | None = None, cfg: ForecastConfig = DEFAULT) -> DataFrame:
    """Load every history file in ``source_dir`` that has not been loaded yet and
    return the monthly figures: conformed rows, locations with selling days, their
    total and the mean price level. They equal those of the whole table at once."""
    shared_dir(spark)
    reader = spark.readStream.schema(RAW["sales_monthly"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (reader.parquet(source_dir).writeStream
             .foreachBatch(lambda batch, number: load_batch(batch, number, out_dir, cfg))
             .option("checkpointLocation", f"{out_dir}/progress")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return monthly_figures(spark, out_dir)
