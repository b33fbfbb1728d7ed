"""Where jobs keep their intermediate and output tables.

Intermediate tables live in the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never takes data with it. Only a
local-mode session without that setting gets a private temporary folder, as
tests do.
"""

from __future__ import annotations

import hashlib
import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Forecasts take a fifth less space than with Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary folder only
    for a local-mode session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="forewind-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def table_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job``'s tables built from the inputs in ``source``:
    reruns on the same inputs replace the same tables, also in a later session.
    It lies beside the session's own checkpoint folder, which Spark names anew
    each time."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rpartition('/')[0]}/tables/{job}-{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written
    copy: later actions reuse it and lost executors cannot force a recompute
    of its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Like ``materialize``, but written as Parquet: for wide or long tables of
    which later steps read only some columns."""
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Partitions of a written table for which a task keeps files open at once.
OPEN_PARTITIONS = 32


def keep_partitions_open(spark: SparkSession) -> None:
    """Let a task that writes few partitions keep a file open for each of them;
    otherwise Spark sorts, and spills, all rows by partition first. A task that
    meets more partitions sorts the rest of its rows. Never lowers the setting."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    spark.conf.set(key, str(max(OPEN_PARTITIONS, int(spark.conf.get(key, "0")))))


def partitions_for(rows: int, rows_per_partition: int, floor: int) -> int:
    """Number of partitions keeping each near ``rows_per_partition`` rows."""
    return max(floor, math.ceil(rows / max(1, rows_per_partition)))


# Target bytes of input per shuffle partition before adaptive coalescing.
BYTES_PER_SHUFFLE_PARTITION = 128 * 1024 * 1024


# Target bytes of stored input per scanning task.
BYTES_PER_SCAN = 16 * 1024 * 1024


def size_scans(spark: SparkSession) -> None:
    """Let a task read at most ``BYTES_PER_SCAN`` of stored input. History takes about
    15 times as much memory on its way into a shuffle as in its file, so that with
    Spark's default a task spills all its rows. Never raises the setting."""
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > BYTES_PER_SCAN:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(BYTES_PER_SCAN))


def input_bytes(spark: SparkSession, paths) -> int:
    """Total bytes stored under ``paths`` (files or folders)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def size_shuffles(spark: SparkSession, paths, expansion: float = 20.0) -> int:
    """Raise the initial number of shuffle partitions so that each holds about
    ``BYTES_PER_SHUFFLE_PARTITION`` of decoded input (Parquet expands about
    ``expansion`` times in memory); adaptive execution then coalesces them to
    what the data needs. Never lowers a setting; returns the number in force."""
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current = int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = math.ceil(input_bytes(spark, paths) * expansion / BYTES_PER_SHUFFLE_PARTITION)
    if wanted > current and spark.conf.get("spark.sql.adaptive.enabled") == "true":
        spark.conf.set(key, str(wanted))
        return wanted
    return current
