"""From raw documents to a training mix, one stage after the other.

Each stage takes all documents that the one before kept and returns documents
again; its result is written as Parquet and read as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewind.llm import contamination, mixing, pii, quality, similarity
from forewind.llm.narrow import listed, not_listed
from forewind.llm.queries import pseudonym_key, table
from forewind.llm.store import limit_batches, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Those without a doc_id get
    one from their text, above 2**62, so that every stage can tell them apart. From
    here on, texts go to Python in small batches."""
    limit_batches(spark)
    own = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    docs = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), own))
    return quality.good_texts(docs, table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one row of
    those that share a doc_id."""
    groups = similarity.similar_text_components(docs).groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.max(F.col("doc_id") != F.col("component_id")).alias("later"))
    groups = stored(groups.where("later or rows > 1"), "groups")
    repeated = listed(docs, groups.where("not later")).dropDuplicates(["doc_id"])
    return not_listed(docs, groups).union(repeated)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return contamination.without_benchmark_copies(docs, table(spark, data_dir, "benchmark"))


def pseudonymous_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pii.pseudonymize(docs, pseudonym_key(spark))


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents at flattened source weights, with the pass and place each is read in."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("personal_data", pseudonymous_documents),
    ("mixing", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
