"""The corpus operators as jobs over a folder of tables.

Each function reads whole tables from ``data_dir`` (``<name>.parquet``, a file or
a folder) and returns its operator's result.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewind.llm import (clusters, contamination, licenses, mixing, pii, quality, repeats, secrets, similarity, spelling,
                          tokens, url_rules, warc)
from forewind.llm.store import new_folder

# Session setting with the key of pseudonyms; sessions that must link values share it.
KEY_SETTING = "spark.forewind.pseudonymKey"
# Rank file of the vocabulary, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The configured key, or a public one that is fit for trials only."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        warnings.warn(f"{KEY_SETTING} is not set: anyone can reverse these pseudonyms", stacklevel=2)
    return key or "not a secret"


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are near-duplicates of each other."""
    return similarity.similar_text_components(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents mention."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back through the capture index."""
    return warc.archive_round_trip(table(spark, data_dir, "pages"), new_folder(spark, "archives"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which a training run reads documents at flattened source weights."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials left in documents."""
    return secrets.scan_secrets(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of documents and whether they are kept for training."""
    return quality.judge_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymize(documents, pseudonym_key(spark))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return repeats.remove_repeated_passages(table(spark, data_dir, "documents"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item."""
    return contamination.find_benchmark_copies(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to fetch, judged by their URL. A page is a bad example if the
    label under its id says low quality or toxic."""
    labels = table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_rules.judge_urls(table(spark, data_dir, "pages"), labels)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, with checksums of its ids and of the
    text decoded from them, to compare token files with their source."""
    ranks = tokens.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = tokens.encode_texts(table(spark, data_dir, "documents"), ranks)
    return tokens.decode_tokens(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings, with a checksum of each one's centroid."""
    found = clusters.cluster_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def document_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the documents' words, of which every 31st has
    lost a letter."""
    return spelling.spelling_variants(table(spark, data_dir, "documents"), typo_every=31)
