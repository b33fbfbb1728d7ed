"""Mixing of sources: flattened token shares, realised as permuted passes.

Each source's share of tokens is raised to one exponent, found by bisection so
that the mix is as even as wanted and no source is repeated too often. Every
source then supplies its weight's worth of documents in passes, each pass a new
permutation of its blocks and of the documents in them. No document is left
out: the source with the least weight for its size gets one whole pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from forewind.llm.store import stored

# Entropy wanted, as a share of that of equal weights.
TARGET_EVENNESS = 0.98
# Most passes over a source, where the least repeated one gets one.
MAX_PASSES = 2.0
BLOCK_DOCUMENTS = 1024
SEED = 17
# Each look at the sources tries so many exponents, which halves the range four times.
_TRIED, _LOOKS = 15, 5


def mixing_exponent(sources: DataFrame, evenness: float = TARGET_EVENNESS, max_passes: float = MAX_PASSES) -> float:
    """The largest exponent up to 1 at which the weights are as even as wanted,
    or the smallest one that repeats no source more than ``max_passes`` times,
    if that is larger. ``sources`` has a row with its ``share`` for each."""
    shares = sources.where("share > 0")
    ends = shares.agg(F.min("share").alias("low"), F.max("share").alias("high"), F.count("*").alias("n")).first()
    if not ends.n or ends.low == ends.high:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(_LOOKS):
        step = (high - low) / (_TRIED + 1)
        tried = [low + step * k for k in range(1, _TRIED + 1)] + [high]
        terms = []
        for k, a in enumerate(tried):
            weight = F.pow("share", F.lit(a))
            terms += [F.sum(weight).alias(f"z{k}"), F.sum(weight * F.ln(weight)).alias(f"e{k}")]
        sums = shares.agg(*terms).first()
        # Entropy falls as the exponent grows.
        even = [math.log(sums[f"z{k}"]) - sums[f"e{k}"] / sums[f"z{k}"] >= evenness * math.log(ends.n)
                for k in range(len(tried))]
        if even[-1]:
            low = high
            break
        first_uneven = even.index(False)
        low, high = ([low] + tried)[first_uneven], tried[first_uneven]
    least = 1 - math.log(max(max_passes, 1)) / math.log(ends.high / ends.low)
    return min(1.0, max(low, least))


def _shuffled(*what: Column | str) -> Column:
    return F.xxhash64(*what, F.lit(SEED))


def mix_sources(documents: DataFrame, evenness: float = TARGET_EVENNESS, max_passes: float = MAX_PASSES) -> DataFrame:
    """One row per document and pass it is read in: doc_id, source, pass (from 1),
    tokens (words split at white space), weight (the source's share of the mix)
    and position. Reading in the order of position, from 0 to 1, gives the
    weights throughout.

    Every document is in pass 1. A null source counts as the source ``''``; null
    and empty texts have no tokens and are read once. Other columns are ignored.
    """
    docs = stored(documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens")), "tokens")
    totals = docs.groupBy("source").agg(F.sum("tokens").alias("of_source"), F.count("*").alias("documents"))
    totals = stored(totals, "sources")
    total = totals.agg(F.coalesce(F.sum("of_source"), F.lit(0)).alias("all")).first()["all"] or 1
    shares = totals.withColumn("share", F.col("of_source") / F.lit(float(total)))
    exponent = mixing_exponent(shares, evenness, max_passes)

    flat = shares.withColumn("weight", F.when(F.col("share") > 0, F.pow("share", F.lit(exponent))).otherwise(0.0))
    least = flat.where("share > 0").agg(F.sum("weight").alias("sum"), F.min(F.col("weight") / F.col("share")).alias("least")).first()
    plan = stored(flat.select(
        "source", "of_source", (F.col("weight") / F.lit(least["sum"] or 1.0)).alias("weight"),
        F.ceil(F.col("documents") / F.lit(BLOCK_DOCUMENTS)).alias("blocks"),
        F.when(F.col("share") > 0, F.greatest(F.lit(1.0), F.col("weight") / F.col("share") / F.lit(least["least"] or 1.0)))
        .otherwise(1.0).alias("passes")), "plan")

    # Tokens ahead of a document: those of the blocks before its own, and those before it there.
    placed = (docs.join(plan, "source").withColumn("block", F.pmod(_shuffled("doc_id"), F.col("blocks")))
              .withColumn("pass", F.explode(F.sequence(F.lit(1), F.ceil(F.round("passes", 6)).cast("int")))))
    keys = ["source", "pass", "block"]
    before = Window.partitionBy("source", "pass").orderBy(_shuffled("block", "pass"), "block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = placed.groupBy(*keys).agg(F.sum("tokens").alias("n")).select(
        *keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy(*keys).orderBy(_shuffled("doc_id", "pass"), "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    ahead = F.col("ahead") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))
    read = (F.col("pass") - 1) * F.col("of_source") + ahead
    budget = F.col("passes") * F.col("of_source")
    return (placed.join(blocks, keys).withColumn("read", read).where((F.col("pass") == 1) | (F.col("read") < budget))
            .select("doc_id", "source", "pass", "tokens", "weight",
                    F.when(budget > 0, F.least(F.lit(1.0), (F.col("read") + F.col("tokens") / 2) / budget)).otherwise(0.0)
                    .alias("position")))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix reads them: a row for each pass, with the columns
    mix_pass and mix_position added, or replaced in an earlier mix."""
    plan = mix_sources(documents).select(
        F.col("doc_id").alias("mix_doc"), F.col("pass").alias("mix_pass"), F.col("position").alias("mix_position"))
    documents = documents.drop("mix_pass", "mix_position")
    return documents.join(plan, documents.doc_id == plan.mix_doc).drop("mix_doc")
