"""Similarity join of texts on the Jaccard similarity of their word shingles.

The method is PartEnum: shingle sets are put in bands of about equal size, the
domain of shingles is cut into groups of three parts, and every set is signed
once for each pair of parts in a group. Two similar sets differ in few
shingles, so in some group at least two of the three parts are equal, and the
sets share that signature. Sets larger than a band's base are compared on a
slice of the shingle domain that keeps the number of signatures the same for
texts of any length. With 24 groups, the chance that a pair at the threshold
shares no signature is below 1e-7. Sets of few shingles are signed by each of
them instead, and lose no pair.

A common passage or template can put very many texts under one signature. Texts with
too many shingles that no other such text has are similar to none of them and leave
first. Each of the others is compared with a few leaders of its signatures, which joins
most copies of one text. Where a signature still has texts that are not joined, all of its
texts are compared block against block: first by min-hash sketches, then those
with a possible partner by counting shared shingles exactly. Only links that join
texts become rows, never the pairs themselves.

Other pairs that share a signature are screened by min-hash sketches and then counted
exactly on their whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forewind.llm.components import connected_components
from forewind.llm.narrow import listed, perhaps_listed
from forewind.llm.store import kept, stored
from forewind.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
GROUPS, PARTS = 24, 3
BAND_BASE = GROUPS * PARTS
# Sets under this size are signed by each of their shingles: similar ones share one.
TINY = 12
# A signature shared by more texts than this has its texts compared in blocks, of
# about so many texts and shingles at most.
SMALL_GROUP = 16
# Of larger sets, a slice of one to two times so many shingles shows how many other texts
# have. Of a similar text's slice it is 75 % on average, and under 55 % once in 1e8 times.
SLICE, SLICE_PERCENT = 256, 55
# Texts of a crowded signature that its others are compared with first.
LEADERS = 3
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 21
# Shingles that more texts of a block have are counted by matrix products.
FEW_TEXTS = 32
# Bytes of a sketch; at 75 % similarity all but one in 1e9 pairs agree in more than LEAST_EQUAL.
SKETCH_BYTES, LEAST_EQUAL = 64, 25
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 31, SKETCH_BYTES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

SKETCH_SCHEMA = "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>, signatures array<long>"


def _signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of one sorted set in its size band, and in the band below if a
    similar smaller set could lie there."""
    n = len(shingles)
    # A similar set may be tiny where this one is not.
    each = [mix(shingles ^ np.uint64(TINY))] if n * SIMILARITY_PERCENT < 100 * TINY else []
    if n < TINY:
        return each[0].view(np.int64)
    band = max(0, int(np.log2(n / BAND_BASE))) if n >= BAND_BASE else 0
    bands = [band]
    if band and n * SIMILARITY_PERCENT < 100 * BAND_BASE * 2 ** band:
        bands.append(band - 1)
    out = each
    for b in bands:
        kept = shingles[:np.searchsorted(shingles, np.uint64((1 << (64 - b)) - 1), "right")]
        part = ((kept >> np.uint64(8)) & np.uint64(0xFFFFFF)).astype(np.int64) % BAND_BASE
        sums = np.zeros(BAND_BASE, np.uint64)
        np.add.at(sums, part, mix(kept))
        counts = np.bincount(part, minlength=BAND_BASE)
        sums, counts = sums.reshape(GROUPS, PARTS), counts.reshape(GROUPS, PARTS)
        pairs = (sums.sum(1, dtype=np.uint64)[:, None] - sums).ravel()
        filled = (counts.sum(1)[:, None] - counts).ravel() > 0
        place = np.arange(b * BAND_BASE, (b + 1) * BAND_BASE, dtype=np.uint64) + np.uint64(1)
        out.append(mix(pairs + mix(place))[filled])
    return np.concatenate(out).view(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Eight 64-bit words holding a byte of the least value under each of 64 hash functions."""
    short = (shingles >> np.uint64(16)).astype(np.uint32)
    least = np.min(short[None, :] * _MULTIPLIERS[:, None], axis=1)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    at = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(at, np.concatenate(rows) if rows else np.zeros(0, np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, np.int64)
    for batch in batches:
        n, prints, sketches, signatures = [], [], [], []
        for _, s in shingle_sets(batch["text"], SHINGLE_WORDS):
            n.append(len(s))
            prints.append((int(s.sum(dtype=np.uint64)), int(mix(s ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64))))
            sketches.append(_sketch(s) if len(s) else none)
            signatures.append(_signatures(s) if len(s) else none)
        a = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(n, pa.int64()), pa.array(a[:, 0]), pa.array(a[:, 1]),
             _lists(sketches), _lists(signatures)],
            ["doc_id", "n_shingles", "print_a", "print_b", "sketch", "signatures"])


def _drawn(doc_id: str, k: int) -> Column:
    """A document with its place in the ``k``-th random order of all documents."""
    return F.struct(F.xxhash64(doc_id, F.lit(k)).alias("order"), F.col(doc_id).alias("doc_id"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def low(shingles: np.ndarray, size: float) -> np.ndarray:
        """The slice of the shingle domain that sets of this size are looked at on."""
        halvings = max(0, int(np.log2(size / SLICE)))
        return shingles[:np.searchsorted(shingles, np.uint64((1 << (64 - halvings)) - 1), "right")]

    for batch in batches:
        slices, asked, least = [], [], []
        for _, s in shingle_sets(batch["text"], SHINGLE_WORDS):
            n = max(1, len(s))
            # A similar text may be larger and have a smaller slice.
            both = len(low(s, n * 100 / SIMILARITY_PERCENT))
            slices.append(low(s, n).view(np.int64))
            asked.append(both)
            least.append(-(-both * (SIMILARITY_PERCENT if both == len(s) else SLICE_PERCENT) // 100))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(slices), pa.array(asked, pa.int32()), pa.array(least, pa.int32())],
                                         ["doc_id", "slice", "asked", "least"])


def _with_common_shingles(texts: DataFrame) -> DataFrame:
    """The doc_id of texts that share enough shingles with others to be similar to one."""
    shingles = texts.mapInArrow(_slices, "doc_id long, slice array<long>, asked int, least int").select(
        "doc_id", "asked", "least", F.posexplode("slice").alias("place", "shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    return (shingles.where("place < asked").join(common, "shingle", "left_semi")
            .groupBy("doc_id", "least").agg(F.count("*").alias("n")).where("n >= least").select("doc_id"))


def _led(crowd: DataFrame) -> DataFrame:
    """Pairs (a, b) of the texts of crowded signatures with a leader from each
    order: one row per text and order, however many signatures it shares."""
    names = [f"leader_{k}" for k in range(LEADERS)]
    groups = stored(crowd.groupBy("signature").agg(*(F.min(_drawn("doc_id", k)).alias(name) for k, name in enumerate(names))), "leaders")
    first = crowd.join(groups, "signature").groupBy("doc_id").agg(*(F.min(name).alias(name) for name in names))
    leaders = F.explode(F.array(*(f"leader_{k}.doc_id" for k in range(LEADERS)))).alias("leader")
    return first.select("doc_id", leaders).where("leader <> doc_id").select(
        F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b"))


def _not_joined(crowd: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows of crowded signatures whose texts are not all in one component, each
    with its block. Texts of the signature's largest component are in the last
    ``main`` blocks and need no comparison with each other; ``rest`` blocks hold the others."""
    crowd = stored(crowd.join(parts, F.col("doc_id") == F.col("node"), "left").select(
        "signature", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "components")
    each = crowd.groupBy("signature", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    groups = each.groupBy("signature").agg(F.max(F.struct("n", "shingles", "component")).alias("top"), F.sum("n").alias("n"),
                                           F.sum("shingles").alias("shingles")).where("n > top.n")

    def blocks(n: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(n / BLOCK_TEXTS, shingles / BLOCK_SHINGLES)).cast("int")
    groups = stored(groups.select(
        "signature", F.col("top.component").alias("largest"), blocks(F.col("top.n"), F.col("top.shingles")).alias("main"),
        blocks(F.col("n") - F.col("top.n"), F.col("shingles") - F.col("top.shingles")).alias("rest")), "apart")
    draw = F.xxhash64("doc_id")
    own = F.when(F.col("component") == F.col("largest"), F.col("rest") + F.pmod(draw, F.col("main"))).otherwise(F.pmod(draw, F.col("rest")))
    return crowd.join(groups, "signature").select("signature", "doc_id", "main", "rest", own.cast("int").alias("own"))


def _shared(signed: DataFrame) -> DataFrame:
    """The rows whose signature has more than one text, with the number of texts. Of
    signatures that the same texts share, one stands for all."""
    groups = signed.groupBy("signature").agg(F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"),
                                             F.bit_xor(F.xxhash64("doc_id")).alias("texts")).where("size > 1")
    groups = groups.groupBy("size", "shingles", "texts").agg(F.min("signature").alias("signature"))
    # A table of its own, so that the join can split a signature that very many texts share.
    groups = stored(groups.select("signature", "size"), "groups")
    return stored(signed.join(groups, "signature"), "members")


def _equal_bytes(a: Column, b: Column) -> Column:
    """How many of the eight bytes of two longs are equal."""
    x = a.bitwiseXOR(b)
    for shift, low in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101)):
        x = x.bitwiseOR(F.shiftrightunsigned(x, shift)).bitwiseAND(F.lit(low))
    return 8 - F.bit_count(x)


def _near_sizes(a: str | Column, b: str | Column) -> Column:
    """Whether two sets of these sizes can be similar enough at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILARITY_PERCENT


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for k, ((_, a), (_, b)) in enumerate(zip(shingle_sets(batch["text_a"], SHINGLE_WORDS),
                                                 shingle_sets(batch["text_b"], SHINGLE_WORDS), strict=True)):
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep[k] = 100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose whole texts reach the similarity."""
    side = sketches.select("doc_id", "n_shingles", "sketch")
    near = kept(pairs.distinct()
                .join(side.toDF("a", "n_a", "sketch_a"), "a").join(side.toDF("b", "n_b", "sketch_b"), "b")
                .where(_near_sizes("n_a", "n_b"))
                .where(sum(_equal_bytes(F.col("sketch_a")[k], F.col("sketch_b")[k]) for k in range(8)) >= LEAST_EQUAL)
                .select("a", "b"))

    def texts(side: str) -> DataFrame:
        return perhaps_listed(docs, near.select(F.col(side).alias("doc_id"))).toDF(side, f"text_{side}")
    full = near.join(texts("a"), "a").join(texts("b"), "b")
    return kept(full.mapInArrow(_counted, "a long, b long"))


def _with_partner(group: pa.Table) -> pa.Table:
    """The texts of a group that could be similar to another one by size and sketch."""
    sketch = group["sketch"].combine_chunks().flatten().to_numpy().view(np.uint8).reshape(-1, SKETCH_BYTES)
    n = group["n_shingles"].to_numpy()
    columns = np.ascontiguousarray(sketch.T)
    keep = np.zeros(len(n), bool)
    for at in range(0, len(n), 256):
        rows = slice(at, at + 256)
        equal = np.zeros((len(n[rows]), len(n)), np.uint8)
        for column in columns:
            equal += column[rows, None] == column
        near = (equal >= LEAST_EQUAL) & (100 * np.minimum(n[rows, None], n) >= SIMILARITY_PERCENT * np.maximum(n[rows, None], n))
        keep[rows] = near.sum(1) > 1
    return group.select(["signature", "i", "j", "doc_id"]).filter(pa.array(keep))


def _joined(group: pa.Table) -> pa.Table:
    """Links (a, b) that join the texts of a group as all its similar pairs do."""
    ids, lists = group["doc_id"].to_numpy(), group["shingles"].combine_chunks()
    n = lists.value_lengths().to_numpy().astype(np.int64)
    shingles, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(n)), n)
    order = np.argsort(shingles, kind="stable")
    owner = owner[order]
    _, which, texts = np.unique(shingles[order], return_inverse=True, return_counts=True)
    both = np.zeros((len(n), len(n)), np.int64)
    often = texts > FEW_TEXTS
    place = np.cumsum(often) - 1
    common = often[which]
    column, row = place[which[common]], owner[common]
    for at in range(0, int(often.sum()), 4096):
        ends = np.searchsorted(column, (at, at + 4096))
        has = np.zeros((len(n), 4096), np.float32)
        has[row[slice(*ends)], column[slice(*ends)] - at] = 1
        both += (has @ has.T).astype(np.int64)
    which, owner = which[~common], owner[~common]
    for step in range(1, FEW_TEXTS):
        same = which[step:] == which[:-step]
        np.add.at(both, (owner[:-step][same], owner[step:][same]), 1)
    similar = np.triu(100 * both >= SIMILARITY_PERCENT * (n[:, None] + n - both), 1)
    similar |= similar.T
    # Every text takes the least label around it until none changes.
    label, old = np.arange(len(n)), None
    while old is None or (label != old).any():
        old = label
        label = np.minimum(old, np.where(similar, old, len(n)).min(1))
        label = label[label]
    moved = label != np.arange(len(n))
    return pa.table({"a": ids[label[moved]], "b": ids[moved]})


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for _, s in shingle_sets(batch["text"], SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(sets)], ["doc_id", "shingles"])


def _crowd_links(members: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between the texts of crowded signatures."""
    # Blocks of the rest meet every other block, so the others meet only those.
    crowd = (members.withColumn("other", F.explode(F.expr(
        "filter(sequence(0, if(own < rest, rest + main, rest) - 1), x -> x != own)")))
             .select("signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id")
             .join(sketches.select("doc_id", "n_shingles", "sketch"), "doc_id"))
    keys = ["signature", "i", "j"]
    near = stored(crowd.groupBy(*keys).applyInArrow(_with_partner, "signature long, i int, j int, doc_id long"), "near")
    sets = listed(docs, near).mapInArrow(_shingles, "doc_id long, shingles array<long>")
    return near.join(sets, "doc_id").groupBy(*keys).applyInArrow(_joined, "a long, b long")


def similar_text_components(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct shingles of five
    words) and component_id, the smallest doc_id reachable over pairs of texts
    whose shingle sets have a Jaccard similarity of 0.75 or more.

    Words are split at ASCII white space and compared without the case of A-Z.
    Null, empty and blank texts have no shingles and are their own component;
    equal texts always meet in one. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketches, SKETCH_SCHEMA), "sketches")

    # Copies go by their first document from here on.
    prints = ["n_shingles", "print_a", "print_b"]
    first = sketches.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("first"))
    first = stored(first, "copies")
    alone = sketches.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = _shared(alone.select(F.explode("signatures").alias("signature"), "doc_id", "n_shingles"))
    small = members.where(F.col("size") <= SMALL_GROUP).select(
        "signature", F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"))
    crowd = members.where(F.col("size") > SMALL_GROUP).select("signature", "doc_id", "n_shingles")
    similar = _with_common_shingles(listed(docs, kept(crowd.select("doc_id").distinct())))
    crowd = stored(crowd.join(similar, "doc_id", "left_semi"), "crowd")
    pairs = (small.join(small.toDF("signature", "b", "n_b"), "signature").where("a < b")
             .where(_near_sizes("n_a", "n_b")).select("a", "b").union(_led(crowd)))
    joined = kept(connected_components(_verified(pairs, alone, docs)))
    apart = _crowd_links(_not_joined(crowd, joined), alone, docs)
    parts = connected_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(apart))

    return (sketches.join(first, prints, "left")
            .join(parts, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")))
