"""Clusters of vectors around centroids, exact to the last digit.

Vectors are integers, so distances, sums and ties are exact. Each vector keeps the
distance to every centroid as last computed, and the round of that. The centroids
of all rounds are retained: a later distance differs from a stored one by at most
the distance between the centroid's places then and now, which is never more than
the sum of its steps. Only centroids that these bounds leave in doubt are computed
again, so most vectors need no distance in a round.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.llm.store import stored

# Components are held within this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27
# Stored distances are rounded to 32 bits; bounds allow for it.
ROUNDING = 1e-6
STATE = "vec_id {kind}, v array<int>, cluster int, known array<float>, since array<int>"


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, v): components times ``scale``, rounded down, of the vectors that
    have exactly ``size`` components, all of them finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.where((F.size("embedding") == size) & finite).select("vec_id", whole.alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: str) -> list[list[int]]:
    """The k vectors with the smallest hashes of seed and id; repeated ids are
    taken in the order of their components, and a null id counts as empty."""
    draw = F.sha2(F.concat(F.lit(seed + ":"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [row.v for row in vectors.orderBy(draw, "v").limit(k).collect()]


def nearest(history: list[np.ndarray]):
    """Assign vectors to the nearest of the latest centroids; ties go to the
    smaller number. ``history`` holds the centroids of every round so far."""
    now = len(history) - 1
    centroids = history[-1]
    k, size = centroids.shape
    moved = np.array([np.sqrt(((centroids - old).astype(float) ** 2).sum(1)) for old in history])

    def squares(v, c):
        step = v - centroids[c]
        return (step * step).sum(1)

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            v = batch.column("v").flatten().to_numpy().reshape(n, size).astype(np.int64)
            best = np.full(n, np.iinfo(np.int64).max)
            if now == 0:
                cluster, known, since = np.zeros(n, np.int32), np.zeros((n, k), np.float32), np.zeros((n, k), np.int32)
                doubt = np.ones((n, k), bool)
            else:
                cluster = batch.column("cluster").to_numpy()
                known = batch.column("known").flatten().to_numpy().reshape(n, k).copy()
                since = batch.column("since").flatten().to_numpy().reshape(n, k).copy()
                drift = moved[since, np.arange(k)]
                slack = ROUNDING * (known + drift)
                rows = np.arange(n)
                least, most = known - drift - slack, (known + drift + slack)[rows, cluster]
                # Where any centroid could be nearer, the own distance is computed first.
                open_rows = np.flatnonzero((least <= most[:, None]).sum(1) > 1)
                own = squares(v[open_rows], cluster[open_rows])
                most[open_rows] = np.sqrt(own) * (1 + ROUNDING)
                doubt = np.zeros((n, k), bool)
                doubt[open_rows] = least[open_rows] <= most[open_rows, None]
                doubt[open_rows, cluster[open_rows]] = True
            cluster = cluster.copy()
            for c in range(k):
                rows = np.flatnonzero(doubt[:, c])
                distance = squares(v[rows], c)
                known[rows, c], since[rows, c] = np.sqrt(distance), now
                nearer = distance < best[rows]
                best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], c
            lists = [pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * k, column.ravel()) for column in (known, since)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), pa.array(cluster), *lists],
                                             names=["vec_id", "v", "cluster", "known", "since"])
    return run


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moves to the mean of its vectors, rounded down; one without
    vectors stays. Only one row per cluster reaches the driver."""
    size = centroids.shape[1]
    sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(size)))
    new = centroids.copy()
    for row in sums.collect():
        new[row.cluster] = [row[f"s{i}"] // row.n for i in range(size)]
    return new


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: str = "1") -> DataFrame:
    """One row per vector (columns vec_id, embedding) that has ``size`` finite
    components: its cluster, the squared distance to the cluster's centroid, the
    centroid, and these distances summed over the cluster and over all.

    Fewer vectors than ``k`` make as many clusters; none give an empty table.
    Components beyond 2**27 after scaling count as that. Ids may be null or repeat.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    state = stored(integer_vectors(vectors, size, scale), "vectors")
    history = [np.array(first_centroids(state, k, seed), np.int64).reshape(-1, size)]
    result = f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<int>"
    if not len(history[0]):
        return vectors.sparkSession.createDataFrame([], result)
    for number in range(rounds + 1):
        state = stored(state.mapInArrow(nearest(history), STATE.format(kind=kind)), "clustered")
        if number < rounds:
            history.append(moved_centroids(state, history[-1]))
    table = vectors.sparkSession.createDataFrame(
        [(c, row.tolist()) for c, row in enumerate(history[-1])], "cluster int, centroid array<int>")
    step = F.zip_with("v", "centroid", lambda a, b: (a - b).cast("long") * (a - b))
    # One row per centroid: both tables below are broadcast whatever the number of vectors.
    near = state.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "centroid", F.aggregate(step, F.lit(0).cast("long"), lambda total, x: total + x).alias("distance"))
    sums = near.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    return near.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid")
