"""Connected components of an undirected graph given as rows of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewind.llm.store import kept


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point neighbours at each node's smallest neighbour. ``edges`` has rows
    (u, v) with u > v; the minimum per node is combined before its shuffle and
    the join back can split a node with very many edges."""
    near = edges.union(edges.select("v", "u").toDF("u", "v")) if both_ways else edges
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = near.join(least, "u")
    if both_ways:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u > v")
    return out.distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge down, to a node that has none."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))))
    return (ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
            .where("down > 1 or down = 1 and up = 1").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b of long ids);
    component is the smallest id reachable. Self-loops and repeats are fine;
    nodes without an edge get no row.

    Alternates large-star and small-star steps until every node hangs directly
    on its smallest reachable node. Each step is a join and an aggregate, so no
    part of the graph is gathered in one place.
    """
    now = kept(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    while not _settled(now):
        now = kept(_star(_star(now, both_ways=True), both_ways=False))
    roots = now.select("v").distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("v", F.col("v").alias("c")))
