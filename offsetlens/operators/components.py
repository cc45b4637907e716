"""Connected components of a graph given as a table of edges.

Large-star and small-star steps alternate: the first links every node's larger
neighbours to its smallest neighbour, the second does the same with its smaller
ones.  Both keep the components as they are, and a few rounds turn every
component into a star around its smallest node, however long its chains.  A
step is one aggregation (combined before the shuffle) and one join whose skewed
keys adaptive execution can split, so a node with very many edges is no
burden for one task, and edges never reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offsetlens.storage import materialize


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours to the smallest one around each node.  Edges run from larger to smaller."""
    around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        around = around.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = around.groupBy("node").agg(F.min("other").alias("least")).withColumn(
        "least", F.least("node", "least")
    )
    linked = around.join(least, "node")
    if both_ways:
        larger = linked.where(F.col("other") > F.col("node"))
        return larger.select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
    moved = linked.where(F.col("other") != F.col("least")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    kept = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(kept).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node with an edge.

    Null ends and edges from a node to itself link nothing and give no row.
    """
    edges = materialize(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )
    while True:
        following = materialize(_star(_star(edges, both_ways=True), both_ways=False))
        # Every node linked once, and none of them linked to: stars around smallest nodes.
        nodes = following.select("a").unionByName(following.select(F.col("b").alias("a")).distinct())
        unsettled = nodes.groupBy("a").count().where("count > 1").limit(1).count()
        edges = following
        if not unsettled:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
