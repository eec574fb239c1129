"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each pass points every node at its smallest neighbour, follows the pointers
    to their roots by doubling, and contracts the graph to the roots.  A pass at
    least halves the nodes that still have edges, so the number of jobs grows
    with the logarithm of the graph.  Self-loops and repeated edges are ignored;
    no edges give no rows.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                       .select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "parents")
        while True:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
            jumped = stored(roots.join(above, "root").select("node", F.col("above").alias("root"),
                                                             (F.col("above") != F.col("root")).alias("moved")), "roots")
            roots = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        if labels is None:
            labels = roots
        else:
            higher = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
            labels = stored(labels.join(higher, "root", "left")
                            .select("node", F.coalesce("top", "root").alias("root")), "labels")
        ends_a = roots.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        ends_b = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        edges = stored(edges.join(ends_a, "a").join(ends_b, "b").where("root_a <> root_b")
                       .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return labels.select("node", F.col("root").alias("component"))
