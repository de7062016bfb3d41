"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.llm.tables import saved


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("neighbour", "node"))
    smallest = both.groupBy("node").agg(F.min("neighbour").alias("least")).select("node", F.least("node", "least").alias("smallest"))
    return (both.where("neighbour > node").join(smallest, "node")
            .select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")).distinct())


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node, and its other smaller neighbours, to its smallest neighbour."""
    smallest = edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))
    others = (edges.join(smallest, "node").where("neighbour > smallest")
              .select(F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")))
    return others.union(smallest).distinct()


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b): node and root, the smallest node that it reaches.

    Only nodes that reach a smaller one are listed; edges with a null end and
    loops are ignored. Each round rewires nodes to ever smaller neighbours until
    every node hangs on its root. `edges` holds (node, smaller neighbour) all along.
    """
    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour"))
                    .distinct(), "edges")
    before = None
    while True:
        totals = current.agg(F.count("*"), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if totals == before:
            return current.select("node", F.col("neighbour").alias("root"))
        before = totals
        current = saved(_smaller_to_smallest(_larger_to_smallest(current)), "edges")
