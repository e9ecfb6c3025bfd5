"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.session import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge: columns node, root.

    `edges` has columns a and b; loops and repeats do no harm, an empty table gives an empty
    result. Each round hangs the larger neighbours of every node, then the smaller ones, under its
    smallest neighbour; the number of rounds grows with the logarithm of the longest path.
    Smallest neighbours are aggregated before the shuffle, so a node may have any number of edges.
    """
    stars = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .filter("node != root").distinct(), "graph")
    state = None
    while True:
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        stars = _hang(both.filter("root > node"), both)
        stars = stored(_hang(stars, stars, keep_center=True).distinct(), "graph")
        new = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first()
        if new == state:
            return stars.unionAll(stars.select(F.col("root").alias("node"), "root").distinct())
        state = new


def _hang(links: DataFrame, neighbours: DataFrame, keep_center: bool = False) -> DataFrame:
    """Link the far end of every (node, root) link to the node's smallest neighbour."""
    # Stored, so that the join shuffles the links on their own and a node with many can be split.
    least = stored(neighbours.groupBy("node").agg(F.min("root").alias("least")).withColumn(
        "least", F.least("node", "least")), "graph-least")
    moved = links.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    if keep_center:
        moved = moved.unionAll(least.select("node", F.col("least").alias("root")))
    return moved.filter("node != root")
