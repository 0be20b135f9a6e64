"""Connected components of a large graph, by alternating star rewrites.

Each round attaches every node's neighbours to the smallest one among them, once for the
larger neighbours and once for the smaller.  Components become stars around their smallest
node in a number of rounds that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _is_star(edges: DataFrame) -> bool:
    """Whether every larger node has one edge, to a node that has no smaller neighbour."""
    centres = edges.select(F.col("high").alias("low")).distinct()
    if edges.join(centres, "low", "left_semi").limit(1).count():
        return False
    return not edges.groupBy("high").count().filter("count > 1").limit(1).count()


def _attach(edges: DataFrame, name: str) -> DataFrame:
    """Edges (node, other) rewritten to (other, smallest of node and its others)."""
    smallest = stored(edges.groupBy("node").agg(F.min("other").alias("least")), name)
    return edges.join(smallest, "node").withColumn("least", F.least("least", "node"))


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (high, low; high > low) but the roots.

    ``root`` is the smallest node reachable.  Repeated edges are allowed.
    """
    edges = stored(edges.select("high", "low").distinct(), "edges")
    while not _is_star(edges):
        both = edges.selectExpr("high AS node", "low AS other").union(
            edges.selectExpr("low AS node", "high AS other"))
        large = stored(_attach(both, "least").filter("other > node")
                       .selectExpr("other AS node", "least AS other").distinct(), "large-star")
        small = _attach(large, "least")
        edges = stored(small.selectExpr("other AS high", "least AS low").filter("high > low")
                       .union(small.selectExpr("node", "least").filter("node > least"))
                       .distinct(), "small-star")
    return edges.selectExpr("high AS node", "low AS root")
