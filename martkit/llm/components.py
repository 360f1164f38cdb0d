"""Connected components of an edge table, with DataFrame operations only.

Two steps alternate until nothing changes. Each points nodes at the smallest node they can
see, first among larger neighbours, then among smaller ones, so the edges turn into stars
around each component's smallest node in a number of rounds that grows with the logarithm
of the input. The edge table never leaves the cluster; the only value sent to the driver is
a checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return (node, component) for every node of ``edges``; component is its smallest node.

    Edges have no direction. Repeated edges, loops and edges with a null end are allowed; a
    node that only has a loop is its own component, and a null end is ignored.
    """
    pairs = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    nodes = pairs.where(F.col("node") == F.col("low")).select("node")
    links = pairs.where(F.col("node") != F.col("low"))
    seen = None
    while True:
        links = stored(_to_smaller(_to_larger(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
                          ).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("low").alias("node")).distinct()
    return (links.select("node", F.col("low").alias("component"))
            .union(roots.union(nodes).distinct()
                   .join(links.select("node"), "node", "left_anti")
                   .select("node", F.col("node").alias("component"))))


def _to_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours with the smallest node next to it or itself."""
    both = links.union(links.select("low", "node"))
    least = (both.groupBy("node").agg(F.min("low").alias("least"))
             .select("node", F.least("node", "least").alias("least")))
    return (links.select(F.col("low").alias("node"), F.col("node").alias("larger"))
            .join(least, "node")
            .select(F.col("larger").alias("node"), F.col("least").alias("low")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours with the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    moved = (links.join(least, "node").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.union(least.select("node", "least")).distinct()
