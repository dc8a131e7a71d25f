"""Connected components of a graph given as pairs, by alternating star contraction.

Each round joins every node to the smallest neighbour it knows, so the edges
shrink to one star per component within a few rounds even for long chains.
Edges stay in stored tables; the driver sees only one row of totals a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.llm.storage import stored


def _towards_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours ``b`` of every ``a`` to the smallest node among them and ``a``."""
    least = stored(pairs.groupBy("a").agg(F.min("b").alias("low")), "component-minima")
    joined = pairs.join(least, "a").select("a", "b", F.least("a", "low").alias("low"))
    if larger_only:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(joined.select("a", F.col("low").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node in the pairs (a, b); a component is named by its smallest node.

    Pairs may repeat and run either way; null ends and pairs of a node with
    itself are ignored.  No pairs give an empty result.
    """
    a, b = pairs.columns[:2]
    edges = pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    edges, before = stored(edges, "component-edges"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_towards_smallest(both, larger_only=True), "component-edges")
        edges = stored(_towards_smallest(large, larger_only=False), "component-edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
