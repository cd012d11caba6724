"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnscope.sources.shared import store


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum, to tell whether a round changed the edges."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, label) for every node that has an edge to another: label is the component's smallest node.

    Alternates two steps until nothing changes. The first links each node's larger
    neighbours to its smallest neighbour, the second does the same with its smaller
    neighbours, which turns every component into a star around its smallest node in
    a number of rounds that grows with the logarithm of the component's size. The
    minima are aggregated before they are joined, and both sides of each join are
    stored tables, so a node with very many edges is split over tasks. Loops and
    edges with a NULL end are ignored.
    """
    links = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    current = store(links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")).distinct(), "edges")
    seen = _fingerprint(current)
    while seen[0]:
        both = current.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            current.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        least = store(both.groupBy("node").agg(F.min("other").alias("low"))
                      .select("node", F.least("node", "low").alias("low")), "least")
        large = store(current.select(F.col("lo").alias("node"), "hi").join(least, "node")
                      .select("hi", F.col("low").alias("lo")).distinct(), "large-star")
        least = store(large.groupBy("hi").agg(F.min("lo").alias("low")), "least")
        small = large.join(least, "hi").where(F.col("lo") != F.col("low")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        current = store(small.unionByName(least.select("hi", F.col("low").alias("lo"))).distinct(), "small-star")
        now = _fingerprint(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("label")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, attr: str) -> DataFrame:
    """Component label (the smallest node id) for every node of `nodes`.

    Two nodes are connected when `edges` gives them the same `attr` value, directly
    or through chains. Each node is linked to the smallest node of each of its values,
    which takes one aggregate and keeps the number of links that of the rows.
    """
    pairs = edges.select(node, attr).where(F.col(node).isNotNull() & F.col(attr).isNotNull()).distinct()
    pairs = store(pairs, "pairs")
    first = store(pairs.groupBy(attr).agg(F.min(node).alias("_first")), "first")
    found = components(pairs.join(first, attr).select(node, "_first"), node, "_first")
    return (nodes.select(node).distinct()
            .join(found.select(F.col("node").alias(node), "label"), node, "left")
            .select(node, F.coalesce("label", node).alias("label")))
