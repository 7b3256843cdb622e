"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph: ``node``, ``component`` (its smallest node).

    ``edges`` has columns ``a`` and ``b`` of one orderable type; edges with a
    null end, loops and repeats change nothing, and no edges give no rows.

    Each pass links the larger neighbours of a node to the smallest node it
    knows, then the smaller ones likewise (large-star and small-star), so every
    component shrinks to a star within a logarithmic number of passes. Minima
    are combined before the shuffle; a hub's edges meet its single minimum in a
    join whose skewed side Spark splits. Edges stay in the cluster throughout.
    """
    links = cut(
        edges.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    known = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = (
            both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = cut(
            small.select("a", F.col("low").alias("b"))
            .unionByName(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
        # Stars that no pass changes any more: same edges, hence same count and checksum.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == known:
            break
        known = state
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
