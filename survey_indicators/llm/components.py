"""Connected components of a large graph, by alternating star operations on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_indicators.llm.common import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Link every neighbour in ``edges`` (node, other) of a node to the node's least one.

    A hub's neighbours are never gathered: their minimum is a partial aggregate, and the join
    back has one row per node on one side, so Spark can split a hub's rows.
    """
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the least node it is linked to.

    Each round moves links towards the least node of a component, and rounds end when the
    links stay the same. Every round starts from the written links of the one before.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _to_least(large)
        links = stored(small.select(F.col("other").alias("node"), F.col("least").alias("other"))
                       .unionByName(small.select("node", F.col("least").alias("other"))).where("node != other").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            nodes = links.select("node", F.col("other").alias("component"))
            return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
        before = now
