"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b); the component is its smallest node.

    Each pass first links a node's larger neighbours to its smallest one, then
    its smaller neighbours, until every component is a star. Passes grow with
    the logarithm of the longest chain. The minimum per node is saved before it
    is joined, so adaptive execution can split the edges of a hot node. Self-links
    and links with a null end are ignored; no links give an empty result.
    """
    edges = cut_lineage(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links")
    state = _state(edges)
    while state[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = cut_lineage(both.groupBy("node").agg(F.min("other").alias("least")), "least")
        large = both.join(least, "node").where("other > node").select(
            F.col("other").alias("high"), F.least("node", "least").alias("low"))
        edges = cut_lineage(large.distinct(), "links")
        least = cut_lineage(edges.groupBy("high").agg(F.min("low").alias("least")), "least")
        small = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = cut_lineage(small.union(least.select("high", F.col("least").alias("low"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
