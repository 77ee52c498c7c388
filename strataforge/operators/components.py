"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataforge.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of `links` (columns a, b) that is not the smallest of
    its component to that smallest node: columns node, component.

    Each round links the neighbours of a node to its smallest neighbour,
    first the larger ones and then the smaller ones (Kiveris et al. 2014),
    until nothing changes. A node with very many links is combined map-side
    and joined as a skewed key; nothing is collected but two numbers a round.
    Nulls and self-links are ignored; an empty table gives an empty one.
    """
    edges = cut_lineage(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        low = both.groupBy("node").agg(F.min("component").alias("m"))
        large = (
            both.where("component > node").join(low, "node")
            .select(F.col("component").alias("node"), F.least("node", "m").alias("component")).distinct()
        )
        low = large.groupBy("node").agg(F.min("component").alias("m"))
        small = (
            large.join(low, "node")
            .select(F.explode(F.array(F.struct("node", "m"), F.struct(F.col("component").alias("node"), "m"))).alias("e"))
            .select(F.col("e.node").alias("node"), F.col("e.m").alias("component"))
            .where("node != component").distinct()
        )
        edges = cut_lineage(small)
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first()
    return tuple(row)
