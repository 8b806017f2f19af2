"""Connected components of a graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Nodes are 64-bit integers. Each step joins larger neighbours to the smallest one they
    know (large star), then a node's smaller neighbours to the smallest of them (small star),
    until every component is a star around its smallest node. That takes few steps, about
    the logarithm of the longest chain. A step is two keyed aggregations and joins, so the
    neighbours of one node are never gathered in a row. Links from a node to itself and
    links with a null end are ignored. No links give no rows.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    known = _summary(edges)
    while known[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(lowest).distinct().checkpoint()
        before, known = known, _summary(edges)
        if known == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _summary(edges: DataFrame) -> tuple[int, int | None]:
    """Tells whether two sets of edges are the same."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
