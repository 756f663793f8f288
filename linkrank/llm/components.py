"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import written


def _nearest(pairs: DataFrame) -> DataFrame:
    """``node, near, least``: each neighbour of a node beside the least of the node and all its neighbours."""
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    return pairs.join(least, "node").select("node", "near", F.least("node", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node reachable from every node of ``a long, b long`` links.

    Alternates two steps until nothing moves: every larger neighbour of a node
    is tied to the least one, then every smaller neighbour is. The number of
    links never grows, and a node with very many links is first reduced to
    its minimum and then joined, so that it can be split over tasks. Links with
    a null end are ignored. Nodes without links are not listed.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(edges.select("b", "a"))
        larger = _nearest(both).where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        smaller = _nearest(larger.toDF("node", "near"))
        tied = smaller.select(F.col("near").alias("a"), F.col("least").alias("b")).union(smaller.select("node", "least"))
        edges = written(tied.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", "node"))
