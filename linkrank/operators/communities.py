"""Communities of pages that link to each other more than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import both_ways
from linkrank.operators.structure import spread_least
from linkrank.session import stored

#: Rounds in which nodes may change their community before communities are merged into nodes.
MOST_ROUNDS = 12
#: Share of nodes that must move in two rounds for more to be worthwhile.
MOVING = 0.01
#: Gains below this are rounding errors.
LEAST_GAIN = 1e-9


def _settle(graph: DataFrame, state: DataFrame, total: float) -> DataFrame:
    """``node, community``: every node in the community, among those of its neighbours, where it adds most to the quality.

    ``graph`` lists weighted links both ways, ``state`` has ``node, community,
    ends``. All nodes see the same communities in a round, so only one half of them
    may move, then the other; else neighbours would keep swapping places. Each
    pair of rounds draws new halves.
    """
    between = graph.where("src <> dst")
    nodes, moved = state.count(), 0
    for number in range(MOST_ROUNDS):
        sizes = state.groupBy("community").agg(F.sum("ends").alias("all_ends"))
        links = between.join(state.select(F.col("node").alias("dst"), "community"), "dst").select(
            F.col("src").alias("node"), "community", "weight"
        )
        links = links.union(state.select("node", "community", F.lit(0.0)))
        links = links.groupBy("node", "community").agg(F.sum("weight").alias("weight"))
        offers = links.join(sizes, "community").join(state.select("node", F.col("community").alias("own"), "ends"), "node")
        stays = F.col("community") == F.col("own")
        others = F.col("all_ends") - F.when(stays, F.col("ends")).otherwise(0.0)
        offers = offers.withColumn("gain", F.col("weight") - F.col("ends") * others / total)
        best = offers.groupBy("node").agg(
            F.max(F.struct("gain", (-F.col("community")).alias("minus"))).alias("best"),
            F.max(F.when(stays, F.col("gain"))).alias("now"),
            F.min("own").alias("own"),
            F.min("ends").alias("ends"),
        )
        moves = (F.pmod(F.xxhash64("node", F.lit(number // 2)), F.lit(2)) == number % 2) & (F.col("best.gain") > F.col("now") + LEAST_GAIN)
        state = stored(
            best.select("node", F.when(moves, -F.col("best.minus")).otherwise(F.col("own")).alias("community"), "ends", moves.alias("moved")),
            "communities",
        )
        moved += state.where("moved").count()
        state = state.drop("moved")
        if number % 2:
            if moved <= MOVING * nodes:
                break
            moved = 0
    return state.select("node", "community")


def page_communities(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``title, community, size``: a split of all pages that makes links within communities much more frequent than chance.

    Pages move to the neighbouring community that gains most, communities are
    then merged into nodes of a smaller graph, and so on until nothing merges
    (the Louvain method, with many nodes at once). In the end single pages may move
    once more, and a community whose pages aren't connected by links among
    themselves falls apart into those that are. ``community`` is its least title; a
    page without neighbours is alone.
    """
    pages = stored(vertices.select("title", F.monotonically_increasing_id().alias("node")), "numbered-pages")
    links = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where("a <> b").distinct()
    numbers = [pages.select(F.col("title").alias(end), F.col("node").alias(f"of_{end}")) for end in ("a", "b")]
    numbered = links.join(numbers[0], "a").join(numbers[1], "b")
    first = stored(numbered.select(both_ways("of_a", "of_b"), F.lit(1.0).alias("weight")), "page-links")
    total = float(first.count())

    def alone(graph: DataFrame) -> DataFrame:
        return graph.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("ends")).select("node", F.col("node").alias("community"), "ends")

    graph = first
    ends = stored(alone(graph), "ends")
    members, nodes = ends.select("node", "community"), ends.count()
    while nodes:
        found = _settle(graph, stored(alone(graph), "communities"), total)
        members = stored(
            members.join(found.toDF("community", "next"), "community").select("node", F.col("next").alias("community")), "members"
        )
        ways = [found.select(F.col("node").alias(end), F.col("community").alias(f"new_{end}")) for end in ("src", "dst")]
        graph = graph.join(ways[0], "src").join(ways[1], "dst").groupBy(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
        graph = stored(graph.agg(F.sum("weight").alias("weight")), "community-links")
        left = graph.select("src").distinct().count()
        if left == nodes:
            break
        nodes = left
    members = _settle(first, ends.select("node", "ends").join(members, "node").select("node", "community", "ends"), total)
    named = stored(pages.join(members, "node").select("title", "community"), "named-members")
    ways = [named.select(F.col("title").alias(end), F.col("community").alias(f"new_{end}")) for end in ("a", "b")]
    inside = links.join(ways[0], "a").join(ways[1], "b").where("new_a = new_b")
    least = spread_least(vertices.select("title", F.col("title").alias("label")), stored(inside.select(both_ways("a", "b")), "inner-links"))
    sizes = least.groupBy("label").agg(F.count("*").alias("size"))
    return least.join(sizes, "label").select("title", F.col("label").alias("community"), "size")
