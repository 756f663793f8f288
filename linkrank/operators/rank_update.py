"""Ranks brought up to date from changes alone, by passing on what is still missing from them.

A rank is settled if it equals ``0.15 + 0.85 *`` the shares that it receives. The
difference is its rest. Pages with a notable rest add it to their rank and pass
0.85 of it on over their links, which leaves rests elsewhere. Only pages that a
change reaches are ever touched. Rests of at most ``0.15 * tolerance`` leave every
rank within ``tolerance`` of the fixed point, relative to the rank itself.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.pagerank import DAMPING, base_term, shuffle_partitions
from linkrank.session import stored

#: Rounds between two looks at whether any rest is left to pass on.
ROUNDS_PER_LOOK = 6


def rests_of_changes(ranks: DataFrame, before: DataFrame, after: DataFrame, vertices: DataFrame) -> DataFrame:
    """``title, rest`` after some pages' links changed.

    ``before`` and ``after`` are the weighted edges (``src, dst, weight``) of those
    pages only; ``ranks`` are settled for the old graph, ``vertices`` those of the new one.
    """
    moved = after.select("src", "dst", "weight").union(before.select("src", "dst", -F.col("weight")))
    flow = moved.join(ranks.withColumnRenamed("title", "src"), "src").select(
        F.col("dst").alias("title"), (F.col("rank") * F.col("weight") * DAMPING).alias("rest")
    )
    new = vertices.select("title").join(ranks, "title", "left_anti").select("title", F.lit(base_term(DAMPING)).alias("rest"))
    return flow.union(new).groupBy("title").agg(F.sum("rest").alias("rest"))


def settled_changes(edges: DataFrame, rests: DataFrame, tolerance: float) -> DataFrame:
    """``title, added``: by how much ranks change until all rests are negligible.

    Links are kept as one list for each page, placed and sorted by page. So a round reads
    the changes once and moves only what is passed on, and a chain of rounds stays a chain.
    """
    limit = base_term(DAMPING) * tolerance
    links = edges.select("src", "dst", "weight").repartition(shuffle_partitions(edges.sparkSession), "src").groupBy("src")
    links = links.agg(F.collect_list(F.struct("dst", "weight")).alias("links")).sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    links.count()  # the placing of a cached table is known once it is there
    changes = stored(rests.select("title", F.lit(0.0).alias("added"), "rest"), "rank-changes")
    notable = F.abs("rest") > limit

    def change(title: Column, added: Column, rest: Column) -> Column:
        return F.struct(title.alias("title"), added.alias("added"), rest.alias("rest"))

    kept = F.array(change(F.col("title"), F.col("added"), F.col("rest")))
    taken = F.array(change(F.col("title"), F.col("added") + F.col("rest"), F.lit(0.0)))
    passed = F.transform("links", lambda link: change(link.dst, F.lit(0.0), F.col("rest") * link.weight * DAMPING))
    after = F.when(notable & F.col("links").isNotNull(), F.concat(taken, passed)).when(notable, taken).otherwise(kept)
    while not changes.where(notable).isEmpty():
        for _ in range(ROUNDS_PER_LOOK):
            joined = changes.hint("shuffle_merge").join(links, F.col("title") == F.col("src"), "left")
            changes = joined.select(F.inline(after)).groupBy("title").agg(F.sum("added").alias("added"), F.sum("rest").alias("rest"))
        changes = stored(changes, "rank-changes")
    links.unpersist()
    return changes.select("title", "added")


def updated_ranks(ranks: DataFrame, changes: DataFrame, vertices: DataFrame) -> DataFrame:
    """``title, rank_before, rank`` of every vertex; ``rank_before`` is null for a new one."""
    before = ranks.select("title", F.col("rank").alias("rank_before"))
    none = F.lit(0.0)
    rank = F.coalesce("rank_before", none) + F.coalesce("added", none)
    joined = vertices.select("title").join(before, "title", "left").join(changes, "title", "left")
    return joined.select("title", "rank_before", rank.alias("rank"))
