"""PageRank at several snapshot instants in one loop.

A page's links are kept once for the whole run of instants that its state holds at, between page
numbers instead of titles. A row carries one value for each instant, so a round goes through what
changed from instant to instant, not through a whole graph for each. Every link starts at a page of
the graph, so the pages themselves are needed only after the last round.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.pagerank import DAMPING, base_term, check_rounds, reliable_checkpoint, shuffle_partitions
from linkrank.operators.snapshots import in_time_order
from linkrank.session import stored

#: Instants ranked in one loop; more are ranked in several, so that rows stay narrow.
INSTANTS_AT_ONCE = 16


def ranks_at_instants(states: DataFrame, points: Sequence[tuple[int, str]], rounds: int) -> DataFrame:
    """Default-profile ranks ``point_id, title, rank`` at every instant, from stored page states.

    ``states`` are those of ``snapshots.page_states``.
    """
    check_rounds(rounds)
    others = F.array_distinct(F.array_remove("links", F.col("title")))
    own = states.select("title", "since", "until", others.alias("links"))
    titles = own.select("title", "since").unionByName(
        own.select(F.explode("links").alias("title"), F.lit(None).cast("int").alias("since"))
    )
    first_seen = titles.groupBy("title").agg(F.min("since").alias("since"))
    pages = stored(first_seen.withColumn("page", F.monotonically_increasing_id()), "pages")
    number = pages.select("title", "page")
    out_links = own.join(number.withColumnRenamed("page", "src"), "title").select(
        "src", "since", "until", (F.lit(1.0) / F.size("links")).alias("weight"), F.explode("links").alias("title")
    )
    links = (
        out_links.join(number.withColumnRenamed("page", "dst"), "title")
        .select("src", "dst", "since", "until", "weight")
        .repartition(shuffle_partitions(states.sparkSession), "src")
        .sortWithinPartitions("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    links.count()  # the planner knows a cached table's partitioning only once it exists
    ordered = [point_id for point_id, _ in in_time_order(points)]
    parts = []
    for start in range(0, len(ordered), INSTANTS_AT_ONCE):
        block = range(start, min(start + INSTANTS_AT_ONCE, len(ordered)))
        totals = _received(links, block, rounds)
        ranks = F.array(
            *(
                F.struct(
                    F.lit(ordered[i]).cast("int").alias("point_id"),
                    F.when(
                        (F.col("since") <= i) | F.col(f"_{i}").isNotNull(), _rank(i) if rounds else F.lit(1.0)
                    ).alias("rank"),
                )
                for i in block
            )
        )
        ranked = pages.join(totals, pages.page == totals.dst, "left").select("title", F.inline(ranks))
        parts.append(ranked.where(F.col("rank").isNotNull()).select("point_id", "title", "rank"))
    links.unpersist()
    return reduce(DataFrame.unionByName, parts)


def _rank(i: int) -> Column:
    """A page's rank at instant ``i`` from the shares it received there (NULL: none)."""
    base = F.lit(base_term(DAMPING))
    return F.coalesce(base + F.lit(DAMPING) * F.col(f"_{i}"), base)


def _received(links: DataFrame, block: range, rounds: int, checkpoint_every: int = 5) -> DataFrame:
    """``dst, _i ...``: the shares that reach each page in the last round, summed for each instant ``i`` of a block.

    NULL where no link to the page holds. Zero rounds give the shares of the first, to tell which pages are linked.
    """
    holding = links.where((F.col("since") < block.stop) & (F.col("until") > block.start))
    totals = None
    for done in range(1, max(rounds, 1) + 1):
        if totals is None:
            giving, held = holding, [F.lit(1.0) for _ in block]
        else:
            ranks = totals.withColumnRenamed("dst", "src").hint("shuffle_merge")
            giving, held = holding.join(ranks, "src", "left"), [_rank(i) for i in block]
        shares = (
            F.sum(F.when((F.col("since") <= i) & (F.col("until") > i), rank * F.col("weight"))).alias(f"_{i}")
            for i, rank in zip(block, held)
        )
        totals = giving.groupBy("dst").agg(*shares)
        if done % checkpoint_every == 0 or done >= rounds:
            totals = reliable_checkpoint(totals)
    return totals
