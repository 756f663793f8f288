"""Iterative PageRank on an edge table, as written in the original PageRank paper.

``new(u) = (1 - d) + d * sum over edges (v, u) of old(v) * weight(v, u)``

with ``d = 0.85`` and every vertex starting at 1.0. ``weight`` is the share of
the source's rank an edge carries (``1 / out_degree`` for a simple graph,
``k / out_degree`` for a link repeated ``k`` times). Rank held by a vertex
without out-edges is lost, and rank sent to a target that is not a vertex is
lost; totals are never renormalised.

Execution plan per round, designed to keep the large edge table in place:

* edges are hash-partitioned and sorted by ``src`` once and cached; ranks and vertices are
  hash-partitioned by ``title`` with the same partition count, so joining
  ranks onto edges is a co-partitioned join that moves no edge rows;
* shares are summed by ``dst`` with a partial (map-side) aggregation, so a
  popular target costs one partial sum per task, not one row per link;
* the sums are left-joined onto the vertices, which keeps pages nobody links to
  (they get exactly ``1 - d``).

Both joins are hinted as merge joins: their inputs are already co-partitioned,
so they need no exchange, and the ranks (which grow with the graph) are never
broadcast. A chain of rounds then costs exactly one shuffle per round.

Lineage is cut with reliable checkpoints every few rounds (or by a caller's
written table), so the plan stays small for any number of rounds and a lost
executor never forces recomputation from round one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

DAMPING = 0.85


def base_term(damping: float) -> float:
    """``1 - damping`` computed in decimal, so 0.85 gives exactly 0.15."""
    return float(Decimal(1) - Decimal(repr(float(damping))))


def check_rounds(rounds: int) -> int:
    if isinstance(rounds, bool) or not isinstance(rounds, int):
        raise TypeError(f"round count must be an integer, got {rounds!r}")
    if rounds < 0:
        raise ValueError(f"round count must not be negative, got {rounds}")
    return rounds


def shuffle_partitions(spark) -> int:
    """Partition count of the cached graph: ``spark.sql.shuffle.partitions``.

    The per-round aggregation by destination shuffles into that many
    partitions; caching vertices and edges with the same count is what lets the
    joins of every round run without moving the cached tables. Size the setting
    to the edge table as for any shuffle.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class RankGraph:
    """Vertices and weighted edges prepared (partitioned and cached) for repeated rounds."""

    def __init__(
        self,
        vertices: DataFrame,
        edges: DataFrame,
        keys: Sequence[str] = (),
    ):
        self.keys = list(keys)
        n = shuffle_partitions(edges.sparkSession)
        self.partitions = n
        self.vertices = (
            vertices.select(*self.keys, "title")
            .repartition(n, *self.keys, "title")
            .sortWithinPartitions(*self.keys, "title")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self.edges = (
            edges.select(*self.keys, "src", "dst", F.col("weight").cast("double").alias("weight"))
            .repartition(n, *self.keys, "src")
            .sortWithinPartitions(*self.keys, "src")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        # Materialise both caches now: the planner only knows a cached table's
        # partitioning once it has been computed, and rounds planned before that
        # would re-shuffle the graph instead of joining it in place.
        self.vertices.count()
        self.edges.count()

    def release(self) -> None:
        self.vertices.unpersist()
        self.edges.unpersist()

    def initial(self, start: float = 1.0) -> DataFrame:
        return self.vertices.withColumn("rank", F.lit(float(start)))

    def contributions(self, ranks: DataFrame) -> DataFrame:
        """Per-edge shares ``rank(src) * weight``."""
        src_ranks = ranks.select(*self.keys, F.col("title").alias("src"), "rank").hint("shuffle_merge")
        return self.edges.join(src_ranks, [*self.keys, "src"]).select(
            *self.keys, "src", "dst", (F.col("rank") * F.col("weight")).alias("share")
        )

    def step(self, ranks: DataFrame, damping: float = DAMPING, source: str | None = None) -> DataFrame:
        """One synchronous round; with a ``source``, only that page gets the base share."""
        base = F.lit(base_term(damping))
        if source is not None:
            base = F.when(F.col("title") == source, base).otherwise(0.0)
        sums = (
            self.contributions(ranks)
            .groupBy(*self.keys, "dst")
            .agg(F.sum("share").alias("total"))
            .withColumnRenamed("dst", "title")
            .hint("shuffle_merge")
        )
        return self.vertices.join(sums, [*self.keys, "title"], "left").select(
            *self.keys,
            "title",
            (base + F.lit(float(damping)) * F.coalesce(F.col("total"), F.lit(0.0))).alias("rank"),
        )

    def initial_from(self, source: str) -> DataFrame:
        """1.0 for the ``source`` page, 0 for all others."""
        return self.vertices.withColumn("rank", F.when(F.col("title") == source, 1.0).otherwise(0.0))

    def dangling(self) -> DataFrame:
        """Vertices without out-edges."""
        sources = self.edges.select(*self.keys, F.col("src").alias("title"))
        return self.vertices.join(sources, [*self.keys, "title"], "left_anti")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise to the session's checkpoint folder and cut the lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def iterate_ranks(
    graph: RankGraph,
    rounds: int,
    damping: float = DAMPING,
    initial: DataFrame | None = None,
    checkpoint_every: int = 5,
    materialize: Callable[[int, DataFrame], DataFrame] | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(r, ranks after r rounds)`` for r = 0 .. rounds.

    ``materialize(r, ranks)`` (if given) is called after every round and returns
    the table to continue from, for example ranks written as saved state and read
    back. Otherwise ranks are checkpointed every ``checkpoint_every`` rounds and
    after the last one.
    """
    check_rounds(rounds)
    ranks = initial.select(*graph.keys, "title", F.col("rank").cast("double")) if initial is not None else graph.initial()
    if materialize is not None:
        ranks = materialize(0, ranks)
    yield 0, ranks
    for r in range(1, rounds + 1):
        ranks = graph.step(ranks, damping)
        if materialize is not None:
            ranks = materialize(r, ranks)
        elif r == rounds or (checkpoint_every and r % checkpoint_every == 0):
            ranks = reliable_checkpoint(ranks)
        yield r, ranks


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    rounds: int,
    damping: float = DAMPING,
    initial: DataFrame | None = None,
    keys: Sequence[str] = (),
    checkpoint_every: int = 5,
) -> DataFrame:
    """Ranks after ``rounds`` synchronous rounds: ``keys..., title, rank``.

    ``vertices``: ``keys..., title``; ``edges``: ``keys..., src, dst, weight``.
    ``initial`` (``keys..., title, rank``) replaces the start value 1.0, for
    resuming from saved state. Zero rounds return the initial ranks.
    """
    check_rounds(rounds)
    graph = RankGraph(vertices, edges, keys)
    ranks = None
    for _, ranks in iterate_ranks(graph, rounds, damping, initial, checkpoint_every):
        pass
    if rounds == 0:
        ranks = reliable_checkpoint(ranks)
    graph.release()
    return ranks


def pagerank_from(vertices: DataFrame, edges: DataFrame, source: str, rounds: int, checkpoint_every: int = 5) -> DataFrame:
    """``title, rank``: the part of every page's rank after ``rounds`` rounds that stems from the page ``source``.

    Rounds are linear, so these parts add up to the whole rank over all sources.
    """
    check_rounds(rounds)
    graph = RankGraph(vertices, edges)
    ranks = graph.initial_from(source)
    for done in range(1, rounds + 1):
        ranks = graph.step(ranks, source=source)
        if done % checkpoint_every == 0 and done < rounds:
            ranks = reliable_checkpoint(ranks)
    ranks = reliable_checkpoint(ranks)
    graph.release()
    return ranks


def ranks_until_converged(
    vertices: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-9,
    damping: float = DAMPING,
    max_rounds: int = 100_000,
) -> tuple[DataFrame, int]:
    """Repeat rounds until the largest absolute change of any vertex is below ``tolerance``.

    Returns the final ranks and the number of rounds performed. Each round's
    ranks are checkpointed, so every round starts from materialised ranks with
    no lineage behind them, and the change is measured by a co-partitioned join
    of consecutive rounds. ``max_rounds`` only guards against a non-contracting
    damping factor; it raises rather than returning unconverged ranks.
    """
    graph = RankGraph(vertices, edges)
    ranks = reliable_checkpoint(graph.initial())
    rounds = 0
    while True:
        rounds += 1
        if rounds > max_rounds:
            graph.release()
            raise RuntimeError(f"ranks did not converge within {max_rounds} rounds")
        new = reliable_checkpoint(graph.step(ranks, damping))
        change = (
            new.join(ranks.withColumnRenamed("rank", "old"), "title")
            .agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("change"))
            .collect()[0]["change"]
        )
        ranks = new
        if change is None or change < tolerance:
            break
    graph.release()
    return ranks, rounds


def rank_mass_by_round(vertices: DataFrame, edges: DataFrame, rounds: int, damping: float = DAMPING) -> DataFrame:
    """Per round: total rank, and rank lost through vertices without out-edges in that round."""
    graph = RankGraph(vertices, edges)
    dangling = reliable_checkpoint(graph.dangling())
    rows = []
    previous = None
    for r, ranks in iterate_ranks(graph, rounds, damping, checkpoint_every=1):
        if r == 0:
            ranks = reliable_checkpoint(ranks)
        parts = ranks.select(F.col("rank").alias("held"), F.lit(None).cast("double").alias("lost_part"))
        if previous is not None:
            lost_rows = previous.join(dangling, "title", "left_semi").select(
                F.lit(None).cast("double").alias("held"), F.col("rank").alias("lost_part")
            )
            parts = parts.unionByName(lost_rows)
            lost = F.coalesce(F.sum("lost_part"), F.lit(0.0))
        else:
            lost = F.lit(None).cast("double")
        rows.append(
            parts.agg(F.sum("held").alias("total_rank"), lost.alias("lost")).select(
                F.lit(r).alias("round"), "total_rank", "lost"
            )
        )
        previous = ranks
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out
