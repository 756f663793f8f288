"""Jobs over link history and over several snapshot instants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_cutoff
from linkrank.operators import graph as G
from linkrank.operators import history as H
from linkrank.operators import revisions as R
from linkrank.operators import snapshots as S
from linkrank.operators.pagerank import reliable_checkpoint
from linkrank.operators.snapshot_ranks import ranks_at_instants
from linkrank.plans.common import DEFAULT_ROUNDS, valid_log
from linkrank.session import stored
from linkrank.sources.tables import snapshot_points

EARLIER_POINT = 5
LATER_POINT = 7


def _timed_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    revs = valid_log(spark, data_dir, keep_record=True).where(F.col("ts").isNotNull())
    return R.distinct_records(revs).select("title", "rev_id", "ts", "links")


def revision_link_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct timed revision: links added and removed relative to the page's previous revision."""
    return H.revision_diffs(_timed_distinct(spark, data_dir))


def restored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions that undo others by putting a page's links back to an earlier state."""
    return H.restored_states(_timed_distinct(spark, data_dir))


def link_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal validity periods of every link over the whole log."""
    return H.link_intervals(valid_log(spark, data_dir).where(F.col("ts").isNotNull()))


def _points(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> list[tuple[int, str]]:
    """Snapshot instants from the parameter table, validated before any other job."""
    table = snapshot_points(spark, data_dir)
    if ids is not None:
        table = table.where(F.col("point_id").isin(ids))
    rows = table.select("point_id", "cutoff").collect()
    points = sorted((int(r["point_id"]), r["cutoff"]) for r in rows)
    for _, text in points:
        parse_cutoff(text)
    if ids is not None and sorted(p for p, _ in points) != sorted(ids):
        raise ValueError(f"snapshot points {ids} not all present")
    return points


def _snapshots(spark: SparkSession, data_dir: str, points: list[tuple[int, str]]) -> DataFrame:
    return reliable_checkpoint(S.snapshots_at(valid_log(spark, data_dir), points))


def _states(spark: SparkSession, data_dir: str, points: list[tuple[int, str]]) -> DataFrame:
    return stored(S.page_states(valid_log(spark, data_dir), points), "page-states")


def _ranks_by_point(spark: SparkSession, data_dir: str, points, rounds: int) -> DataFrame:
    return ranks_at_instants(_states(spark, data_dir, points), points, rounds)


def graph_sizes_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, vertices and edges of the default-profile graph at every snapshot instant."""
    points = _points(spark, data_dir)
    snaps = _snapshots(spark, data_dir, points)
    edges = G.link_edges(snaps, ["point_id"])
    vertices = G.graph_vertices(snaps, edges, ["point_id"])
    counts = [
        snaps.groupBy("point_id").agg(F.count(F.lit(1)).alias("pages")),
        vertices.groupBy("point_id").agg(F.count(F.lit(1)).alias("vertices")),
        edges.groupBy("point_id").agg(F.count(F.lit(1)).alias("edges")),
    ]
    out = S.points_table(snaps, points)
    for c in counts:
        out = out.join(c, "point_id", "left")
    return out.select(
        "point_id",
        "cutoff_ts",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pages", "vertices", "edges")],
    )


def rank_history_by_snapshot(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Default-profile ranks at every snapshot instant, all ranked together in one loop."""
    return _ranks_by_point(spark, data_dir, _points(spark, data_dir), rounds).select("point_id", "title", "rank")


def rank_history_links(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Rank and link list of every page at every snapshot instant, to follow pages from snapshot to snapshot."""
    points = _points(spark, data_dir)
    states = _states(spark, data_dir, points)
    ranks = ranks_at_instants(states, points, rounds)
    snaps = S.at_instants(states, points)
    linked = ranks.join(G.adjacency(snaps, ["point_id"]), ["point_id", "title"], "left")
    links = F.coalesce("links", F.array().cast("array<string>")).alias("links")
    return linked.join(S.points_table(snaps, points), "point_id").select("point_id", "cutoff_ts", "title", "rank", links)


def link_changes_between_snapshots(
    spark: SparkSession, data_dir: str, earlier: int = EARLIER_POINT, later: int = LATER_POINT
) -> DataFrame:
    """Links present in exactly one of two snapshots: ``added`` (only later) or ``removed`` (only earlier)."""
    points = _points(spark, data_dir, [earlier, later])
    edges = G.link_edges(_snapshots(spark, data_dir, points), ["point_id"])
    presence = edges.groupBy("src", "dst").agg(
        F.max(F.col("point_id") == earlier).alias("before"), F.max(F.col("point_id") == later).alias("after")
    )
    return presence.where(F.col("before") != F.col("after")).select(
        "src", "dst", F.when(F.col("after"), "added").otherwise("removed").alias("change")
    )


def rank_changes_between_snapshots(
    spark: SparkSession, data_dir: str, earlier: int = EARLIER_POINT, later: int = LATER_POINT, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """How each vertex's rank moved between two snapshot instants (NULL where absent)."""
    points = _points(spark, data_dir, [earlier, later])
    ranks = _ranks_by_point(spark, data_dir, points, rounds)
    moved = ranks.groupBy("title").agg(
        F.max(F.when(F.col("point_id") == earlier, F.col("rank"))).alias("rank_before"),
        F.max(F.when(F.col("point_id") == later, F.col("rank"))).alias("rank_after"),
    )
    return moved.select("title", "rank_before", "rank_after", (F.col("rank_after") - F.col("rank_before")).alias("change"))
