"""Several snapshot instants in one pass.

Each revision is put down to the first instant at or after its time, so it is
shuffled once however many instants there are. The newest revision of a page in
each such slot then holds until the page's next slot with a revision. The
instants are parameters, validated on the driver before any job starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.timestamps import instant_literal, parse_cutoff


def instants_literal(points: Sequence[tuple[int, str]]) -> Column:
    """Array literal of ``struct(point_id int, cutoff_ts timestamp)`` from validated cutoff texts."""
    items = [
        F.struct(F.lit(int(pid)).cast("int").alias("point_id"), instant_literal(parse_cutoff(text)).alias("cutoff_ts"))
        for pid, text in points
    ]
    return F.array(*items)


def in_time_order(points: Sequence[tuple[int, str]]) -> list[tuple[int, str]]:
    return sorted(points, key=lambda point: parse_cutoff(point[1]))


def page_states(revs: DataFrame, points: Sequence[tuple[int, str]]) -> DataFrame:
    """Each page's newest revision over a run of instants: ``title, rev_id, ts, links, since, until``.

    ``since`` (included) and ``until`` (excluded) are positions among the instants in time order.
    """
    instants = instants_literal(in_time_order(points))
    slot = F.when(F.col("ts").isNull(), 0).otherwise(F.size(F.filter(instants, lambda p: p.cutoff_ts < F.col("ts"))))
    # Revisions after the last instant drop out at the end, by their empty run. A condition on their
    # slot would be moved down to the parser, and each time would be parsed again for every instant.
    best = F.max(F.struct("ts", "rev_id", "links")).alias("_w")
    winners = revs.withColumn("since", slot).groupBy("title", "since").agg(best)
    # A title has at most one winner for each instant, so this window stays small.
    following = F.lead("since", 1, len(points)).over(Window.partitionBy("title").orderBy("since"))
    runs = winners.withColumn("until", following).where(F.col("until") > F.col("since"))
    return runs.select("title", "_w.rev_id", "_w.ts", "_w.links", "since", "until")


def snapshots_at(revs: DataFrame, points: Sequence[tuple[int, str]]) -> DataFrame:
    """Default-profile snapshots ``point_id, title, rev_id, ts, links`` for every instant."""
    return at_instants(page_states(revs, points), points)


def at_instants(states: DataFrame, points: Sequence[tuple[int, str]]) -> DataFrame:
    """One row ``point_id, title, rev_id, ts, links`` for each instant that a page's state holds at."""
    instants = instants_literal(in_time_order(points))
    held = F.slice(instants, F.col("since") + 1, F.col("until") - F.col("since"))
    return states.withColumn("_point", F.explode(held)).select("_point.point_id", "title", "rev_id", "ts", "links")


def points_table(revs: DataFrame, points: Sequence[tuple[int, str]]) -> DataFrame:
    """``point_id, cutoff_ts`` rows of the instants (a tiny parameter table)."""
    return revs.sparkSession.range(1).select(F.explode(instants_literal(points)).alias("p")).select("p.point_id", "p.cutoff_ts")
