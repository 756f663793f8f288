"""Link history: what each revision changed, and when each link was valid.

Both need each page's revisions in time order. A page with a very long
history (one page may own a large share of the log) is never handled by one
task: neighbour rows are found with the range-partitioned
:func:`~linkrank.operators.ordering.previous_values`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.text import distinct_out_links
from linkrank.operators.ordering import previous_values, with_positions_in_groups


def _empty():
    return F.array().cast("array<string>")


def revision_diffs(revs: DataFrame) -> DataFrame:
    """Per revision (``title, rev_id, ts, links``): links added and removed since the page's previous revision.

    Order within a page: ts, then rev_id (NULL lowest), then links. The first
    revision compares with an empty list.
    """
    own = revs.withColumn("_links", distinct_out_links(F.col("links"), F.col("title")))
    order = [F.col("ts").asc(), F.col("rev_id").asc_nulls_first(), F.col("links").asc()]
    linked = previous_values(own, ["title"], order, ["_links"])
    prev = F.coalesce(F.col("prev__links"), _empty())
    return linked.select(
        "title",
        "rev_id",
        "ts",
        F.array_except(F.col("_links"), prev).alias("added"),
        F.array_except(prev, F.col("_links")).alias("removed"),
    )


def restored_states(revs: DataFrame) -> DataFrame:
    """Revisions that put a page's set of links back to what it was before, and the revision they go back to.

    The order within a page is that of :func:`revision_diffs`. ``undone`` counts the
    revisions in between. Any earlier revision counts, however old.
    """
    # Links hold no spaces, so joined by spaces they name their set.
    state = F.sha2(F.array_join(distinct_out_links(F.col("links"), F.col("title")), " "), 256)
    order = [F.col("ts").asc(), F.col("rev_id").asc_nulls_first(), F.col("links").asc()]
    placed = with_positions_in_groups(revs.withColumn("_state", state), "title", order, "_place").drop("links")
    placed = previous_values(placed, ["title"], [F.col("_place")], ["_state"])
    placed = previous_values(placed, ["title", "_state"], [F.col("_place")], ["rev_id", "ts", "_place"], prefix="restored_")
    back = placed.where(F.col("restored_exists") & (F.col("prev__state") != F.col("_state")))
    undone = F.col("_place") - F.col("restored__place") - 1
    return back.select("title", "rev_id", "ts", "restored_rev_id", "restored_ts", undone.alias("undone"))


def link_intervals(revs: DataFrame) -> DataFrame:
    """Maximal validity periods ``src, dst, valid_from, valid_to`` of every link.

    At an instant a page's links are those of its last revision (same order as
    :func:`revision_diffs`) at or before it; revisions sharing a time collapse to
    the last one, so every period has positive length. ``valid_to`` is NULL for
    a link still present at the end of the log.
    """
    states = revs.groupBy("title", "ts").agg(F.max(F.struct("rev_id", "links")).alias("_s")).select(
        "title", "ts", distinct_out_links(F.col("_s.links"), F.col("title")).alias("_links")
    )
    linked = previous_values(states, ["title"], [F.col("ts").asc()], ["_links"])
    prev = F.coalesce(F.col("prev__links"), _empty())
    changes = F.concat(
        F.transform(F.array_except("_links", prev), lambda link: F.struct(link.alias("dst"), F.lit(True).alias("is_add"))),
        F.transform(F.array_except(prev, "_links"), lambda link: F.struct(link.alias("dst"), F.lit(False).alias("is_add"))),
    )
    events = linked.select(F.col("title").alias("src"), "ts", F.inline(changes))
    # These rows are small, and a long history is spread over all links that the page ever had.
    paired = events.withColumn("valid_to", F.lead("ts").over(Window.partitionBy("src", "dst").orderBy("ts")))
    return paired.where("is_add").select("src", "dst", F.col("ts").alias("valid_from"), "valid_to")
