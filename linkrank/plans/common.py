"""Shared building blocks of the jobs: parameters, the parsed log and the two graph profiles.

Profiles of the link graph at an instant ``C``:

* ``all`` (default): each title's newest revision at or before ``C`` (one
  winner on ties); vertices are those titles plus every link target; edges are
  the distinct non-self links; unreadable times count as oldest.
* ``existing``: only revisions with a readable time at or before ``C``; all
  revisions tied for a title's newest time contribute links (set union);
  vertices are those titles only, and rank sent to other titles is lost.
* ``multigraph``: ``existing`` with every link occurrence kept, self-links
  included, so a page passes rank once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import instant_literal, parse_cutoff
from linkrank.operators import graph as G
from linkrank.operators import revisions as R
from linkrank.operators.pagerank import reliable_checkpoint
from linkrank.sources.tables import revision_log

DEFAULT_CUTOFF = "2006-07-01T00:00:00Z"
DEFAULT_ROUNDS = 10
#: Page on which readers enter the wiki.
PORTAL_PAGE = "Aldermere_Portal"


def cutoff_literal(cutoff: str) -> Column:
    """Validate the cutoff text on the driver (``ValueError`` if unreadable) and return a literal."""
    return instant_literal(parse_cutoff(cutoff))


def parsed_log(spark: SparkSession, data_dir: str, keep_record: bool = False) -> DataFrame:
    return R.parse_revisions(revision_log(spark, data_dir), keep_record=keep_record)


def valid_log(spark: SparkSession, data_dir: str, keep_record: bool = False) -> DataFrame:
    return R.valid_revisions(parsed_log(spark, data_dir, keep_record=keep_record), keep_record=keep_record)


def snapshot_at(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Default-profile snapshot ``title, rev_id, ts, links``, materialised once per job."""
    return snapshot_of(revision_log(spark, data_dir), cutoff)


def snapshot_of(records: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Default-profile snapshot of raw ``record`` rows at ``cutoff``, materialised once."""
    at = cutoff_literal(cutoff)
    valid = R.valid_revisions(R.parse_revisions(records))
    return reliable_checkpoint(R.latest_revision(valid, at))


def default_graph(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vertices(title, has_revision), weighted edges(src, dst, weight))`` of a snapshot."""
    edges = G.weighted_edges(snapshot)
    vertices = G.graph_vertices(snapshot, edges)
    return vertices, edges


def existing_graph_of(records: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Second-profile ``(vertices(title), weighted edges)`` with tied newest revisions merged."""
    at = cutoff_literal(cutoff)
    valid = R.valid_revisions(R.parse_revisions(records, keep_record=True), keep_record=True, unreadable_time="drop")
    merged = reliable_checkpoint(R.latest_revision_merged(valid, at))
    return merged.select("title"), G.weighted_edges(merged)


def multigraph_of(records: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Second-profile graph keeping every link occurrence: ``weight = occurrences / total occurrences``."""
    at = cutoff_literal(cutoff)
    valid = R.valid_revisions(R.parse_revisions(records, keep_record=True), keep_record=True, unreadable_time="drop")
    tied = reliable_checkpoint(R.tied_newest(valid.where(F.col("ts") <= at), "links"))
    vertices = tied.select("title")
    occurrences = R.link_occurrences(tied)
    totals = occurrences.groupBy("title").agg(F.sum("occurrences").alias("_total"))
    edges = occurrences.join(totals, "title").select(
        F.col("title").alias("src"), "dst", (F.col("occurrences") / F.col("_total")).alias("weight")
    )
    return vertices, edges


PROFILES = ("all", "existing", "multigraph")


def graph_of(records: DataFrame, cutoff: str = DEFAULT_CUTOFF, profile: str = "all") -> tuple[DataFrame, DataFrame]:
    """``(vertices, weighted edges)`` of raw records at ``cutoff`` under a graph profile."""
    if profile == "all":
        vertices, edges = default_graph(snapshot_of(records, cutoff))
        return vertices.select("title"), edges
    if profile == "existing":
        return existing_graph_of(records, cutoff)
    if profile == "multigraph":
        return multigraph_of(records, cutoff)
    raise ValueError(f"unknown graph profile {profile!r}; expected one of {PROFILES}")


def existing_graph(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    return existing_graph_of(revision_log(spark, data_dir), cutoff)


def multigraph(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    return multigraph_of(revision_log(spark, data_dir), cutoff)
