"""Jobs describing the default-profile link graph at an instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.caseless import caseless_form
from linkrank.functions.text import pack_links, unpack_links
from linkrank.operators import graph as G
from linkrank.operators import bridges, communities, paths, related
from linkrank.operators import revisions as R
from linkrank.operators import structure
from linkrank.operators.pagerank import reliable_checkpoint
from linkrank.plans.common import DEFAULT_CUTOFF, PORTAL_PAGE, cutoff_literal, snapshot_at, valid_log
from linkrank.plans.revisions import PARSED_REVISIONS_CTE


def link_edges_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct non-self links of each page's chosen revision at the cutoff."""
    return G.link_edges(snapshot_at(spark, data_dir, cutoff))


def graph_vertices_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Titles with a chosen revision plus every link target, flagged by ``has_revision``."""
    snap = snapshot_at(spark, data_dir, cutoff)
    return G.graph_vertices(snap, G.link_edges(snap))


def adjacency_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each page with its sorted distinct link targets (self-links removed)."""
    return G.adjacency(snapshot_at(spark, data_dir, cutoff))


def out_degree_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct outgoing links per page; links to missing pages count."""
    return G.out_degree(snapshot_at(spark, data_dir, cutoff))


def in_degree_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct pages linking to each vertex (0 if none)."""
    snap = snapshot_at(spark, data_dir, cutoff)
    edges = G.link_edges(snap)
    return G.in_degree(G.graph_vertices(snap, edges), edges)


def self_link_counts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How often each page's chosen revision links to the page itself."""
    return G.self_link_counts(snapshot_at(spark, data_dir, cutoff))


def link_only_pages(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Link targets without a revision at the cutoff, with their number of linking pages."""
    snap = snapshot_at(spark, data_dir, cutoff)
    return G.link_only_pages(snap, G.link_edges(snap))


def click_distances(
    spark: SparkSession, data_dir: str, start: str = PORTAL_PAGE, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Fewest clicks from the portal page to every page: how deep pages lie, and which ones readers can't reach."""
    snap = snapshot_at(spark, data_dir, cutoff)
    edges = G.link_edges(snap)
    return paths.click_distances(G.graph_vertices(snap, edges), edges, start)


def mutual_reach_groups(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Groups of pages between which readers can click in both directions: the connected core, and pages outside it."""
    snap = snapshot_at(spark, data_dir, cutoff)
    edges = G.link_edges(snap)
    return structure.mutual_groups(G.graph_vertices(snap, edges), edges)


def neighbour_clustering(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How tightly each page's neighbours link to one another: high inside a topic, low for pages that span many."""
    snap = snapshot_at(spark, data_dir, cutoff)
    edges = G.link_edges(snap)
    return structure.neighbour_clustering(G.graph_vertices(snap, edges), edges)


def missing_link_suggestions(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Missing pages whose title differs from an existing one only by letter case or Unicode form, with that page."""
    snap = snapshot_at(spark, data_dir, cutoff)
    missing = G.link_only_pages(snap, G.link_edges(snap)).withColumn("_form", caseless_form(F.col("title")))
    existing = snap.select(F.col("title").alias("suggestion"), caseless_form(F.col("title")).alias("_form"))
    return missing.join(existing, "_form").select(F.col("title").alias("missing_title"), "suggestion", "in_links")


def misspelt_links(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Links to missing pages that are probably typing errors, with the existing pages whose titles are nearest."""
    snap = snapshot_at(spark, data_dir, cutoff)
    missing = G.link_only_pages(snap, G.link_edges(snap)).withColumnRenamed("title", "missing_title")
    near = related.nearest_titles(missing.select(F.col("missing_title").alias("title")), snap.select("title"))
    return near.join(missing, "missing_title").select("missing_title", "suggestion", "distance", "in_links")


def related_pages(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """For every page, the ten pages most often linked together with it, as suggestions for further reading."""
    return related.related_pages(link_edges_at_cutoff(spark, data_dir, cutoff))


def page_communities(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The wiki's topics: communities of pages that link to each other more than to the rest."""
    snap = snapshot_at(spark, data_dir, cutoff)
    edges = G.link_edges(snap)
    return communities.page_communities(G.graph_vertices(snap, edges), edges)


def bridge_pages(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, tolerance: float = 0.01
) -> DataFrame:
    """Pages that connect distant topics: the part of all shortest click paths that runs through each page."""
    snap = snapshot_at(spark, data_dir, cutoff)
    edges = G.link_edges(snap)
    return bridges.betweenness(G.graph_vertices(snap, edges), edges, tolerance)


def links_text_roundtrip(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Pack each adjacency list to comma-joined text and flag lists that do not unpack intact."""
    adj = G.adjacency(snapshot_at(spark, data_dir, cutoff))
    packed = adj.select("title", "links", pack_links(F.col("links")).alias("packed"))
    return packed.select("title", "packed", (unpack_links(F.col("packed")) == F.col("links")).alias("intact"))


def graph_summary_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One-row profile: revisions, pages, ties, vertices, edges, missing pages, dangling pages, self and repeated links."""
    at = cutoff_literal(cutoff)
    until = R.revisions_until(valid_log(spark, data_dir, keep_record=True), at)
    revs = reliable_checkpoint(until.withColumn("record", R.record_id(F.col("record"))))
    snap = reliable_checkpoint(R.newest_by_title(revs.drop("record")))
    edges = G.link_edges(snap)
    vertices = G.graph_vertices(snap, edges)
    return G.one_row(
        {
            "revisions": G.count_of(revs),
            "pages": G.count_of(snap),
            "tied_pages": G.count_of(R.newest_ties(revs)),
            "vertices": G.count_of(vertices),
            "edges": G.count_of(edges),
            "link_only": G.count_of(G.link_only_pages(snap, edges)),
            "no_out_links": G.count_of(G.out_degree(snap).where(F.col("out_degree") == 0)),
            "self_links": G.sum_of(G.self_link_counts(snap), "self_links"),
            "repeated_links": G.sum_of(G.repeated_link_count(snap), "repeated_links"),
        }
    )


# Reference SQL (DuckDB) for the default-profile graph at 2006-07-01T00:00:00Z,
# continuing the parsed-log CTE of the revision jobs.
DEFAULT_GRAPH_CTE = f"""{PARSED_REVISIONS_CTE},
until AS (SELECT * FROM valid WHERE ts IS NULL OR ts <= TIMESTAMPTZ '2006-07-01 00:00:00+00'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY ts DESC NULLS LAST, rev_id DESC NULLS LAST, links DESC) AS n
    FROM until) WHERE n = 1),
e AS (SELECT DISTINCT title AS src, unnest(links) AS dst FROM latest),
edges AS (SELECT src, dst FROM e WHERE dst <> src),
vertices AS (
  SELECT title, bool_or(has_revision) AS has_revision FROM (
    SELECT title, true AS has_revision FROM latest
    UNION ALL SELECT dst, false FROM edges) GROUP BY title)"""

LINK_EDGES_AT_CUTOFF_SQL = f"""WITH {DEFAULT_GRAPH_CTE}
SELECT src, dst FROM edges"""

GRAPH_VERTICES_AT_CUTOFF_SQL = f"""WITH {DEFAULT_GRAPH_CTE}
SELECT title, has_revision FROM vertices"""

ADJACENCY_AT_CUTOFF_SQL = f"""WITH {DEFAULT_GRAPH_CTE}
SELECT title, list_sort(list_distinct(list_filter(links, lambda x: x <> title))) AS links FROM latest"""

OUT_DEGREE_AT_CUTOFF_SQL = f"""WITH {DEFAULT_GRAPH_CTE}
SELECT title, CAST(len(list_distinct(list_filter(links, lambda x: x <> title))) AS BIGINT) AS out_degree FROM latest"""

IN_DEGREE_AT_CUTOFF_SQL = f"""WITH {DEFAULT_GRAPH_CTE}
SELECT v.title, count(e.src) AS in_degree FROM vertices v LEFT JOIN edges e ON e.dst = v.title GROUP BY v.title"""

SELF_LINK_COUNTS_SQL = f"""WITH {DEFAULT_GRAPH_CTE}
SELECT title, CAST(len(list_filter(links, lambda x: x = title)) AS BIGINT) AS self_links FROM latest"""

LINK_ONLY_PAGES_SQL = f"""WITH {DEFAULT_GRAPH_CTE}
SELECT dst AS title, count(DISTINCT src) AS in_links FROM edges WHERE dst NOT IN (SELECT title FROM latest) GROUP BY dst"""

NEIGHBOUR_CLUSTERING_SQL = f"""WITH {DEFAULT_GRAPH_CTE},
near AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
k AS (SELECT a AS title, count(*) AS neighbours FROM near GROUP BY a),
t AS (SELECT x.a AS title, count(*) AS linked FROM near x JOIN near y ON x.a = y.a AND x.b < y.b
      JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v.title, coalesce(neighbours, 0) AS neighbours, coalesce(linked, 0) AS linked_pairs,
  CASE WHEN neighbours > 1 THEN coalesce(linked, 0) / (neighbours * (neighbours - 1) / 2.0) END AS clustering
FROM vertices v LEFT JOIN k ON k.title = v.title LEFT JOIN t ON t.title = v.title"""

RELATED_PAGES_SQL = f"""WITH {DEFAULT_GRAPH_CTE},
k AS (SELECT dst AS title, count(*) AS linkers FROM edges GROUP BY dst),
pairs AS (SELECT x.dst AS title, y.dst AS related, count(*) AS shared
          FROM edges x JOIN edges y ON x.src = y.src AND x.dst <> y.dst GROUP BY ALL),
s AS (SELECT p.*, shared / (a.linkers + b.linkers - shared)::DOUBLE AS similarity
      FROM pairs p JOIN k a ON a.title = p.title JOIN k b ON b.title = p.related),
placed AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY similarity DESC, shared DESC, related) AS n FROM s)
SELECT title, n::INT AS position, related, shared, similarity FROM placed WHERE n <= 10"""
