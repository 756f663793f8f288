"""Link graph operators on a snapshot (one chosen revision per title).

A snapshot has columns ``title, links`` (plus any grouping ``keys``, such as a
snapshot id when several instants are processed together). Edges are the
distinct links of each chosen revision other than the page itself; vertices
are the snapshot titles plus every link target. Per-page work (distinct links,
degrees, self-links) is done on the page's own row with array functions, so it
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import distinct_out_links, self_link_count
from linkrank.session import stored


def adjacency(snapshot: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each snapshot title with its sorted distinct links other than itself."""
    return snapshot.select(*keys, "title", distinct_out_links(F.col("links"), F.col("title")).alias("links"))


def link_edges(snapshot: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One ``(src, dst)`` row per distinct non-self link of each chosen revision."""
    return adjacency(snapshot, keys).select(*keys, F.col("title").alias("src"), F.explode("links").alias("dst"))


def weighted_edges(snapshot: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Edges with ``weight = 1 / out_degree(src)``: the share of the source's rank each link carries."""
    adj = adjacency(snapshot, keys)
    return adj.select(
        *keys,
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        (F.lit(1.0) / F.size("links")).alias("weight"),
    )


def graph_vertices(snapshot: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Snapshot titles (``has_revision`` true) plus link targets without a revision."""
    titles = snapshot.select(*keys, "title", F.lit(True).alias("has_revision"))
    targets = edges.select(*keys, F.col("dst").alias("title"), F.lit(False).alias("has_revision"))
    return titles.unionByName(targets).groupBy(*keys, "title").agg(F.max("has_revision").alias("has_revision"))


def out_degree(snapshot: DataFrame) -> DataFrame:
    """Number of distinct non-self links of each snapshot title."""
    return snapshot.select(
        "title", F.size(distinct_out_links(F.col("links"), F.col("title"))).cast("bigint").alias("out_degree")
    )


def in_degree(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of distinct pages linking to each vertex (0 if none)."""
    counts = edges.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_degree"))
    return vertices.select("title").join(counts, "title", "left").select(
        "title", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")
    )


def link_only_pages(snapshot: DataFrame, edges: DataFrame) -> DataFrame:
    """Link targets with no chosen revision, with the number of distinct pages linking to them."""
    counts = edges.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_links"))
    return counts.join(snapshot.select("title"), "title", "left_anti")


def self_link_counts(snapshot: DataFrame) -> DataFrame:
    """Entries of each chosen revision's links equal to its own title (repeats included)."""
    return snapshot.select("title", self_link_count(F.col("links"), F.col("title")).alias("self_links"))


def repeated_link_count(snapshot: DataFrame) -> DataFrame:
    """Per title: number of links minus number of distinct links."""
    return snapshot.select(
        "title", (F.size("links") - F.size(F.array_distinct("links"))).cast("bigint").alias("repeated_links")
    )


def one_row(metrics: dict[str, DataFrame]) -> DataFrame:
    """Combine single-value DataFrames (column ``value``) into one row, one column per metric.

    The values are unioned as ``(metric, value)`` pairs and folded by one
    aggregation, so no cartesian product is planned.
    """
    parts = [df.select(F.lit(name).alias("metric"), F.col("value").cast("bigint").alias("value")) for name, df in metrics.items()]
    pairs = parts[0]
    for part in parts[1:]:
        pairs = pairs.unionByName(part)
    return pairs.agg(
        *[F.coalesce(F.sum(F.when(F.col("metric") == name, F.col("value"))), F.lit(0)).cast("bigint").alias(name) for name in metrics]
    )


def count_of(df: DataFrame) -> DataFrame:
    """Row count as a one-row ``value`` DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("value"))


def sum_of(df: DataFrame, column: str) -> DataFrame:
    """Column sum as a one-row ``value`` DataFrame (0 when empty)."""
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).alias("value"))


def both_ways(a: str, b: str, names: tuple[str, str] = ("src", "dst")) -> Column:
    """Two rows for each pair in columns ``a`` and ``b``, one seen from either end."""
    first, second = names
    return F.inline(F.array(*(F.struct(F.col(x).alias(first), F.col(y).alias(second)) for x, y in ((a, b), (b, a)))))


def numbered(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``title, page`` of all vertices, and the distinct edges between different ones as numbers ``src, dst``.

    Both are stored. Numbers take a fraction of the room of titles in loops that move pages again and again.
    """
    pages = stored(vertices.select("title", F.monotonically_increasing_id().alias("page")), "pages")
    src, dst = (pages.toDF(end, f"{end}_page") for end in ("src", "dst"))
    links = edges.select("src", "dst").distinct().where("src <> dst").join(src, "src").join(dst, "dst")
    return pages, stored(links.select(F.col("src_page").alias("src"), F.col("dst_page").alias("dst")), "page-links")
