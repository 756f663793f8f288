"""How pages hang together: groups that can all reach each other, and how tightly neighbours interlink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import numbered
from linkrank.session import stored

#: Steps between two looks at whether labels still spread.
STEPS_PER_LOOK = 3


def spread_least(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``title, label``: the least label of all pages from which edges lead to a page, its own included.

    Pages that no label reaches are left out.
    """
    none = F.lit(None).cast(labels.schema["label"].dataType)
    while True:
        for _ in range(STEPS_PER_LOOK):
            passed = edges.join(labels.select(F.col("title").alias("src"), "label"), "src").select(
                F.col("dst").alias("title"), "label", none.alias("own")
            )
            both = labels.select("title", "label", F.col("label").alias("own")).union(passed)
            labels = both.groupBy("title").agg(F.min("label").alias("label"), F.min("own").alias("own"))
        labels = stored(labels, "labels")
        if labels.where(~F.col("own").eqNullSafe(F.col("label"))).isEmpty():
            return labels.select("title", "label")


def _without_ends(edges: DataFrame) -> DataFrame:
    """Edges between pages that both have links in and links out; others are on no way back to themselves."""
    before = -1
    while True:
        edges = edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        edges = stored(edges.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"), "core")
        now = edges.count()
        if now == before or not now:
            return edges
        before = now


def mutual_groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``title, group_title, size``: pages are in one group if each can be reached from the other.

    Pages are searched by number. Every page first gets the least number from which
    it can be reached. A page that gets its own is the least of its group, and going
    back from it over pages with the same number finds the group. Found groups are
    taken out, and the rest is searched again.
    """
    pages, edges = numbered(vertices, edges)
    found = pages.select(F.col("page").alias("title"), F.col("page").alias("label")).limit(0)
    edges = _without_ends(edges)
    while not edges.isEmpty():
        least = spread_least(edges.select(F.col("src").alias("title"), F.col("src").alias("label")).distinct(), edges)
        ends = [least.select(F.col("title").alias(end), F.col("label").alias(f"label_{end}")) for end in ("src", "dst")]
        inner = edges.join(ends[0], "src").join(ends[1], "dst").where("label_src = label_dst")
        back = stored(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")), "way-back")
        group = spread_least(least.where("title = label"), back)
        found = found.union(group)
        done = group.select("title")
        edges = edges.join(done.toDF("src"), "src", "left_anti").join(done.toDF("dst"), "dst", "left_anti")
        edges = _without_ends(edges.select("src", "dst"))
    named = pages.join(found.toDF("page", "label"), "page", "left").select("title", F.coalesce("label", "page").alias("label"))
    groups = named.groupBy("label").agg(F.min("title").alias("group_title"), F.count("*").alias("size"))
    return named.join(groups, "label").select("title", "group_title", "size")


def neighbour_clustering(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``title, neighbours, linked_pairs, clustering``: how many pairs of a page's neighbours are neighbours themselves.

    Each link is looked at from its end with fewer neighbours. Seen that way no
    page has many, however popular it is, so pairing them up stays small.
    """
    links = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    links = stored(links, "neighbours")
    degrees = links.select(F.explode(F.array("a", "b")).alias("title")).groupBy("title").agg(F.count("*").alias("neighbours"))
    ends = [degrees.select(F.col("title").alias(end), F.struct("neighbours", "title").alias(f"rank_{end}")) for end in ("a", "b")]
    ranked = links.join(ends[0], "a").join(ends[1], "b")
    of_least = F.col("rank_a") < F.col("rank_b")
    seen = stored(
        ranked.select(
            F.when(of_least, F.col("a")).otherwise(F.col("b")).alias("page"), F.when(of_least, F.col("b")).otherwise(F.col("a")).alias("near")
        ),
        "neighbours-by-degree",
    )
    pairs = seen.withColumnRenamed("near", "a").join(seen.withColumnRenamed("near", "b"), "page").where("a < b")
    corners = pairs.join(links, ["a", "b"]).select(F.explode(F.array("page", "a", "b")).alias("title"))
    triangles = corners.groupBy("title").agg(F.count("*").alias("linked_pairs"))
    joined = vertices.select("title").join(degrees, "title", "left").join(triangles, "title", "left")
    k, linked = (F.coalesce(name, F.lit(0)).cast("bigint") for name in ("neighbours", "linked_pairs"))
    return joined.select("title", k.alias("neighbours"), linked.alias("linked_pairs")).withColumn(
        "clustering", F.when(F.col("neighbours") > 1, 2 * F.col("linked_pairs") / (F.col("neighbours") * (F.col("neighbours") - 1)))
    )
