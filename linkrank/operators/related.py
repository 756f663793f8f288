"""Pages that belong together: linked from the same pages, or spelt almost alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import both_ways
from linkrank.operators.ordering import with_positions
from linkrank.operators.pagerank import shuffle_partitions
from linkrank.session import stored

#: Links above which a page is a hub, whose links aren't paired up one by one.
HUB_LINKS = 500


def related_pages(edges: DataFrame, count: int = 10) -> DataFrame:
    """``title, position, related, shared, similarity``: for every page the ``count`` pages most often linked together with it.

    ``shared`` is the number of pages that link to both, ``similarity`` its share
    of those that link to either. Pages linked from one page are paired up, unless
    it is a hub with very many links. Pages are of one kind if the same hubs and
    equally many pages link to them. Two pages that only hubs link to both are as
    similar as their kinds, and of pages with the same hubs, those with the fewest
    linkers are the most similar to any other. So the first few of them stand for all.
    """
    titles = edges.select(F.explode(F.array("src", "dst")).alias("title")).distinct()
    # Numbers follow the order of titles, and so stand for them in ties.
    pages = stored(with_positions(titles, [F.col("title")], "page").select("title", "page"), "pages")
    ends = [pages.toDF(end, f"{end}_page") for end in ("src", "dst")]
    links = edges.join(ends[0], "src").join(ends[1], "dst").select(F.col("src_page").alias("src"), F.col("dst_page").alias("dst"))
    links = stored(links, "page-links")
    hubs = links.groupBy("src").agg(F.count("*").alias("links")).where(F.col("links") > HUB_LINKS).select("src", F.col("src").alias("hub"))
    links = stored(links.join(hubs, "src", "left"), "links-and-hubs")
    linked = links.groupBy("dst").agg(F.count("*").alias("linkers"), F.sort_array(F.collect_list("hub")).alias("hubs"))
    linked = stored(linked, "linked-pages")
    sets = stored(linked.select("hubs").distinct().withColumn("set", F.monotonically_increasing_id()), "hub-sets")
    kinds = linked.select("linkers", "hubs").distinct().join(sets, "hubs").withColumn("kind", F.monotonically_increasing_id())
    kinds = stored(kinds.select("linkers", "hubs", "kind", "set"), "kinds")
    linked = stored(linked.join(kinds, ["linkers", "hubs"]).select("dst", "linkers", "kind", "set"), "pages-by-kind")
    of_a, of_b = (kinds.select("linkers", "hubs", "kind").toDF(f"linkers_{x}", f"hubs_{x}", f"kind_{x}") for x in "ab")
    similarity = F.col("shared") / (F.col("linkers_a") + F.col("linkers_b") - F.col("shared"))
    best = [F.desc("similarity"), F.desc("shared"), F.col("related")]

    def first(rows: DataFrame, of: str, most: int, order: list[Column]) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(of).orderBy(*order))
        return rows.withColumn("position", place).where(F.col("position") <= most)

    few = stored(links.where("hub IS NULL").join(linked, "dst").select("src", "dst", "kind"), "links-and-kinds")
    pairs = few.toDF("src", "a", "kind_a").join(few.toDF("src", "b", "kind_b"), "src").where("a < b").groupBy("a", "b")
    pairs = pairs.agg(F.count("*").alias("shared"), F.min("kind_a").alias("kind_a"), F.min("kind_b").alias("kind_b"))
    pairs = pairs.join(of_a, "kind_a").join(of_b, "kind_b")
    pairs = pairs.withColumn("shared", F.col("shared") + F.size(F.array_intersect("hubs_a", "hubs_b")))
    both = pairs.select(both_ways("a", "b", ("page", "related")), "shared", similarity.alias("similarity"))
    near = first(both, "page", count, best).drop("position")

    # One more than asked for, as a page may be among the first of its own hubs.
    heads = first(linked, "set", count + 1, [F.col("linkers"), F.col("dst")])
    heads = stored(heads.select("set", "position", F.col("linkers").alias("linkers_b"), F.col("dst").alias("related")), "first-pages")
    held = heads.where("position = 1").join(sets, "set").select("set", "linkers_b", "related", F.explode("hubs").alias("hub"))
    # Few rows make many pairs, so they are spread over as many tasks as large tables.
    held = held.repartition(shuffle_partitions(edges.sparkSession), "hub")
    place = F.row_number().over(Window.partitionBy("hub").orderBy("linkers_b", "related"))
    held = held.select("hub", "set", (place <= count + 1).alias("early"))
    common = held.toDF("hub", "a", "early_a").join(held.toDF("hub", "b", "early_b"), "hub").where("a <= b").groupBy("a", "b")
    common = common.agg(F.count("*").alias("shared"), F.max("early_a").alias("early_a"), F.max("early_b").alias("early_b"))
    ways = (F.struct(F.col(x).alias("set_a"), F.col(y).alias("set"), F.col(f"early_{y}").alias("early")) for x, y in ("ab", "ba"))
    # With one hub in common, only the hub's first pages can be among the most similar.
    alike = common.select("shared", F.inline(F.array_distinct(F.array(*ways)))).where("shared > 1 OR early").join(heads.drop("position"), "set")
    alike = alike.join(kinds.select(F.col("set").alias("set_a"), "kind", F.col("linkers").alias("linkers_a")), "set_a")
    alike = first(alike.withColumn("similarity", similarity), "kind", count + 1, best).select("kind", "related", "shared", "similarity")
    far = linked.join(alike, "kind").where("dst <> related").select(F.col("dst").alias("page"), "related", "shared", "similarity")

    # A pair that other pages link to as well is in both, with fewer common linkers in the second.
    found = near.unionByName(far).groupBy("page", "related").agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    named = first(found, "page", count, best).join(pages, "page").drop("page")
    return named.join(pages.toDF("other", "related"), "related").select("title", "position", F.col("other").alias("related"), "shared", "similarity")


def _one_left_out(text: Column) -> Column:
    """The text itself and every text that leaving out one of its characters gives."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda at: F.concat(F.left(text, at - 1), F.substring(text, at + 1, F.length(text))),
    )
    return F.concat(F.array(text), shorter)


def _keys(title: Column, least: Column, most: Column) -> Column:
    """Hashes of the beginnings of ``title`` that have ``least`` to ``most`` characters, with up to one left out."""
    lengths = F.sequence(F.greatest(least, F.lit(0)), F.least(most, F.length(title)))
    texts = F.flatten(F.transform(lengths, lambda length: _one_left_out(F.left(title, length))))
    return F.array_distinct(F.transform(texts, lambda text: F.xxhash64(text)))


def nearest_titles(missing: DataFrame, existing: DataFrame) -> DataFrame:
    """``missing_title, suggestion, distance``: the existing titles one or two edits away that are nearest to a missing one.

    An edit inserts, deletes or replaces one character. Both tables have distinct
    titles in ``title``. Of two edits, at most one falls into either the first or
    the last half of a title. So titles meet under halves with up to one
    character left out, which few other titles share, and only those that meet
    are compared. Titles of any length take part.
    """

    def met(titles: DataFrame, name: str, first: tuple[Column, Column], last: tuple[Column, Column]) -> DataFrame:
        title = F.col("title")
        ends = F.array(
            F.struct(F.lit(False).alias("last"), _keys(title, *first).alias("keys")),
            F.struct(F.lit(True).alias("last"), _keys(F.reverse(title), *last).alias("keys")),
        )
        return titles.select(title.alias(name), F.inline(ends)).select(name, "last", F.explode("keys").alias("key"))

    length = F.length("title")
    half = F.floor(length / 2).cast("int")
    # The half that a missing title's beginning is compared with belongs to a title up to two characters
    # longer or shorter, and is itself up to one character longer or shorter.
    reach = (half - 2, half + 3)
    there = met(existing, "suggestion", (half, half), (length - half, length - half))
    pairs = met(missing, "missing_title", reach, reach).join(there, ["last", "key"]).select("missing_title", "suggestion").distinct()
    near = pairs.withColumn("distance", F.levenshtein("missing_title", "suggestion", 2)).where("distance between 1 and 2")
    least = near.groupBy("missing_title").agg(F.min("distance").alias("distance"))
    return near.join(least, ["missing_title", "distance"]).select("missing_title", "suggestion", "distance")
