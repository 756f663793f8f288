"""Shortest paths over the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import fresh_path


def click_distances(vertices: DataFrame, edges: DataFrame, start: str) -> DataFrame:
    """``title, clicks``: fewest links to follow from ``start`` to every vertex, NULL where no path leads.

    Each step follows the links of the pages reached last. Pages reached are
    stored once, in a folder for each distance, so a step's work doesn't grow
    with the number of steps before it. The search ends when a step finds nothing new.
    """
    spark = vertices.sparkSession
    path = fresh_path(spark, "click-distances")
    links = edges.select("src", "dst").repartition("src").persist()
    found, clicks = vertices.where(F.col("title") == start).select("title"), 0
    while True:
        found.write.parquet(f"{path}/clicks={clicks}")
        reached = spark.read.schema("title string, clicks int").parquet(path)
        last = reached.where(F.col("clicks") == clicks).select(F.col("title").alias("src"))
        if last.isEmpty():
            break
        targets = links.join(last, "src", "left_semi").select(F.col("dst").alias("title")).distinct()
        found, clicks = targets.join(reached, "title", "left_anti"), clicks + 1
    links.unpersist()
    return vertices.select("title").join(reached, "title", "left").select("title", "clicks")
