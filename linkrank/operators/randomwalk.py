"""Monte Carlo PageRank: simulated random surfers instead of exact rounds.

``W`` surfers start on every page. At each step a surfer continues with
probability ``d`` along a uniformly chosen out-link and otherwise stops; on a
page without links it stops. Since the exact ranks are
``(1 - d) * sum_k (d M^T)^k 1``, the expected number of visits to a page,
divided by ``W`` and multiplied by ``1 - d``, is its rank. Surfers are
independent rows joined to the numbered links step by step; randomness is a
hash of (surfer, step, seed), so a recomputed partition makes the same moves.
All surfers run until they stop; none is cut short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.pagerank import DAMPING, base_term, reliable_checkpoint

_SCALE = float(1 << 53)


def _uniform(*cols) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def random_walk_ranks(
    vertices: DataFrame,
    adjacency: DataFrame,
    walkers: int = 16,
    damping: float = DAMPING,
    seed: int = 17,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Estimated ranks ``title, rank, visits`` from ``walkers`` surfers per page.

    ``adjacency``: ``title, links`` with a non-empty array for every page that
    has out-links.
    """
    # One row per link, with the number of links on the page it leads to: a step
    # joins on page and link number, which spreads the surfers on a popular page.
    degrees = adjacency.where(F.size("links") > 0).select("title", F.size("links").alias("degree"))
    numbered = adjacency.select(F.col("title").alias("pos"), F.posexplode("links").alias("link", "title"))
    links = numbered.join(degrees, "title", "left").toDF("to", "pos", "link", "to_degree").persist()
    current = reliable_checkpoint(
        vertices.select("title")
        .join(degrees, "title", "left")
        .withColumn("_w", F.explode(F.sequence(F.lit(0), F.lit(walkers - 1))))
        .select(F.xxhash64("title", "_w", F.lit(seed)).alias("walker"), F.col("title").alias("pos"), "degree")
    )
    visits = [current.groupBy("pos").agg(F.count(F.lit(1)).alias("n"))]
    step = 0
    while True:
        step += 1
        moved = (
            current.where(F.col("degree").isNotNull())
            .where(_uniform("walker", F.lit(step), F.lit(seed), F.lit(0)) < F.lit(float(damping)))
            .withColumn("link", F.floor(_uniform("walker", F.lit(step), F.lit(seed), F.lit(1)) * F.col("degree")).cast("int"))
            .join(links, ["pos", "link"])
            .select("walker", F.col("to").alias("pos"), F.col("to_degree").alias("degree"))
        )
        current = reliable_checkpoint(moved)
        if current.isEmpty():
            break
        visits.append(current.groupBy("pos").agg(F.count(F.lit(1)).alias("n")))
        if step % checkpoint_every == 0:
            merged = visits[0]
            for v in visits[1:]:
                merged = merged.unionByName(v)
            visits = [reliable_checkpoint(merged.groupBy("pos").agg(F.sum("n").alias("n")))]
    total = visits[0]
    for v in visits[1:]:
        total = total.unionByName(v)
    counts = total.groupBy(F.col("pos").alias("title")).agg(F.sum("n").alias("visits"))
    links.unpersist()
    return vertices.select("title").join(counts, "title", "left").select(
        "title",
        (F.lit(base_term(damping)) * F.coalesce("visits", F.lit(0)) / F.lit(float(walkers))).alias("rank"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
    )
