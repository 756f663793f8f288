"""Ranking jobs: whole PageRank runs, their exports, variants and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.numbers import shortest_decimal
from linkrank.functions.text import distinct_out_links
from linkrank.operators import graph as G
from linkrank.operators import pagerank as PR
from linkrank.operators.ordering import with_positions
from linkrank.plans.common import (
    DEFAULT_CUTOFF,
    DEFAULT_ROUNDS,
    PORTAL_PAGE,
    cutoff_literal,
    default_graph,
    existing_graph,
    graph_of,
    multigraph,
    snapshot_at,
)
from linkrank.plans.graphs import DEFAULT_GRAPH_CTE
from linkrank.plans.revisions import PARSED_REVISIONS_CTE
from linkrank.session import fresh_path
from linkrank.sources.state import read_state_text, text_safe, write_state_table, write_state_text
from linkrank.sources.text import pair_line, tsv_line, write_lines


def rank_order_columns() -> list:
    """Falling rank, ties broken by ascending binary title order."""
    return [F.col("rank").desc(), F.col("title").asc()]


def default_ranks(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Default-profile ranks ``title, rank`` after ``rounds`` rounds (checkpointed)."""
    PR.check_rounds(rounds)
    cutoff_literal(cutoff)
    vertices, edges = default_graph(snapshot_at(spark, data_dir, cutoff))
    return PR.pagerank(vertices, edges, rounds)


def rank_records(
    records: DataFrame, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS, profile: str = "all"
) -> DataFrame:
    """Ranks ``title, rank`` of raw revision records (``record`` column) at a cutoff under a profile.

    Works on any records DataFrame, for example a text dump read with
    :func:`linkrank.sources.text.read_records`.
    """
    PR.check_rounds(rounds)
    vertices, edges = graph_of(records, cutoff, profile)
    return PR.pagerank(vertices, edges, rounds)


def existing_ranks(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Second-profile ranks ``title, rank``."""
    PR.check_rounds(rounds)
    vertices, edges = existing_graph(spark, data_dir, cutoff)
    return PR.pagerank(vertices, edges, rounds)


def initial_ranks(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every vertex of the default-profile graph at 1.0 (zero rounds)."""
    return default_ranks(spark, data_dir, cutoff, 0)


def rank_contributions(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """First-round per-link shares: each page's initial rank split evenly over its distinct links."""
    _, edges = default_graph(snapshot_at(spark, data_dir, cutoff))
    return edges.select("src", "dst", (F.lit(1.0) * F.col("weight")).alias("share"))


def pagerank_one_round(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Default-profile ranks after exactly one round."""
    return default_ranks(spark, data_dir, cutoff, 1)


def rank_order(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Whole ranking in falling order with 1-based positions (ties broken by title)."""
    ranks = default_ranks(spark, data_dir, cutoff, rounds)
    return with_positions(ranks, rank_order_columns()).select("position", "title", "rank")


def rank_log_all(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    rounds: int = DEFAULT_ROUNDS,
    out_path: str | None = None,
) -> DataFrame:
    """Raw log to default-profile ranking; writes ``(title,rank)`` lines in position order.

    The cutoff is validated before any Spark job starts.
    """
    cutoff_literal(cutoff)
    PR.check_rounds(rounds)
    placed = with_positions(default_ranks(spark, data_dir, cutoff, rounds), rank_order_columns())
    write_lines(placed, out_path or fresh_path(spark, "rank-pairs"), pair_line(F.col("title"), shortest_decimal(F.col("rank"))))
    return placed.select("title", "rank", F.col("position").cast("int").alias("position"))


def write_rank_pairs(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS, out_path: str | None = None
) -> DataFrame:
    """``(title,rank)`` text lines in falling rank order; fails if the output folder exists."""
    placed = with_positions(default_ranks(spark, data_dir, cutoff, rounds), rank_order_columns())
    lines = PR.reliable_checkpoint(
        placed.select(
            F.col("position").cast("int").alias("position"),
            pair_line(F.col("title"), shortest_decimal(F.col("rank"))).alias("line"),
        )
    )
    write_lines(lines, out_path or fresh_path(spark, "rank-pairs"))
    return lines


def ranks_existing_only(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Default-profile ranks of titles that have a revision at the cutoff (link-only pages dropped)."""
    snap = snapshot_at(spark, data_dir, cutoff)
    vertices, edges = default_graph(snap)
    ranks = PR.pagerank(vertices, edges, rounds)
    return ranks.join(snap.select("title"), "title", "left_semi")


def top_ranked_pages(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS, k: int = 100
) -> DataFrame:
    """The ``k`` highest-ranked pages with positions 1..k."""
    top = default_ranks(spark, data_dir, cutoff, rounds).orderBy(*rank_order_columns()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*rank_order_columns())).cast("int").alias("position"), "title", "rank")


def approx_rank_quantiles(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Approximate percentiles (0.5, 0.9, 0.99, 0.999) of the rank distribution, as actual rank values."""
    qs = [0.5, 0.9, 0.99, 0.999]
    ranks = default_ranks(spark, data_dir, cutoff, rounds)
    values = ranks.agg(F.percentile_approx("rank", qs, 10000).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("rank_at_q"))).alias("p")
    ).select(F.col("p.q").alias("q"), F.col("p.rank_at_q").alias("rank_at_q"))


def rank_from_page(
    spark: SparkSession,
    data_dir: str,
    source: str = PORTAL_PAGE,
    cutoff: str = DEFAULT_CUTOFF,
    rounds: int = DEFAULT_ROUNDS,
) -> DataFrame:
    """How much of every page's rank stems from one page: the pages most closely related to it have the most."""
    vertices, edges = default_graph(snapshot_at(spark, data_dir, cutoff))
    return PR.pagerank_from(vertices, edges, source, rounds).withColumnRenamed("rank", "from_source")


def rank_mass_by_round(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Total rank after each round, and the rank lost that round through pages without links."""
    vertices, edges = default_graph(snapshot_at(spark, data_dir, cutoff))
    return PR.rank_mass_by_round(vertices, edges, rounds).select(
        F.col("round").cast("int").alias("round"), "total_rank", "lost"
    )


def rank_until_converged(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, tolerance: float = 1e-9
) -> DataFrame:
    """Ranks iterated until the largest change in a round is below ``tolerance``."""
    vertices, edges = default_graph(snapshot_at(spark, data_dir, cutoff))
    ranks, rounds = PR.ranks_until_converged(vertices, edges, tolerance)
    return ranks.select("title", "rank", F.lit(rounds).cast("int").alias("rounds"))


def rank_log_existing(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    rounds: int = DEFAULT_ROUNDS,
    out_path: str | None = None,
) -> DataFrame:
    """Second-profile ranking; writes ``title TAB rank`` lines sorted by title in binary order."""
    cutoff_literal(cutoff)
    ranks = existing_ranks(spark, data_dir, cutoff, rounds)
    ordered = ranks.orderBy("title")
    write_lines(ordered, out_path or fresh_path(spark, "rank-tsv"), tsv_line(F.col("title"), shortest_decimal(F.col("rank"))))
    return ranks


def write_rank_tsv(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS, out_path: str | None = None
) -> DataFrame:
    """``title TAB rank`` lines of second-profile ranks with positions in binary title order."""
    placed = with_positions(existing_ranks(spark, data_dir, cutoff, rounds), [F.col("title").asc()])
    lines = PR.reliable_checkpoint(
        placed.select("position", tsv_line(F.col("title"), shortest_decimal(F.col("rank"))).alias("line"))
    )
    write_lines(lines, out_path or fresh_path(spark, "rank-tsv"))
    return lines


def rank_tsv_float(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS, out_path: str | None = None
) -> DataFrame:
    """Second-profile ranks narrowed to 32-bit floats once, after the last round; written as TSV by title."""
    ranks = existing_ranks(spark, data_dir, cutoff, rounds).select("title", F.col("rank").cast("float").alias("rank"))
    write_lines(
        ranks.orderBy("title"), out_path or fresh_path(spark, "rank-tsv-float"), tsv_line(F.col("title"), F.col("rank").cast("string"))
    )
    return ranks


def rank_log_multigraph(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Second-profile ranking with repeated links and self-links kept (one share per occurrence)."""
    vertices, edges = multigraph(spark, data_dir, cutoff)
    return PR.pagerank(vertices, edges, rounds)


def profile_rank_comparison(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Side-by-side ranks of both profiles for titles ranked by the second profile."""
    existing = existing_ranks(spark, data_dir, cutoff, rounds).withColumnRenamed("rank", "rank_existing")
    default = default_ranks(spark, data_dir, cutoff, rounds).withColumnRenamed("rank", "rank_all")
    return existing.join(default, "title", "left").select(
        "title", "rank_existing", "rank_all", (F.col("rank_existing") - F.col("rank_all")).alias("difference")
    )


def _default_state(spark: SparkSession, data_dir: str, cutoff: str, rounds: int) -> DataFrame:
    snap = snapshot_at(spark, data_dir, cutoff)
    vertices, edges = default_graph(snap)
    ranks = PR.pagerank(vertices, edges, rounds)
    adj = G.adjacency(snap)
    return ranks.join(adj, "title", "left").select(
        "title", "rank", F.coalesce("links", F.array().cast("array<string>")).alias("links")
    )


def graph_state_export(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    rounds: int = DEFAULT_ROUNDS,
    out_path: str | None = None,
) -> DataFrame:
    """Ranks with each page's links, saved as a table and as text state a later run can resume from.

    Rows whose title or links hold a comma or TAB cannot be written as text;
    they are saved to a ``not_written`` table instead of being split.
    """
    base = out_path or fresh_path(spark, "graph-state")
    state = _default_state(spark, data_dir, cutoff, rounds)
    write_state_table(state, f"{base}/table")
    stored = spark.read.parquet(f"{base}/table")
    write_state_text(stored, f"{base}/text").write.parquet(f"{base}/not_written")
    return stored


def state_text_roundtrip(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Write the exported state as text, read it back, and check each vertex survived intact."""
    base = fresh_path(spark, "state-roundtrip")
    state = _default_state(spark, data_dir, cutoff, rounds)
    write_state_table(state, f"{base}/table")
    stored = spark.read.parquet(f"{base}/table")
    write_state_text(stored, f"{base}/text")
    back, _ = read_state_text(spark, f"{base}/text")
    back = back.select("title", F.col("rank").alias("rank_back"), F.col("links").alias("links_back"))
    return stored.join(back, "title", "left").select(
        "title",
        text_safe(F.col("title"), F.col("links")).alias("written"),
        F.when(
            text_safe(F.col("title"), F.col("links")),
            F.coalesce((F.col("rank_back") == F.col("rank")) & (F.col("links_back") == F.col("links")), F.lit(False)),
        ).alias("intact"),
    )


def resume_state(state: DataFrame, rounds: int, materialize=None) -> DataFrame:
    """Run ``rounds`` more rounds from state rows ``title, rank, links``."""
    prepared = state.select("title", "rank", distinct_out_links(F.col("links"), F.col("title")).alias("links"))
    edges = prepared.select(
        F.col("title").alias("src"), F.explode("links").alias("dst"), (F.lit(1.0) / F.size("links")).alias("weight")
    )
    graph = PR.RankGraph(prepared.select("title"), edges)
    ranks = None
    for _, ranks in PR.iterate_ranks(graph, rounds, initial=prepared.select("title", "rank"), materialize=materialize):
        pass
    if rounds == 0:
        ranks = PR.reliable_checkpoint(ranks)
    graph.release()
    return ranks.join(prepared.select("title", "links"), "title")


def rank_checkpoint_restart(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    rounds: int = DEFAULT_ROUNDS,
    stop_after: int = 4,
    state_path: str | None = None,
) -> DataFrame:
    """Default-profile ranking that saves state every round, stops, and resumes from the saved state.

    Run one performs rounds 1..``stop_after`` and writes each round's state (ranks
    and link lists of all vertices) to a folder of its own. Run two reads only the
    newest saved round and performs the remaining rounds. A ``state_path`` that
    already holds the first round is refused.
    """
    base = state_path or fresh_path(spark, "rank-rounds")
    snap = snapshot_at(spark, data_dir, cutoff)
    vertices, edges = default_graph(snap)
    adj = G.adjacency(snap).persist()
    vertices = vertices.select("title")

    def save(r: int, ranks: DataFrame) -> DataFrame:
        state = ranks.join(adj, "title", "left").select(
            "title", "rank", F.coalesce("links", F.array().cast("array<string>")).alias("links")
        )
        state.write.parquet(f"{base}/round={r}")
        return spark.read.parquet(f"{base}/round={r}").select("title", "rank")

    graph = PR.RankGraph(vertices, edges)
    for _ in PR.iterate_ranks(graph, min(stop_after, rounds), materialize=save):
        pass
    graph.release()
    adj.unpersist()
    return resume_from_saved_rounds(spark, base, rounds)


def resume_from_saved_rounds(spark: SparkSession, state_path: str, total_rounds: int) -> DataFrame:
    """Resume from the newest round saved under ``state_path`` and finish at ``total_rounds``."""
    saved = spark.read.parquet(state_path)
    last = saved.agg(F.max("round").alias("r")).collect()[0]["r"]
    state = saved.where(F.col("round") == last).select("title", "rank", "links")
    ranks = resume_state(state, total_rounds - last)
    return ranks.select("title", "rank")


def rounds_sql(rounds: int) -> str:
    """CTEs r1..rN of synchronous rounds over views ``vertices(title)`` and ``w(src, dst, share_of_src)``."""
    steps = []
    for r in range(1, rounds + 1):
        steps.append(
            f"""r{r} AS (
  SELECT v.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(c.total, 0::DOUBLE) AS rank
  FROM vertices v LEFT JOIN (
    SELECT dst, sum(p.rank * w.share_of_src) AS total FROM w JOIN r{r - 1} p ON w.src = p.title GROUP BY dst) c
  ON c.dst = v.title)"""
        )
    return ",\n".join(steps)


# Reference SQL (DuckDB): default-profile ranks after ten rounds with positions.
RANK_LOG_ALL_SQL = f"""WITH {DEFAULT_GRAPH_CTE},
w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS share_of_src FROM edges),
r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM vertices),
{rounds_sql(10)}
SELECT title, rank, CAST(row_number() OVER (ORDER BY rank DESC, title) AS INTEGER) AS position FROM r10"""

# Reference SQL (DuckDB): second-profile ranks after ten rounds.
RANK_LOG_EXISTING_SQL = f"""WITH {PARSED_REVISIONS_CTE},
timed AS (SELECT * FROM valid WHERE ts IS NOT NULL AND ts <= TIMESTAMPTZ '2006-07-01 00:00:00+00'),
newest AS (SELECT title, max(ts) AS ts FROM timed GROUP BY title),
tied AS (SELECT t.* FROM timed t JOIN newest n ON t.title = n.title AND t.ts = n.ts),
vertices AS (SELECT DISTINCT title FROM tied),
edges AS (SELECT DISTINCT title AS src, unnest(links) AS dst FROM tied),
w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS share_of_src FROM edges WHERE dst <> src),
r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM vertices),
{rounds_sql(10)}
SELECT title, rank FROM r10"""

_DEFAULT_ROUNDS_CTE = f"""{DEFAULT_GRAPH_CTE},
w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS share_of_src FROM edges),
r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM vertices),
{rounds_sql(10)}"""

INITIAL_RANKS_SQL = f"WITH {_DEFAULT_ROUNDS_CTE}\nSELECT title, rank FROM r0"

RANK_CONTRIBUTIONS_SQL = f"WITH {_DEFAULT_ROUNDS_CTE}\nSELECT src, dst, share_of_src AS share FROM w"

PAGERANK_ONE_ROUND_SQL = f"WITH {_DEFAULT_ROUNDS_CTE}\nSELECT title, rank FROM r1"

RANK_ORDER_SQL = f"""WITH {_DEFAULT_ROUNDS_CTE}
SELECT row_number() OVER (ORDER BY rank DESC, title) AS position, title, rank FROM r10"""

RANKS_EXISTING_ONLY_SQL = f"""WITH {_DEFAULT_ROUNDS_CTE}
SELECT title, rank FROM r10 WHERE title IN (SELECT title FROM latest)"""

TOP_RANKED_PAGES_SQL = f"""WITH {_DEFAULT_ROUNDS_CTE}
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS INTEGER) AS position, title, rank FROM r10)
WHERE position <= 100"""
