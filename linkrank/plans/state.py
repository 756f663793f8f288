"""Jobs on saved rank state and on text round trips of the revision log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.sketches import approx_distinct
from linkrank.operators.randomwalk import random_walk_ranks
from linkrank.operators import graph as G
from linkrank.plans.common import DEFAULT_CUTOFF, DEFAULT_ROUNDS, default_graph, snapshot_at, valid_log
from linkrank.plans.ranking import resume_state
from linkrank.session import fresh_path
from linkrank.sources.state import parse_state_lines, write_state_table, write_state_text
from linkrank.sources.tables import rank_state_lines, revision_log
from linkrank.sources.text import read_records, write_records


def log_text_roundtrip(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write all log records as blank-line separated text, then read the folder back as records."""
    path = out_path or fresh_path(spark, "revision-log-text")
    write_records(revision_log(spark, data_dir), path)
    return read_records(spark, path)


def _state_rows(spark: SparkSession, data_dir: str, rejected_path: str | None) -> DataFrame:
    rows, rejected = parse_state_lines(rank_state_lines(spark, data_dir))
    rejected.write.parquet(rejected_path or fresh_path(spark, "rejected-state-lines"))
    return rows


def read_rank_state(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Typed ``title, rank, links`` from saved state lines; unreadable and conflicting lines set aside."""
    return _state_rows(spark, data_dir, rejected_path)


def rank_table_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rank table from saved state: title and rank only."""
    return _state_rows(spark, data_dir, None).select("title", "rank")


def resume_ranks_from_state(
    spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS, out_path: str | None = None
) -> DataFrame:
    """Run more rounds from saved text state; save the new state as a table and as text."""
    base = out_path or fresh_path(spark, "resumed-state")
    rows = _state_rows(spark, data_dir, f"{base}/rejected")
    state = resume_state(rows, rounds)
    write_state_table(state, f"{base}/table")
    stored = spark.read.parquet(f"{base}/table")
    write_state_text(stored, f"{base}/text").write.parquet(f"{base}/not_written")
    return stored


def approx_distinct_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct link strings over every usable revision of the log."""
    targets = valid_log(spark, data_dir).select(F.explode("links").alias("dst"))
    return approx_distinct(targets, "dst").withColumnRenamed("estimate", "distinct_targets")


def random_walk_pagerank(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, walkers: int = 16, seed: int = 17
) -> DataFrame:
    """Default-profile ranks estimated by ``walkers`` random surfers per page."""
    snap = snapshot_at(spark, data_dir, cutoff)
    vertices, _ = default_graph(snap)
    return random_walk_ranks(vertices, G.adjacency(snap), walkers=walkers, seed=seed)


# Reference SQL (DuckDB) over a view named rank_state_lines.
READ_RANK_STATE_SQL = r"""
WITH p AS (SELECT DISTINCT line, string_split(line, chr(9)) AS parts FROM rank_state_lines),
q AS (SELECT line, parts[1] AS title, parts[2] AS rank_text, parts[3] AS links_text, len(parts) AS n FROM p),
r AS (SELECT *, CASE WHEN regexp_full_match(rank_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(rank_text AS DOUBLE) END AS rank FROM q),
ok AS (SELECT * FROM r WHERE n >= 2 AND title <> '' AND rank IS NOT NULL AND isfinite(rank)),
single AS (SELECT title FROM ok GROUP BY title HAVING count(*) = 1)
SELECT title, rank, coalesce(list_filter(string_split(links_text, ','), lambda x: x <> ''), []::VARCHAR[]) AS links
FROM ok JOIN single USING (title)"""

RANK_TABLE_FROM_STATE_SQL = f"SELECT title, rank FROM ({READ_RANK_STATE_SQL})"
