"""Jobs over the revision feed, and jobs combining the archived log with the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import epoch_ms, utc_iso
from linkrank.operators import feed as FD
from linkrank.operators import rank_update as U
from linkrank.operators import revisions as R
from linkrank.operators.graph import weighted_edges
from linkrank.operators.pagerank import pagerank
from linkrank.plans.common import DEFAULT_ROUNDS, default_graph, parsed_log, valid_log
from linkrank.plans.ranking import rounds_sql
from linkrank.plans.revisions import PARSED_REVISIONS_CTE
from linkrank.session import fresh_path, stored
from linkrank.sources.revision_archive import RevisionArchive
from linkrank.sources.snapshot_store import SnapshotStore
from linkrank.sources.tables import revision_feed


def feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed event once, as first delivered."""
    return FD.dedupe_feed(revision_feed(spark, data_dir))


def feed_validation(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Deduplicated events that cannot update the graph, with the reason, written to their own table."""
    rejected = FD.feed_rejections(FD.dedupe_feed(revision_feed(spark, data_dir)))
    path = out_path or fresh_path(spark, "rejected-feed-events")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def late_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events delivered more than an hour after their event time, or before it."""
    return FD.late_events(FD.dedupe_feed(revision_feed(spark, data_dir)))


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed revision times as epoch milliseconds and UTC ISO 8601 text in whole seconds."""
    times = revision_feed(spark, data_dir).select("rev_ts").where(F.col("rev_ts").isNotNull()).distinct()
    return times.select("rev_ts", epoch_ms(F.col("rev_ts")).alias("epoch_ms"), utc_iso(F.col("rev_ts")).alias("iso"))


def log_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid log revision of every title (no cutoff), origin ``log``."""
    return R.newest_by_title(valid_log(spark, data_dir)).withColumn("origin", F.lit("log"))


def merged_snapshot(spark: SparkSession, data_dir: str, base_path: str | None = None) -> SnapshotStore:
    """Store the log snapshot, set aside unusable feed events, and upsert the usable ones by title."""
    base = base_path or fresh_path(spark, "snapshot")
    store = SnapshotStore(spark, f"{base}/snapshot")
    store.create(log_snapshot(spark, data_dir))
    events = FD.dedupe_feed(revision_feed(spark, data_dir))
    FD.feed_rejections(events).write.parquet(f"{base}/rejected_events")
    store.upsert(FD.usable_updates(events))
    return store


def snapshot_merge_from_feed(spark: SparkSession, data_dir: str, base_path: str | None = None) -> DataFrame:
    """The log's latest-revision snapshot with the feed upserted: newest revision of every page."""
    return merged_snapshot(spark, data_dir, base_path).read()


def revision_archive(spark: SparkSession, data_dir: str, base_path: str | None = None) -> DataFrame:
    """One clean history of the log and the feed, stored by month: later jobs need not parse text.

    Log records and feed events that can't be used are set aside beside it, with reasons.
    """
    base = base_path or fresh_path(spark, "revision-archive")
    archive = RevisionArchive(spark, f"{base}/revisions")
    # Log and feed are gone through once each. Only records that can't be used keep their text.
    usable = F.col("title").isNotNull() & F.col("links").isNotNull()
    parsed = parsed_log(spark, data_dir, keep_record=True).withColumn("usable", usable)
    log = parsed.select(*R.REVISION_COLUMNS, F.when(~F.col("usable"), F.col("record")).alias("record"), "usable")
    log = stored(log, "parsed-log", by="usable")
    archive.create(R.valid_revisions(log.where("usable")))
    rejected = R.quarantine_records(log.where("NOT usable")).where(F.col("reason") != "bad_time")
    rejected.write.parquet(f"{base}/rejected_records")
    events = FD.dedupe_feed(revision_feed(spark, data_dir))
    usable = FD.rejection_reason(F.col("title"), F.col("links")).isNull()
    events = stored(events.withColumn("usable", usable), "feed-events", by="usable")
    archive.add(FD.usable_updates(events.where("usable")))
    FD.feed_rejections(events.where("NOT usable")).write.parquet(f"{base}/rejected_events")
    return archive.read()


def rank_current_graph(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS, base_path: str | None = None) -> DataFrame:
    """Default-profile ranks of the current graph (archived log plus newer feed)."""
    snapshot = merged_snapshot(spark, data_dir, base_path).read()
    vertices, edges = default_graph(snapshot)
    return pagerank(vertices, edges, rounds)


def rank_update_from_feed(spark: SparkSession, data_dir: str, tolerance: float = 2e-7, base_path: str | None = None) -> DataFrame:
    """Store the log's page ranks, then bring them up to date with the feed, redoing only what its changes reach."""
    base = base_path or fresh_path(spark, "rank-update")
    store = SnapshotStore(spark, f"{base}/snapshot")
    store.create(log_snapshot(spark, data_dir))
    old = store.read()
    vertices, edges = default_graph(old)
    # With no ranks yet, every page is new.
    none = spark.createDataFrame([], "title string, rank double")
    rests = U.rests_of_changes(none, edges.limit(0), edges.limit(0), vertices)
    first = U.settled_changes(edges, rests, tolerance)
    U.updated_ranks(none, first, vertices).select("title", "rank").write.parquet(f"{base}/ranks")
    ranks = spark.read.schema(none.schema).parquet(f"{base}/ranks")
    events = FD.dedupe_feed(revision_feed(spark, data_dir))
    FD.feed_rejections(events).write.parquet(f"{base}/rejected_events")
    changed = store.upsert(FD.usable_updates(events))
    before = weighted_edges(old.join(changed.select("title"), "title", "left_semi"))
    vertices, edges = default_graph(store.read())
    rests = U.rests_of_changes(ranks, before, weighted_edges(changed), vertices)
    U.updated_ranks(ranks, U.settled_changes(edges, rests, tolerance), vertices).write.parquet(f"{base}/updated_ranks")
    return spark.read.schema("title string, rank_before double, rank double").parquet(f"{base}/updated_ranks")


# Reference SQL (DuckDB) over a view named revision_feed.
FEED_DEDUPE_SQL = """
SELECT event_id, page_id, rev_id, title, rev_ts, ingested_at, editor, minor, links, comment FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS n FROM revision_feed)
WHERE n = 1"""

_DEDUPED_CTE = f"deduped AS ({FEED_DEDUPE_SQL})"

FEED_VALIDATION_SQL = f"""WITH {_DEDUPED_CTE}
SELECT event_id, CASE WHEN title IS NULL OR title = '' THEN 'no_title' ELSE 'no_links' END AS reason
FROM deduped WHERE title IS NULL OR title = '' OR links IS NULL"""

LATE_FEED_EVENTS_SQL = f"""WITH {_DEDUPED_CTE},
d AS (SELECT *, (epoch_us(ingested_at) - epoch_us(rev_ts)) / 1e6 AS delay_seconds FROM deduped WHERE rev_ts IS NOT NULL)
SELECT event_id, title, rev_ts, ingested_at, delay_seconds, CASE WHEN delay_seconds > 3600 THEN 'late' ELSE 'early' END AS kind
FROM d WHERE delay_seconds > 3600 OR delay_seconds < 0"""

FORMAT_TIMESTAMPS_SQL = """
SELECT DISTINCT rev_ts, epoch_us(rev_ts) // 1000 AS epoch_ms, strftime(timezone('UTC', rev_ts), '%Y-%m-%dT%H:%M:%SZ') AS iso
FROM revision_feed WHERE rev_ts IS NOT NULL"""

SNAPSHOT_MERGE_FROM_FEED_SQL = f"""WITH {PARSED_REVISIONS_CTE}, {_DEDUPED_CTE},
candidates AS (
  SELECT title, rev_id, ts, links, 'log' AS origin FROM valid
  UNION ALL
  SELECT title, rev_id, rev_ts AS ts, list_filter(links, lambda x: x <> '') AS links, 'feed' AS origin
  FROM deduped WHERE title IS NOT NULL AND title <> '' AND links IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title
                               ORDER BY ts DESC NULLS LAST, rev_id DESC NULLS LAST, links DESC, origin DESC) AS n
  FROM candidates)
SELECT title, rev_id, ts, links, origin FROM ranked WHERE n = 1"""

REVISION_ARCHIVE_SQL = f"""WITH {PARSED_REVISIONS_CTE}, {_DEDUPED_CTE}
SELECT *, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month FROM (
  SELECT title, rev_id, ts, links FROM valid
  UNION
  SELECT title, rev_id, rev_ts, list_filter(links, lambda x: x <> '')
  FROM deduped WHERE title IS NOT NULL AND title <> '' AND links IS NOT NULL)"""

# Default-profile ranks of the log snapshot with the feed upserted.
RANK_CURRENT_GRAPH_SQL = f"""WITH current AS ({SNAPSHOT_MERGE_FROM_FEED_SQL}),
edges AS (
  SELECT DISTINCT src, dst FROM (SELECT title AS src, unnest(links) AS dst FROM current) WHERE dst <> src),
vertices AS (SELECT title FROM current UNION SELECT dst FROM edges),
w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS share_of_src FROM edges),
r0 AS (SELECT title, 1.0::DOUBLE AS rank FROM vertices),
{rounds_sql(10)}
SELECT title, rank FROM r10"""
