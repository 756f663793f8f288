"""Revision feed operators: redelivery removal, validation, delay monitoring and snapshot upserts.

The feed delivers typed revisions (``event_id, page_id, rev_id, title, rev_ts,
ingested_at, editor, minor, links, comment``). Redelivered events repeat an
``event_id`` with a later ``ingested_at``; the first arrival is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED_COLUMNS = ["event_id", "page_id", "rev_id", "title", "rev_ts", "ingested_at", "editor", "minor", "links", "comment"]
SNAPSHOT_COLUMNS = ["title", "rev_id", "ts", "links", "origin"]


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per ``event_id``: the row with the least ``ingested_at``, all columns as stored.

    A min over a struct led by ``ingested_at`` is combined partially before the
    shuffle, so a heavily redelivered event never gathers all its copies.
    """
    rest = [c for c in FEED_COLUMNS if c not in ("event_id", "ingested_at")]
    first = F.min(F.struct("ingested_at", *rest)).alias("_f")
    return feed.groupBy("event_id").agg(first).select(
        "event_id", *[F.col(f"_f.{c}").alias(c) for c in FEED_COLUMNS if c != "event_id"]
    ).select(*FEED_COLUMNS)


def rejection_reason(title, links):
    """Why a feed event cannot update the link graph, or NULL."""
    return F.when(title.isNull() | (title == ""), "no_title").when(links.isNull(), "no_links")


def feed_rejections(events: DataFrame) -> DataFrame:
    """``event_id, reason`` of events that cannot update the graph."""
    return (
        events.withColumn("reason", rejection_reason(F.col("title"), F.col("links")))
        .where(F.col("reason").isNotNull())
        .select("event_id", "reason")
    )


def usable_updates(events: DataFrame) -> DataFrame:
    """Usable events as snapshot rows: ``title, rev_id, ts, links`` (empty-string links removed), origin ``feed``."""
    return events.where(rejection_reason(F.col("title"), F.col("links")).isNull()).select(
        "title",
        "rev_id",
        F.col("rev_ts").alias("ts"),
        F.array_remove("links", "").alias("links"),
        F.lit("feed").alias("origin"),
    )


def late_events(events: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Events that arrived more than ``late_after_seconds`` after their event time, or before it."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("rev_ts")) / F.lit(1_000_000.0)
    return (
        events.where(F.col("rev_ts").isNotNull())
        .withColumn("delay_seconds", delay)
        .withColumn(
            "kind",
            F.when(F.col("delay_seconds") > late_after_seconds, "late").when(F.col("delay_seconds") < 0, "early"),
        )
        .where(F.col("kind").isNotNull())
        .select("event_id", "title", "rev_ts", "ingested_at", "delay_seconds", "kind")
    )


def winners(rows: DataFrame) -> DataFrame:
    """Per title, the row with the greatest ts, then rev_id, then links (NULLs lowest).

    On a complete tie an existing ``log`` row is kept over an identical ``feed``
    row, so replaying an update never changes a row's origin.
    """
    best = F.max(F.struct("ts", "rev_id", "links", "origin")).alias("_w")
    return rows.groupBy("title").agg(best).select("title", "_w.rev_id", "_w.ts", "_w.links", "_w.origin")
