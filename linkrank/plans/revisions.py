"""Jobs over the raw revision log: parsing, validation, quarantine, snapshots and history statistics.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the stored
tables, plus keyword parameters with the usual defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.timestamps import epoch_ms, utc_month
from linkrank.operators import revisions as R
from linkrank.plans.common import DEFAULT_CUTOFF, cutoff_literal, parsed_log, snapshot_at, valid_log
from linkrank.session import fresh_path
from linkrank.sources.tables import revision_log


def parse_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed revisions (page id, revision id, title, time text, time, links), one per record."""
    return parsed_log(spark, data_dir)


def valid_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable revisions (title and link line present); unreadable times kept as NULL."""
    return valid_log(spark, data_dir)


def quarantine_invalid_records(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Records that cannot be used as timed revisions, with the first failing reason.

    The rejected records are written to their own Parquet table (``out_path`` or
    a fresh folder), which is returned.
    """
    rejected = R.quarantine_records(revision_log(spark, data_dir))
    path = out_path or fresh_path(spark, "quarantined-records")
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def revisions_until_cutoff(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Usable revisions at or before the cutoff (inclusive), unknown times kept."""
    return R.revisions_until(valid_log(spark, data_dir), cutoff_literal(cutoff))


def latest_revision_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each page's newest revision at or before the cutoff, one winner on ties."""
    return R.latest_revision(valid_log(spark, data_dir), cutoff_literal(cutoff))


def latest_revision_merged(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Snapshot where every revision tied for the newest readable time contributes links."""
    merged = R.latest_revision_merged(valid_log(spark, data_dir, keep_record=True), cutoff_literal(cutoff))
    return merged.select("title", "ts", "n_revisions", "links")


def last_edit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest edit time of every page over the whole log."""
    return R.last_edit_time(valid_log(spark, data_dir))


def newest_ties_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Pages whose newest revision at the cutoff is ambiguous (shared time, different records)."""
    revs = R.revisions_until(valid_log(spark, data_dir, keep_record=True), cutoff_literal(cutoff))
    return R.newest_ties(revs).select("title", "ts", "tied", "rev_ids")


def repeated_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record texts occurring more than once in the dump, with their copy count."""
    return R.repeated_records(revision_log(spark, data_dir))


def monthly_edit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct timed revisions and edited pages per UTC calendar month."""
    revs = R.distinct_records(valid_log(spark, data_dir, keep_record=True).where(F.col("ts").isNotNull()))
    return (
        revs.groupBy(utc_month(F.col("ts")).alias("month"))
        .agg(F.count(F.lit(1)).alias("revisions"), F.count_distinct("title").alias("pages"))
    )


def revision_counts_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: distinct revisions, first and last known time, revisions of unknown time."""
    return R.revision_counts(valid_log(spark, data_dir, keep_record=True))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct time texts of headers with at least five tokens: parsed instant and frequency."""
    parsed = parsed_log(spark, data_dir).where(F.col("ts_text").isNotNull())
    return (
        parsed.groupBy("ts_text")
        .agg(F.count(F.lit(1)).alias("records"), F.first("ts").alias("ts"))
        .select("ts_text", "ts", epoch_ms(F.col("ts")).alias("epoch_ms"), "records")
    )


def snapshot_table(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Materialised default-profile snapshot (shared by the graph jobs)."""
    return snapshot_at(spark, data_dir, cutoff)


# Reference SQL (DuckDB) for the parsed log, over a view named revision_log.
# It splits records into lines and picks the last header and link lines with
# list functions, independently of the regular expressions used above.
PARSED_REVISIONS_CTE = """
rl_lines AS (
  SELECT record, string_split(record, chr(10)) AS lines FROM revision_log),
rl_tags AS (
  SELECT record,
         list_filter(lines, lambda l: starts_with(l, 'REVISION ')) AS hs,
         list_filter(lines, lambda l: l = 'MAIN' OR starts_with(l, 'MAIN ')) AS ms
  FROM rl_lines),
rl_tokens AS (
  SELECT record,
         CASE WHEN len(hs) > 0 THEN string_split(hs[-1], ' ') END AS t,
         CASE WHEN len(ms) > 0 THEN list_filter(string_split(substr(ms[-1], 6), ' '), lambda x: x <> '') END AS links
  FROM rl_tags),
parsed AS (
  SELECT record,
         CASE WHEN regexp_full_match(t[2], '[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS page_id,
         CASE WHEN regexp_full_match(t[3], '[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS rev_id,
         CASE WHEN t[4] <> '' THEN t[4] END AS title,
         t[5] AS ts_text,
         CASE WHEN regexp_full_match(t[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN try_strptime(replace(t[5], 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS ts,
         t IS NOT NULL AS has_header,
         links
  FROM rl_tokens),
valid AS (
  SELECT * FROM parsed WHERE title IS NOT NULL AND links IS NOT NULL)"""

PARSE_REVISIONS_SQL = f"""WITH {PARSED_REVISIONS_CTE}
SELECT page_id, rev_id, title, ts_text, ts, links FROM parsed"""

VALID_REVISIONS_SQL = f"""WITH {PARSED_REVISIONS_CTE}
SELECT title, rev_id, ts, links FROM valid"""

LATEST_REVISION_AT_CUTOFF_SQL = f"""WITH {PARSED_REVISIONS_CTE},
until AS (SELECT * FROM valid WHERE ts IS NULL OR ts <= TIMESTAMPTZ '2006-07-01 00:00:00+00'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY ts DESC NULLS LAST, rev_id DESC NULLS LAST, links DESC) AS n
  FROM until)
SELECT title, rev_id, ts, links FROM ranked WHERE n = 1"""

_CUTOFF_SQL = "TIMESTAMPTZ '2006-07-01 00:00:00+00'"

QUARANTINE_INVALID_RECORDS_SQL = f"""WITH {PARSED_REVISIONS_CTE},
reasons AS (
  SELECT record,
         CASE WHEN regexp_full_match(record, '\\n*') THEN 'empty'
              WHEN NOT has_header THEN 'no_header'
              WHEN title IS NULL THEN 'no_title'
              WHEN links IS NULL THEN 'no_links'
              WHEN ts IS NULL THEN 'bad_time' END AS reason
  FROM parsed)
SELECT record, reason FROM reasons WHERE reason IS NOT NULL"""

REVISIONS_UNTIL_CUTOFF_SQL = f"""WITH {PARSED_REVISIONS_CTE}
SELECT title, rev_id, ts, links FROM valid WHERE ts IS NULL OR ts <= {_CUTOFF_SQL}"""

LATEST_REVISION_MERGED_SQL = f"""WITH {PARSED_REVISIONS_CTE},
timed AS (SELECT * FROM valid WHERE ts IS NOT NULL AND ts <= {_CUTOFF_SQL}),
newest AS (SELECT title, max(ts) AS ts FROM timed GROUP BY title),
tied AS (SELECT t.* FROM timed t JOIN newest n ON t.title = n.title AND t.ts = n.ts)
SELECT title, ts, count(DISTINCT record) AS n_revisions, list_sort(list_distinct(flatten(list(links)))) AS links
FROM tied GROUP BY title, ts"""

LAST_EDIT_TIME_SQL = f"""WITH {PARSED_REVISIONS_CTE}
SELECT title, max(ts) AS last_ts FROM valid GROUP BY title"""

NEWEST_TIES_AT_CUTOFF_SQL = f"""WITH {PARSED_REVISIONS_CTE},
timed AS (SELECT DISTINCT record, title, rev_id, ts FROM valid WHERE ts IS NOT NULL AND ts <= {_CUTOFF_SQL}),
newest AS (SELECT title, max(ts) AS ts FROM timed GROUP BY title),
tied AS (SELECT t.* FROM timed t JOIN newest n ON t.title = n.title AND t.ts = n.ts)
SELECT title, ts, count(*) AS tied, list_sort(list(rev_id) FILTER (WHERE rev_id IS NOT NULL)) AS rev_ids
FROM tied GROUP BY title, ts HAVING count(*) >= 2"""

REPEATED_LOG_RECORDS_SQL = f"""WITH {PARSED_REVISIONS_CTE},
copies AS (SELECT record, count(*) AS copies FROM revision_log GROUP BY record HAVING count(*) >= 2)
SELECT c.record, p.title, p.rev_id, c.copies FROM copies c JOIN (SELECT DISTINCT record, title, rev_id FROM parsed) p USING (record)"""

MONTHLY_EDIT_COUNTS_SQL = f"""WITH {PARSED_REVISIONS_CTE},
timed AS (SELECT DISTINCT record, title, ts FROM valid WHERE ts IS NOT NULL)
SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, count(*) AS revisions, count(DISTINCT title) AS pages
FROM timed GROUP BY 1"""

REVISION_COUNTS_PER_PAGE_SQL = f"""WITH {PARSED_REVISIONS_CTE},
d AS (SELECT DISTINCT record, title, ts FROM valid)
SELECT title, count(*) AS revisions, min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE ts IS NULL) AS unknown_time
FROM d GROUP BY title"""

PARSE_TIMESTAMPS_SQL = f"""WITH {PARSED_REVISIONS_CTE}
SELECT ts_text, any_value(ts) AS ts, epoch_ms(any_value(ts)) AS epoch_ms, count(*) AS records
FROM parsed WHERE ts_text IS NOT NULL GROUP BY ts_text"""
