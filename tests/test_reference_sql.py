"""Jobs compared row by row with independent DuckDB SQL over the same stored tables."""

import duckdb
import pytest
from pyspark.sql import types as T

from rowcompare import assert_same_rows, comparable
from linkrank.plans import feed, graphs, ranking, revisions, state, text

CASES = [
    (revisions.parse_revisions, revisions.PARSE_REVISIONS_SQL),
    (revisions.valid_revisions, revisions.VALID_REVISIONS_SQL),
    (revisions.latest_revision_at_cutoff, revisions.LATEST_REVISION_AT_CUTOFF_SQL),
    (graphs.link_edges_at_cutoff, graphs.LINK_EDGES_AT_CUTOFF_SQL),
    (graphs.graph_vertices_at_cutoff, graphs.GRAPH_VERTICES_AT_CUTOFF_SQL),
    (ranking.rank_log_all, ranking.RANK_LOG_ALL_SQL),
    (ranking.rank_log_existing, ranking.RANK_LOG_EXISTING_SQL),
    (text.word_count_whitespace, text.WORD_COUNT_WHITESPACE_SQL),
    (text.word_count_space, text.WORD_COUNT_SPACE_SQL),
    (feed.feed_dedupe, feed.FEED_DEDUPE_SQL),
    (revisions.quarantine_invalid_records, revisions.QUARANTINE_INVALID_RECORDS_SQL),
    (revisions.revisions_until_cutoff, revisions.REVISIONS_UNTIL_CUTOFF_SQL),
    (revisions.latest_revision_merged, revisions.LATEST_REVISION_MERGED_SQL),
    (revisions.last_edit_time, revisions.LAST_EDIT_TIME_SQL),
    (revisions.newest_ties_at_cutoff, revisions.NEWEST_TIES_AT_CUTOFF_SQL),
    (revisions.repeated_log_records, revisions.REPEATED_LOG_RECORDS_SQL),
    (revisions.monthly_edit_counts, revisions.MONTHLY_EDIT_COUNTS_SQL),
    (revisions.revision_counts_per_page, revisions.REVISION_COUNTS_PER_PAGE_SQL),
    (revisions.parse_timestamps, revisions.PARSE_TIMESTAMPS_SQL),
    (graphs.adjacency_at_cutoff, graphs.ADJACENCY_AT_CUTOFF_SQL),
    (graphs.out_degree_at_cutoff, graphs.OUT_DEGREE_AT_CUTOFF_SQL),
    (graphs.in_degree_at_cutoff, graphs.IN_DEGREE_AT_CUTOFF_SQL),
    (graphs.self_link_counts, graphs.SELF_LINK_COUNTS_SQL),
    (graphs.link_only_pages, graphs.LINK_ONLY_PAGES_SQL),
    (ranking.initial_ranks, ranking.INITIAL_RANKS_SQL),
    (ranking.rank_contributions, ranking.RANK_CONTRIBUTIONS_SQL),
    (ranking.pagerank_one_round, ranking.PAGERANK_ONE_ROUND_SQL),
    (ranking.rank_order, ranking.RANK_ORDER_SQL),
    (ranking.ranks_existing_only, ranking.RANKS_EXISTING_ONLY_SQL),
    (ranking.top_ranked_pages, ranking.TOP_RANKED_PAGES_SQL),
    (feed.feed_validation, feed.FEED_VALIDATION_SQL),
    (feed.late_feed_events, feed.LATE_FEED_EVENTS_SQL),
    (feed.format_timestamps, feed.FORMAT_TIMESTAMPS_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.corpus_token_totals, text.CORPUS_TOKEN_TOTALS_SQL),
    (text.tokenize_whitespace, text.TOKENIZE_WHITESPACE_SQL),
    (feed.snapshot_merge_from_feed, feed.SNAPSHOT_MERGE_FROM_FEED_SQL),
    (feed.rank_current_graph, feed.RANK_CURRENT_GRAPH_SQL),
    (state.read_rank_state, state.READ_RANK_STATE_SQL),
    (state.rank_table_from_state, state.RANK_TABLE_FROM_STATE_SQL),
    (text.tokenize_space, text.TOKENIZE_SPACE_SQL),
    (text.tokenizer_disagreements, text.TOKENIZER_DISAGREEMENTS_SQL),
    (text.corpus_word_index, text.CORPUS_WORD_INDEX_SQL),
    (feed.revision_archive, feed.REVISION_ARCHIVE_SQL),
    (graphs.neighbour_clustering, graphs.NEIGHBOUR_CLUSTERING_SQL),
    (graphs.related_pages, graphs.RELATED_PAGES_SQL),
    (text.typical_word_pairs, text.TYPICAL_WORD_PAIRS_SQL),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in ["revision_log", "revision_feed", "corpus_lines", "rank_state_lines"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    actual = comparable(df).collect()
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(f"epoch_us({field.name}) AS {field.name}")
        else:
            cols.append(field.name)
    expected = duck.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    assert_same_rows(actual, expected)
