"""Jobs without reference SQL, checked against brute-force models and their stated laws."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, comparable
from linkrank.plans import feed, graphs, history, ranking, state, text
from linkrank.plans.common import valid_log


def _ranks(df):
    return {r["title"]: r["rank"] for r in df.collect()}


def _close_maps(a, b, tol=1e-9):
    assert set(a) == set(b)
    for k in a:
        assert math.isclose(a[k], b[k], rel_tol=tol, abs_tol=tol), (k, a[k], b[k])


@pytest.fixture(scope="module")
def timed_revisions(spark, sf001):
    rows = comparable(
        valid_log(spark, sf001, keep_record=True).where(F.col("ts").isNotNull()).dropDuplicates(["record"])
    ).select("title", "rev_id", "ts", "links").collect()
    by_title = defaultdict(list)
    for r in rows:
        by_title[r["title"]].append((r["ts"], -1 if r["rev_id"] is None else r["rev_id"], list(r["links"]), r["rev_id"]))
    for revs in by_title.values():
        revs.sort(key=lambda x: (x[0], x[1], x[2]))
    return by_title


def _own(links, title):
    return sorted(set(x for x in links if x != title))


def test_revision_link_diffs_match_model(spark, sf001, timed_revisions):
    expected = []
    for title, revs in timed_revisions.items():
        prev = []
        for ts, _, links, rev_id in revs:
            cur = _own(links, title)
            expected.append((title, rev_id, ts, sorted(set(cur) - set(prev)), sorted(set(prev) - set(cur))))
            prev = cur
    actual = comparable(history.revision_link_diffs(spark, sf001)).collect()
    assert_same_rows(actual, expected)


def test_link_history_intervals_match_model(spark, sf001, timed_revisions):
    expected = []
    for title, revs in timed_revisions.items():
        states = {}
        for ts, _, links, _ in revs:
            states[ts] = _own(links, title)
        open_since = {}
        for ts in sorted(states):
            cur = set(states[ts])
            for dst in cur - set(open_since):
                open_since[dst] = ts
            for dst in set(open_since) - cur:
                expected.append((title, dst, open_since.pop(dst), ts))
        for dst, since in open_since.items():
            expected.append((title, dst, since, None))
    actual = comparable(history.link_history_intervals(spark, sf001)).collect()
    assert_same_rows(actual, expected)


def test_history_point_equals_single_snapshot(spark, sf001):
    hist = history.rank_history_by_snapshot(spark, sf001)
    at6 = _ranks(hist.where(F.col("point_id") == 6))
    _close_maps(at6, _ranks(ranking.default_ranks(spark, sf001)))


def test_graph_sizes_grow(spark, sf001):
    rows = sorted(history.graph_sizes_by_snapshot(spark, sf001).collect(), key=lambda r: r["cutoff_ts"])
    assert len(rows) == 10
    pages = [r["pages"] for r in rows]
    assert pages == sorted(pages)
    at6 = [r for r in rows if r["point_id"] == 6][0]
    assert at6["vertices"] == graphs.graph_vertices_at_cutoff(spark, sf001).count()
    assert at6["edges"] == graphs.link_edges_at_cutoff(spark, sf001).count()


def test_checkpoint_restart_equals_straight_run(spark, sf001):
    _close_maps(_ranks(ranking.rank_checkpoint_restart(spark, sf001)), _ranks(ranking.default_ranks(spark, sf001)))


def test_resume_four_then_six_equals_ten(spark, sf001, tmp_path):
    rows = state.read_rank_state(spark, sf001)
    ten = _ranks(ranking.resume_state(rows, 10))
    four = ranking.resume_state(rows, 4)
    _close_maps(_ranks(ranking.resume_state(four, 6)), ten)


def test_profile_comparison(spark, sf001):
    rows = ranking.profile_rank_comparison(spark, sf001).collect()
    existing = _ranks(ranking.existing_ranks(spark, sf001))
    assert {r["title"] for r in rows} == set(existing)
    for r in rows:
        assert r["rank_all"] is not None and r["rank_existing"] >= 0.15
        assert math.isclose(r["difference"], r["rank_existing"] - r["rank_all"], abs_tol=1e-12)


def test_current_graph_ignores_redelivery(spark, sf001):
    snap = feed.snapshot_merge_from_feed(spark, sf001)
    assert snap.count() == snap.select("title").distinct().count()
    assert {r["origin"] for r in snap.select("origin").distinct().collect()} <= {"log", "feed"}


def test_converged_ranks_are_a_fixed_point(spark, sf001):
    conv = ranking.rank_until_converged(spark, sf001).collect()
    rounds = {r["rounds"] for r in conv}
    assert len(rounds) == 1
    conv_map = {r["title"]: r["rank"] for r in conv}
    long_run = _ranks(ranking.default_ranks(spark, sf001, rounds=rounds.pop() + 20))
    _close_maps(conv_map, long_run, tol=1e-6)


def test_rank_mass_by_round(spark, sf001):
    rows = {r["round"]: r for r in ranking.rank_mass_by_round(spark, sf001).collect()}
    assert rows[0]["lost"] is None
    assert rows[0]["total_rank"] == graphs.graph_vertices_at_cutoff(spark, sf001).count()
    assert math.isclose(rows[10]["total_rank"], sum(_ranks(ranking.default_ranks(spark, sf001)).values()), rel_tol=1e-9)


def test_state_roundtrip_intact(spark, sf001):
    rows = ranking.state_text_roundtrip(spark, sf001).collect()
    for r in rows:
        assert (r["intact"] is None) == (not r["written"])
        assert r["intact"] in (None, True)


def test_log_text_roundtrip(spark, sf001):
    back = state.log_text_roundtrip(spark, sf001)
    src = spark.read.parquet(f"{sf001}/revision_log.parquet").where(F.col("record") != "")
    assert back.where(F.col("record") != "").exceptAll(src).count() == 0
    assert src.exceptAll(back).count() == 0


def test_log_text_roundtrip_small_splits(spark, sf001, tmp_path):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = state.log_text_roundtrip(spark, sf001, out_path=str(tmp_path / "log"))
        src = spark.read.parquet(f"{sf001}/revision_log.parquet").where(F.col("record") != "")
        assert back.where(F.col("record") != "").exceptAll(src).count() == 0
        assert src.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_sketches_within_bounds(spark, sf001):
    exact = {r["word"]: r["count"] for r in text.word_count_whitespace(spark, sf001).collect()}
    total = sum(exact.values())
    est = text.approx_distinct_words(spark, sf001).collect()[0]["distinct_words"]
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    hitters = {r["word"]: r["est_count"] for r in text.approx_top_words(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= 0.005 * total:
            assert w in hitters
    for w, e in hitters.items():
        assert exact[w] >= 0.0025 * total
        assert abs(e - exact[w]) <= 0.0005 * total


def test_word_count_laws(spark, sf001):
    whole = {r["word"]: r["count"] for r in text.word_count_whitespace(spark, sf001).collect()}
    merged = {r["word"]: r["count"] for r in text.word_count_incremental(spark, sf001).collect()}
    assert merged == whole
    sharded = text.word_count_sharded(spark, sf001).collect()
    assert {r["word"]: r["count"] for r in sharded} == whole
    by_shard = defaultdict(list)
    for r in sharded:
        by_shard[r["shard"]].append((r["rank_in_shard"], r["word"].encode()))
    for rows in by_shard.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        assert [w for _, w in rows] == sorted(w for _, w in rows)


def test_random_walk_tracks_exact_ranks(spark, sf001):
    walk = _ranks(ranking.default_ranks(spark, sf001))
    est = {r["title"]: r["rank"] for r in state.random_walk_pagerank(spark, sf001, walkers=64).collect()}
    assert set(est) == set(walk)
    top = sorted(walk, key=walk.get, reverse=True)[:10]
    for t in top:
        assert abs(est[t] - walk[t]) <= 0.15 * walk[t] + 0.05


def test_graph_summary_agrees_with_parts(spark, sf001):
    row = graphs.graph_summary_at_cutoff(spark, sf001).collect()[0]
    from linkrank.plans import revisions

    assert row["revisions"] == revisions.revisions_until_cutoff(spark, sf001).count()
    assert row["pages"] == revisions.latest_revision_at_cutoff(spark, sf001).count()
    assert row["tied_pages"] == revisions.newest_ties_at_cutoff(spark, sf001).count()
    assert row["vertices"] == graphs.graph_vertices_at_cutoff(spark, sf001).count()
    assert row["edges"] == graphs.link_edges_at_cutoff(spark, sf001).count()
    assert row["link_only"] == graphs.link_only_pages(spark, sf001).count()
    assert row["no_out_links"] == graphs.out_degree_at_cutoff(spark, sf001).where("out_degree = 0").count()
    assert row["self_links"] == graphs.self_link_counts(spark, sf001).agg(F.sum("self_links")).collect()[0][0]


def test_rank_quantiles_are_placed_ranks(spark, sf001):
    ranks = sorted(_ranks(ranking.default_ranks(spark, sf001)).values())
    n = len(ranks)
    for row in ranking.approx_rank_quantiles(spark, sf001).collect():
        target = math.ceil(row["q"] * n)
        places = [i + 1 for i, r in enumerate(ranks) if r == row["rank_at_q"]]
        assert places and min(abs(p - target) for p in places) <= 0.005 * n


def test_tsv_exports(spark, sf001):
    existing = _ranks(ranking.existing_ranks(spark, sf001))
    rows = sorted(ranking.write_rank_tsv(spark, sf001).collect(), key=lambda r: r["position"])
    titles = [r["line"].split("\t")[0] for r in rows]
    assert titles == sorted(existing, key=lambda t: t.encode())
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        title, text = r["line"].split("\t")
        assert float(text) == existing[title]
    import struct

    for r in ranking.rank_tsv_float(spark, sf001).collect():
        assert r["rank"] == struct.unpack("f", struct.pack("f", existing[r["title"]]))[0]


def test_links_text_roundtrip_law(spark, sf001):
    adjacency = {r["title"]: r["links"] for r in graphs.adjacency_at_cutoff(spark, sf001).collect()}
    for r in graphs.links_text_roundtrip(spark, sf001).collect():
        assert r["intact"] == (not any("," in link for link in adjacency[r["title"]]))


def test_state_export_resumes(spark, sf001):
    exported = ranking.graph_state_export(spark, sf001)
    _close_maps(_ranks(ranking.resume_state(exported, 0)), _ranks(exported))
    _close_maps(_ranks(ranking.resume_state(exported, 2)), _ranks(ranking.default_ranks(spark, sf001, rounds=12)))
