"""Jobs on the link graph and its history that have no reference SQL, against plain versions or laws."""

import math
import unicodedata
from collections import defaultdict

from linkrank.operators import revisions
from linkrank.operators.graph import graph_vertices, link_edges
from linkrank.operators.pagerank import pagerank, pagerank_from
from linkrank.operators.paths import click_distances
from linkrank.plans import feed, graphs, history, ranking, state
from linkrank.sources.revision_archive import RevisionArchive
from planmetrics import counted


def text_lines(path):
    parts = sorted(path.glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def test_click_distances_match_a_plain_search(spark, sf001):
    follow = defaultdict(list)
    for src, dst in graphs.link_edges_at_cutoff(spark, sf001).collect():
        follow[src].append(dst)
    expected = {"Aldermere_Portal": 0}
    queue = list(expected)
    for page in queue:
        for dst in follow[page]:
            if dst not in expected:
                expected[dst] = expected[page] + 1
                queue.append(dst)
    found = dict(graphs.click_distances(spark, sf001).collect())
    titles = {row.title for row in graphs.graph_vertices_at_cutoff(spark, sf001).collect()}
    assert found == {title: expected.get(title) for title in titles}


def test_click_distances_of_a_long_chain(spark):
    snapshot = spark.createDataFrame(
        [("a", ["b", "c"]), ("b", ["c", "a"]), ("c", ["d"]), ("x", ["a"])], "title string, links array<string>"
    )
    edges = link_edges(snapshot)
    vertices = graph_vertices(snapshot, edges)
    assert dict(click_distances(vertices, edges, "a").collect()) == {"a": 0, "b": 1, "c": 1, "d": 2, "x": None}
    assert set(dict(click_distances(vertices, edges, "nowhere").collect()).values()) == {None}


def test_parts_from_all_pages_add_up_to_the_rank(spark):
    edges = spark.createDataFrame(
        [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 1.0)], "src string, dst string, weight double"
    )
    vertices = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "title string")
    total = defaultdict(float)
    for source in "abcd":
        for title, part in pagerank_from(vertices, edges, source, 7).collect():
            total[title] += part
    assert all(math.isclose(total[title], rank) for title, rank in pagerank(vertices, edges, 7).collect())


def test_rank_from_page_is_part_of_the_rank(spark, sf001):
    ranks = {row.title: row.rank for row in ranking.ranks_existing_only(spark, sf001).collect()}
    parts = dict(ranking.rank_from_page(spark, sf001).collect())
    assert all(0 <= parts[title] <= rank + 1e-12 for title, rank in ranks.items()) and parts["Aldermere_Portal"] >= 0.15


def test_missing_link_suggestions(spark, sf001):
    def form(text):
        return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())

    existing = defaultdict(list)
    for row in graphs.adjacency_at_cutoff(spark, sf001).collect():
        existing[form(row.title)].append(row.title)
    missing = graphs.link_only_pages(spark, sf001).collect()
    expected = {(row.title, title, row.in_links) for row in missing for title in existing[form(row.title)]}
    assert {tuple(row) for row in graphs.missing_link_suggestions(spark, sf001).collect()} == expected != set()


def test_rank_history_links(spark, sf001):
    rows = history.rank_history_links(spark, sf001).collect()
    sixth = {row.title: (round(row.rank, 9), row.links) for row in rows if row.point_id == 6}
    assert sixth == {row.title: (round(row.rank, 9), row.links) for row in ranking.graph_state_export(spark, sf001).collect()}
    assert len(rows) == history.rank_history_by_snapshot(spark, sf001).count()


def test_archive_goes_through_the_log_once(spark, tmp_path, monkeypatch):
    # Records and events are made up for this test; some of them are broken.
    good = [f"REVISION 1 {at} p{at % 3} 2006-0{at % 4 + 1}-05T00:00:00Z u 1\nMAIN a b" for at in range(12)]
    untimed = ["REVISION 1 99 p then u 1\nMAIN a"]
    bad = ["", "MAIN a", "MAIN a", "REVISION 1 5  2006-01-05T00:00:00Z u 1\nMAIN a", "REVISION 1 5 p 2006-01-05T00:00:00Z u 1"]
    spark.createDataFrame([(r,) for r in good + good[:2] + untimed + bad], "record string").write.parquet(f"{tmp_path}/revision_log.parquet")
    event = "event_id string, page_id long, rev_id long, title string, rev_ts string, ingested_at string, editor string, minor boolean, links array<string>, comment string"
    events = [
        ("e1", 1, 1, "p1", "2006-02-05", "2006-05-01", "u", False, ["a", "", "b"], None),
        ("e2", 1, 50, "p1", "2006-02-06", "2006-05-01", "u", False, ["c"], None),
        ("e2", 1, 50, "p1", "2006-02-06", "2006-05-02", "u", False, ["c"], None),
        ("e3", 1, 99, "p", None, "2006-05-01", "u", False, ["a"], None),
        ("e4", 1, 51, None, "2006-02-06", "2006-05-01", "u", False, ["c"], None),
        ("e5", 1, 52, "p1", "2006-02-06", "2006-05-01", "u", False, None, None),
    ]
    feed_rows = spark.createDataFrame(events, event).selectExpr("* EXCEPT (rev_ts, ingested_at)", "timestamp(rev_ts) rev_ts", "timestamp(ingested_at) ingested_at")
    feed_rows.write.parquet(f"{tmp_path}/revision_feed.parquet")

    parsed, compared = [], []
    parse, write = revisions.parse_revisions, RevisionArchive._write

    def counted_parse(records, *args, **kwargs):
        parsed.append(records.count())
        return parse(records, *args, **kwargs)

    def counted_write(self, rows, mode):
        rows.collect()
        compared.append(sum(counted(rows, "FileSourceScanExec", "numOutputRows")))
        write(self, rows, mode)

    monkeypatch.setattr(revisions, "parse_revisions", counted_parse)
    monkeypatch.setattr(RevisionArchive, "_write", counted_write)
    found = feed.revision_archive(spark, str(tmp_path), str(tmp_path / "out")).collect()
    # The log's twelve timed revisions and the untimed one; of the feed, only e2 is new.
    assert sorted(r.rev_id for r in found) == [*range(12), 50, 99]
    reasons = spark.read.parquet(f"{tmp_path}/out/rejected_records").collect()
    assert sorted(map(tuple, reasons)) == sorted(zip(bad, ["empty", "no_header", "no_header", "no_title", "no_links"]))
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out/rejected_events").collect())) == [("e4", "no_title"), ("e5", "no_links")]
    # All 20 records are parsed once, and then only the 5 that can't be used.
    assert sum(parsed) == 20 + 5
    # The load's 3 events meet the 3 stored revisions of their month and the untimed one.
    assert compared[1] == 3 + 3 + 1


def test_archive_takes_a_load_twice(spark, sf001, tmp_path):
    stored = feed.revision_archive(spark, sf001, str(tmp_path))
    before = stored.count()
    archive = RevisionArchive(spark, str(tmp_path / "revisions"))
    archive.add(stored.where("month IS NULL OR month > '2007-06-01'"))
    assert archive.read().count() == before
    archive.add(spark.createDataFrame([(None, None, None, ["x"])] * 2, "title string, rev_id long, ts timestamp, links array<string>"))
    assert archive.read().count() == before + 1


def test_changes_between_snapshots(spark, sf001):
    at = [{tuple(r) for r in graphs.link_edges_at_cutoff(spark, sf001, f"{year}-01-01T00:00:00Z").collect()} for year in (2006, 2007)]
    expected = {(*edge, "removed") for edge in at[0] - at[1]} | {(*edge, "added") for edge in at[1] - at[0]}
    assert {tuple(row) for row in history.link_changes_between_snapshots(spark, sf001).collect()} == expected
    ranks = [
        {row.title: row.rank for row in ranking.default_ranks(spark, sf001, f"{year}-01-01T00:00:00Z").collect()}
        for year in (2006, 2007)
    ]
    moved = {row.title: row for row in history.rank_changes_between_snapshots(spark, sf001).collect()}
    assert moved.keys() == ranks[0].keys() | ranks[1].keys()
    for title, row in moved.items():
        for found, expected_ranks in ((row.rank_before, ranks[0]), (row.rank_after, ranks[1])):
            assert found == expected_ranks.get(title) or math.isclose(found, expected_ranks[title])
        assert (row.change is None) == (title not in ranks[0] or title not in ranks[1])


def test_rank_pairs_file(spark, sf001, tmp_path):
    rows = ranking.write_rank_pairs(spark, sf001, out_path=str(tmp_path / "pairs")).orderBy("position").collect()
    assert text_lines(tmp_path / "pairs") == [row.line for row in rows]
    ranks = [float(row.line.rstrip(")").rsplit(",", 1)[1]) for row in rows]
    assert ranks == sorted(ranks, reverse=True) and [row.position for row in rows] == list(range(1, len(rows) + 1))


def test_distinct_link_targets_estimate(spark, sf001):
    exact = {link for row in graphs.valid_log(spark, sf001).select("links").collect() for link in row.links}
    estimate = state.approx_distinct_link_targets(spark, sf001).first()[0]
    assert abs(estimate - len(exact)) <= 0.1 * len(exact)


def test_resumed_round_and_its_files(spark, sf001, tmp_path):
    saved = state.read_rank_state(spark, sf001).collect()
    expected = defaultdict(lambda: 0.15)
    for row in saved:
        links = set(row.links) - {row.title}
        for link in links:
            expected[link] += 0.85 * row.rank / len(links)
    resumed = state.resume_ranks_from_state(spark, sf001, 1, str(tmp_path)).collect()
    assert {row.title for row in resumed} >= {row.title for row in saved}
    assert all(math.isclose(row.rank, expected[row.title]) for row in resumed)
    kept = len(resumed) - spark.read.parquet(str(tmp_path / "not_written")).count()
    assert len(text_lines(tmp_path / "text")) == kept
