"""Mutual groups, updated ranks, restored revisions and phrases against plain versions. Small rows are made up for these tests."""

import math
import random
from collections import defaultdict

from linkrank.operators import history as H
from linkrank.operators import phrases, rank_update, structure
from linkrank.operators.phrases import search_phrases, typical_pairs
from linkrank.plans import feed, graphs, history
from linkrank.session import stored
from planmetrics import counted


def reachable(follow, start):
    seen, queue = {start}, [start]
    for page in queue:
        for other in follow[page]:
            if other not in seen:
                seen.add(other)
                queue.append(other)
    return seen


def plain_groups(titles, edges):
    """Each page's group: what it reaches and is reached from."""
    there, back = defaultdict(set), defaultdict(set)
    for src, dst in edges:
        there[src].add(dst)
        back[dst].add(src)
    group = {}
    for title in sorted(titles):
        if title not in group:
            members = reachable(there, title) & reachable(back, title)
            group |= dict.fromkeys(members, (title, len(members)))
    return group


def test_mutual_groups_of_small_graphs(spark):
    rng = random.Random(3)
    titles = [f"p{i:02}" for i in range(60)]
    ring = [(titles[i], titles[(i + 1) % 20]) for i in range(20)]
    edges = {*ring, *((a, b) for a, b in (rng.sample(titles[20:], 2) for _ in range(45))), ("p30", "p05"), ("p01", "p59")}
    frames = spark.createDataFrame([(t,) for t in titles], "title string"), spark.createDataFrame(sorted(edges), "src string, dst string")
    for there, frame in ((edges, frames[1]), ({(b, a) for a, b in edges}, frames[1].toDF("dst", "src"))):
        found = {row.title: (row.group_title, row["size"]) for row in structure.mutual_groups(frames[0], frame).collect()}
        assert found == plain_groups(titles, there)
    alone = structure.mutual_groups(frames[0], frames[1].limit(0)).collect()
    assert all(row.title == row.group_title and row["size"] == 1 for row in alone) and len(alone) == 60


def test_mutual_groups_of_the_wiki(spark, sf0001):
    titles = [row.title for row in graphs.graph_vertices_at_cutoff(spark, sf0001).collect()]
    edges = [tuple(row) for row in graphs.link_edges_at_cutoff(spark, sf0001).collect()]
    found = {row.title: (row.group_title, row["size"]) for row in graphs.mutual_reach_groups(spark, sf0001).collect()}
    assert found == plain_groups(titles, edges) and max(size for _, size in found.values()) > 1


def settled(snapshot):
    """Ranks of a snapshot, repeated until nothing moves."""
    links = {row.title: set(row.links) - {row.title} for row in snapshot.collect()}
    ranks = dict.fromkeys({*links, *(dst for found in links.values() for dst in found)}, 1.0)
    for _ in range(200):
        new = dict.fromkeys(ranks, 0.15)
        for title, found in links.items():
            for dst in found:
                new[dst] += 0.85 * ranks[title] / len(found)
        ranks = new
    return ranks


def test_updated_ranks_equal_ranking_anew(spark, sf0001):
    before = settled(feed.log_snapshot(spark, sf0001))
    after = settled(feed.snapshot_merge_from_feed(spark, sf0001))
    found = feed.rank_update_from_feed(spark, sf0001).collect()
    assert {row.title for row in found} == set(after)
    for row in found:
        assert math.isclose(row.rank, after[row.title], rel_tol=1e-6)
        assert (row.rank_before is None) == (row.title not in before)
        assert row.rank_before is None or math.isclose(row.rank_before, before[row.title], rel_tol=1e-6)


def test_restored_revisions_equal_going_through_each_history(spark, sf001):
    revisions = [tuple(row) for row in history._timed_distinct(spark, sf001).collect()]
    by_title = defaultdict(list)
    for title, rev_id, ts, links in revisions:
        by_title[title].append((ts, -1 if rev_id is None else rev_id, links))
    expected = []
    for title, own in by_title.items():
        own.sort()
        last = {}
        for at, (ts, rev_id, links) in enumerate(own):
            state = frozenset(links) - {title}
            if state in last and last[state] < at - 1:
                back = own[last[state]]
                expected.append((title, rev_id, ts, back[1], back[0], at - last[state] - 1))
            last[state] = at
    known = [(r.title, -1 if r.rev_id is None else r.rev_id, r.ts, -1 if r.restored_rev_id is None else r.restored_rev_id, r.restored_ts, r.undone)
             for r in history.restored_revisions(spark, sf001).collect()]
    assert sorted(known) == sorted(expected) and expected


def test_a_null_revision_is_the_oldest_of_its_time(spark):
    rows = [("p", 1, 1, ["a"]), ("p", None, 2, ["b"]), ("p", 2, 2, ["a", "p", "a"]), ("p", 3, 3, ["a"]), ("q", 1, 1, ["a"])]
    revs = spark.createDataFrame(rows, "title string, rev_id long, at long, links array<string>").selectExpr(
        "title", "rev_id", "timestamp_seconds(at) AS ts", "links"
    )
    assert [(r.title, r.rev_id, r.restored_rev_id, r.undone) for r in H.restored_states(revs).collect()] == [("p", 2, 1, 1)]


def test_phrases_of_any_length(spark):
    lines = [("f", 1, "a b a b a"), ("f", 1, "a b a b a"), ("g", 1, "a b"), ("g", 2, "c"), ("h", 1, "b a"), ("e", 1, "")]
    frame = spark.createDataFrame(lines, "source string, line_no long, line string")
    phrases = spark.createDataFrame([(["a", "b"],), (["a", "b", "a"],), (["c"],), (["x", "y"],), ([],)], "words array<string>")
    found = search_phrases(frame, phrases).orderBy("phrase", "position").collect()
    assert [(r.phrase, r.position, r.source, r.occurrences) for r in found] == [
        ("a b", 1, "f", 2), ("a b", 2, "g", 1), ("a b a", 1, "f", 2), ("c", 1, "g", 1)
    ]
    assert search_phrases(frame, phrases.limit(0)).count() == typical_pairs(frame.limit(0)).count() == 0


def test_only_searched_phrases_are_moved_between_tasks(spark, monkeypatch):
    moved = []

    def watched(df, name):
        if name == "phrase-hits":
            df.collect()
            moved.extend(counted(df, "ShuffleExchangeExec", "shuffleRecordsWritten"))
        return stored(df, name)

    monkeypatch.setattr(phrases, "stored", watched)
    lines = [("f", at, f"a b {' '.join(f'w{at}-{n}' for n in range(30))}") for at in range(20)]
    wanted = spark.createDataFrame([(["a", "b"],), (None,), (["a", None],)], "words array<string>")
    found = search_phrases(spark.createDataFrame(lines, "source string, line_no long, line string"), wanted)
    assert [(r.phrase, r.source, r.occurrences) for r in found.collect()] == [("a b", "f", 20)]
    # The lines have over 600 runs of two words.
    assert 0 < max(moved) < 60


def test_phrases_that_share_a_hash_value_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PHRASE_SLOTS", 1)
    lines = [("f", 1, "a b c a b"), ("g", 1, "b c"), ("g", 2, None)]
    frame = spark.createDataFrame(lines, "source string, line_no long, line string")
    found = search_phrases(frame, spark.createDataFrame([(["a", "b"],), (["x", "y"],)], "words array<string>"))
    assert [(r.phrase, r.source, r.occurrences) for r in found.collect()] == [("a b", "f", 2)]


def test_rank_changes_are_passed_on_in_one_chain(spark, monkeypatch):
    plans = []

    def watched(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(rank_update, "stored", watched)
    edges = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.5), ("b", "a", 1.0)], "src string, dst string, weight double")
    rests = spark.createDataFrame([("a", 0.15), ("b", 0.15), ("c", 0.15)], "title string, rest double")
    ranks = {row.title: row.added for row in rank_update.settled_changes(edges, rests, 1e-9).collect()}
    assert math.isclose(ranks["a"], 0.15 + 0.85 * ranks["b"], rel_tol=1e-6) and math.isclose(ranks["b"], ranks["c"], rel_tol=1e-6)
    # The changes are read once, however many rounds follow.
    assert all(plan.count("Scan parquet") == 1 for plan in plans[1:])


def test_groups_are_searched_by_number(spark, monkeypatch):
    moved = []
    monkeypatch.setattr(structure, "stored", lambda df, name: moved.append(df.dtypes) or stored(df, name))
    vertices = spark.createDataFrame([("b",), ("a",), ("c",)], "title string")
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "src string, dst string")
    assert sorted(map(tuple, structure.mutual_groups(vertices, edges).collect())) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]
    assert moved and all(kind == "bigint" for columns in moved for _, kind in columns)
