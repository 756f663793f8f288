"""Plan shape: what a round and the parser cost, independent of data size."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkrank.operators import pagerank as PR
from linkrank.operators.revisions import HEADER_LINE_REGEX, parse_revisions, valid_revisions
from linkrank.operators.snapshot_ranks import INSTANTS_AT_ONCE, ranks_at_instants
from linkrank.operators.snapshots import page_states, snapshots_at


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _graph(spark, edges, vertices):
    v = spark.createDataFrame([(t,) for t in vertices], "title string")
    e = spark.createDataFrame(edges, "src string, dst string").groupBy("src", "dst").count().select(
        "src", "dst"
    )
    deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("d"))
    weighted = e.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("d")).alias("weight"))
    return v, weighted


def test_round_has_one_exchange_and_no_python(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        names = [f"p{i}" for i in range(200)]
        rnd = random.Random(1)
        edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(1000)]
        v, e = _graph(spark, [x for x in edges if x[0] != x[1]], names)
        graph = PR.RankGraph(PR.reliable_checkpoint(v), PR.reliable_checkpoint(e))
        two_rounds = graph.step(graph.step(graph.initial()))
        plan = _plan(two_rounds)
        # Exchanges the planner adds: only the partial sums by destination, once per round.
        assert plan.count("ENSURE_REQUIREMENTS") == 2
        assert plan.count("Exchange hashpartitioning(dst") == 2
        for banned in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
            assert banned not in plan
        graph.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_parser_runs_each_regex_once(spark):
    records = spark.createDataFrame([("REVISION 1 2 T 2007-01-01T00:00:00Z u 1\nMAIN a",)], "record string")
    parsed = parse_revisions(records).where(F.col("title").isNotNull() & F.col("links").isNotNull())
    plan = _plan(parsed)
    assert plan.count(HEADER_LINE_REGEX.replace("\\\\", "\\")) == 1


def _model(vertices, edges, rounds):
    out = {}
    for s, d in edges:
        out.setdefault(s, set()).add(d)
    rank = {v: 1.0 for v in vertices}
    for _ in range(rounds):
        total = {v: 0.0 for v in vertices}
        for s, ds in out.items():
            for d in ds:
                if d in total:
                    total[d] += rank[s] / len(ds)
        rank = {v: 0.15 + 0.85 * total[v] for v in vertices}
    return rank


@settings(max_examples=4, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=25),
    st.integers(0, 4),
)
def test_pagerank_matches_plain_model(spark, pairs, rounds):
    vertices = sorted({f"v{a}" for a, _ in pairs} | {f"v{b}" for _, b in pairs})
    edges = sorted({(f"v{a}", f"v{b}") for a, b in pairs if a != b})
    expected = _model(vertices, edges, rounds)
    if not edges:
        edges_df = spark.createDataFrame([], "src string, dst string, weight double")
        v = spark.createDataFrame([(t,) for t in vertices], "title string")
    else:
        v, edges_df = _graph(spark, edges, vertices)
    got = {r["title"]: r["rank"] for r in PR.pagerank(v, edges_df, rounds).collect()}
    assert set(got) == set(expected)
    for k in got:
        assert abs(got[k] - expected[k]) < 1e-12
        assert got[k] >= 0.15 - 1e-12 or rounds == 0


def test_newest_revision_combines_before_the_shuffle(spark):
    from linkrank.operators.revisions import newest_by_title

    # One made-up page owns most rows; partial winners must be combined map-side.
    rows = [("hot", i, f"2007-01-01T00:00:{i % 60:02d}Z") for i in range(500)] + [("cold", 1, "2007-01-01T00:00:00Z")]
    revs = spark.createDataFrame(rows, "title string, rev_id long, ts_text string").select(
        "title", "rev_id", F.to_timestamp("ts_text").alias("ts"), F.array(F.lit("x")).alias("links")
    )
    newest = newest_by_title(revs)
    plan = _plan(newest)
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange")
    got = {r["title"]: r["rev_id"] for r in newest.collect()}
    assert got == {"hot": 479, "cold": 1}


def test_rounds_need_not_sort_the_graph_again(spark):
    graph = PR.RankGraph(*_graph(spark, [("a", "b"), ("b", "c"), ("c", "a")], ["a", "b", "c"]))
    plan = _plan(graph.contributions(PR.reliable_checkpoint(graph.initial())))
    above_cache = plan.split("InMemoryRelation")[0]
    assert "SortMergeJoin [" in above_cache and "Sort [" not in above_cache
    graph.release()


def test_snapshots_read_each_revision_once(spark):
    records = spark.createDataFrame([("REVISION 1 2 T 2007-01-01T00:00:00Z u 1\nMAIN a",)], "record string")
    points = [(1, "2006-01-01T00:00:00Z"), (2, "2008-01-01T00:00:00Z")]
    plan = _plan(snapshots_at(valid_revisions(parse_revisions(records)), points))
    assert plan.count("gettimestamp(") == 1
    assert plan.count("split(") == 1
    assert plan.count("regexp_extract_all(") == 1


def test_ranks_at_many_instants_match_plain_model(spark):
    # Made-up revisions of eight pages, some of them after the last instant or without a time.
    rnd = random.Random(7)
    days = INSTANTS_AT_ONCE + 4
    revs = [
        (f"v{rnd.randrange(8)}", i, rnd.choice([None, *range(1, days + 4)]), [f"v{rnd.randrange(12)}" for _ in range(rnd.randrange(4))])
        for i in range(60)
    ]
    points = [(100 - day, f"2007-01-{day:02d}T00:00:00Z") for day in range(1, days + 1)]
    table = spark.createDataFrame(revs, "title string, rev_id long, day int, links array<string>")
    ts = F.to_timestamp(F.format_string("2007-01-%02dT00:00:00Z", "day"))
    states = page_states(table.select("title", "rev_id", F.when(F.col("day").isNotNull(), ts).alias("ts"), "links"), points)
    for rounds in (0, 3):
        expected = {}
        for day in range(1, days + 1):
            newest = {}
            for title, rev_id, at, links in sorted(revs, key=lambda r: (r[2] or 0, r[1])):
                if (at or 0) <= day:
                    newest[title] = links
            edges = [(title, link) for title, links in newest.items() for link in links if link != title]
            ranks = _model({*newest, *(dst for _, dst in edges)}, edges, rounds)
            expected |= {(100 - day, title): rank for title, rank in ranks.items()}
        rows = ranks_at_instants(states, points, rounds).collect()
        got = {(r["point_id"], r["title"]): r["rank"] for r in rows}
        assert len(rows) == len(got) and got.keys() == expected.keys()
        assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)
