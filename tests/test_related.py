"""Communities, near titles and related pages against plain versions. Small rows are made up for these tests."""

import random
from collections import Counter, defaultdict

from linkrank.operators.communities import page_communities
from linkrank.operators import related
from linkrank.operators.related import nearest_titles, related_pages
from linkrank.plans import graphs
from planmetrics import counted


def quality(links, community):
    """Share of links inside communities beyond what their pages' numbers of links explain."""
    ends, inside = Counter(), 0
    for a, b in links:
        ends[community[a]] += 1
        ends[community[b]] += 1
        inside += community[a] == community[b]
    return inside / len(links) - sum((n / 2 / len(links)) ** 2 for n in ends.values())


def louvain(links):
    """The community of each page, found by moving one page at a time and merging communities until nothing gains."""
    weights = defaultdict(Counter)
    for a, b in links:
        weights[a][b] += 1
        weights[b][a] += 1
    total = 2 * len(links)
    home = {page: page for page in weights}
    while True:
        community = {node: node for node in weights}
        ends = {node: sum(near.values()) for node, near in weights.items()}
        sizes, moved, merged = dict(ends), True, False
        while moved:
            moved = False
            for node in sorted(weights):
                own = community[node]
                sizes[own] -= ends[node]
                near = Counter({own: 0})
                for other, weight in weights[node].items():
                    if other != node:
                        near[community[other]] += weight
                best = max(near, key=lambda c: (near[c] - ends[node] * sizes[c] / total, c == own))
                if near[best] - near[own] - ends[node] * (sizes[best] - sizes[own]) / total > 1e-9:
                    community[node], moved, merged = best, True, True
                sizes[community[node]] += ends[node]
        home = {page: community[node] for page, node in home.items()}
        if not merged:
            return home
        smaller = defaultdict(Counter)
        for node, near in weights.items():
            for other, weight in near.items():
                smaller[community[node]][community[other]] += weight
        weights = smaller


def check_communities(rows, titles, edges):
    links = {tuple(sorted(edge)) for edge in edges}
    found = {row.title: row.community for row in rows}
    assert len(rows) == len(found) and set(found) == set(titles)
    members = defaultdict(set)
    for title, community in found.items():
        members[community].add(title)
    near = defaultdict(set)
    for a, b in links:
        if found[a] == found[b]:
            near[a].add(b)
            near[b].add(a)
    for community, pages in members.items():
        reached, queue = {community}, [community]
        for page in queue:
            queue += near[page] - reached
            reached |= near[page]
        assert reached == pages and community == min(pages)
    assert all(row["size"] == len(members[row.community]) for row in rows)
    if links:
        assert quality(links, found) >= 0.9 * quality(links, louvain(links))
    return members


def frames(spark, titles, edges):
    return spark.createDataFrame([(t,) for t in titles], "title string"), spark.createDataFrame(sorted(edges), "src string, dst string")


def test_communities_of_small_graphs(spark):
    rng = random.Random(5)
    titles = [f"p{i:02}" for i in range(48)]
    dense = {(a, b) for at in range(0, 40, 10) for a in titles[at : at + 10] for b in titles[at : at + 10] if a != b and rng.random() < 0.6}
    edges = dense | {(titles[at], titles[at + 10]) for at in (3, 13, 23)}
    members = check_communities(page_communities(*frames(spark, titles, edges)).collect(), titles, edges)
    assert sorted(map(len, members.values())) == [1] * 8 + [10] * 4
    pages, none = frames(spark, titles, edges)
    assert page_communities(pages, none.limit(0)).where("title = community AND size = 1").count() == 48


def test_communities_of_the_wiki(spark, sf0001):
    titles = [row.title for row in graphs.graph_vertices_at_cutoff(spark, sf0001).collect()]
    edges = [tuple(row) for row in graphs.link_edges_at_cutoff(spark, sf0001).collect()]
    check_communities(graphs.page_communities(spark, sf0001).collect(), titles, edges)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_titles_equal_comparing_all(spark):
    rng = random.Random(9)
    words = {"".join(rng.choices("abé𝄞", k=rng.randint(1, 9))) for _ in range(300)} | {"x" * 300, "x" * 150 + "y" + "x" * 149, ""}
    words = sorted(words)
    rng.shuffle(words)
    missing, existing = words[:120], words[120:]
    expected = set()
    for title in missing:
        near = [(edits(title, other), other) for other in existing]
        least = min(near)[0]
        expected |= {(title, other, n) for n, other in near if n == least <= 2}
    there = [spark.createDataFrame([(w,) for w in part], "title string") for part in (missing, existing)]
    assert {tuple(row) for row in nearest_titles(*there).collect()} == expected
    assert nearest_titles(there[0], there[1].limit(0)).count() == 0


def test_related_pages_are_ranked_by_common_linkers(spark):
    edges = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("b", "z"), ("c", "z"), ("c", "w"), ("d", "alone")]
    found = related_pages(spark.createDataFrame(edges, "src string, dst string"), 2).collect()
    assert sorted((r.title, r.position, r.related, r.shared, round(r.similarity, 3)) for r in found) == [
        ("w", 1, "z", 1, 0.5), ("x", 1, "y", 2, 1.0), ("x", 2, "z", 1, 0.333), ("y", 1, "x", 2, 1.0), ("y", 2, "z", 1, 0.333),
        ("z", 1, "w", 1, 0.5), ("z", 2, "x", 1, 0.333),
    ]


def test_links_of_hubs_are_not_paired_up(spark, monkeypatch):
    rng = random.Random(4)
    titles = [f"p{i:02}" for i in range(60)]
    edges = {(f"hub{at}", title) for at in range(3) for title in titles if rng.random() < 0.6}
    edges |= {(f"s{at}", title) for at in range(25) for title in rng.sample(titles[:40], 3)}
    linkers = defaultdict(set)
    for src, dst in edges:
        linkers[dst].add(src)
    expected = set()
    for title, own in linkers.items():
        near = [(-len(own & other) / len(own | other), -len(own & other), name) for name, other in linkers.items() if name != title and own & other]
        expected |= {(title, at, name, -shared, round(-share, 9)) for at, (share, shared, name) in enumerate(sorted(near)[:4], 1)}
    monkeypatch.setattr(related, "HUB_LINKS", 10)
    found = related_pages(spark.createDataFrame(sorted(edges), "src string, dst string"), 4).collect()
    assert {(r.title, r.position, r.related, r.shared, round(r.similarity, 9)) for r in found} == expected and len(found) == len(expected)


def test_pages_of_the_same_hubs_are_compared_once(spark, monkeypatch):
    # Each page has another number of linkers, but all have the same two hubs.
    titles = [f"p{at:02}" for at in range(40)]
    edges = [(hub, title) for hub in ("hub1", "hub2") for title in titles]
    edges += [(f"{title}-s{n}", title) for at, title in enumerate(titles) for n in range(at)]
    monkeypatch.setattr(related, "HUB_LINKS", 10)
    found = related_pages(spark.createDataFrame(edges, "src string, dst string"), 2)
    rows = {(r.title, r.position): (r.related, r.shared, round(r.similarity, 9)) for r in found.collect()}
    expected = {}
    for at, title in enumerate(titles):
        first = [n for n in range(3) if n != at][:2]
        expected |= {(title, place): (titles[n], 2, round(2 / (at + n + 2), 9)) for place, n in enumerate(first, 1)}
    assert rows == expected
    # Far fewer than the 40 * 40 pairs of pages.
    assert max(counted(found, "Join", "numOutputRows")) < 400


def test_one_common_hub_and_several(spark, monkeypatch):
    rng = random.Random(8)
    edges = {(f"hub{hub}", f"p{at:03}") for at in range(150) for hub in rng.sample(range(6), rng.choice((1, 1, 2, 2, 3, 6)))}
    edges |= {(f"p{at:03}-s{n}", f"p{at:03}") for at in range(150) for n in range(rng.choice((0, 0, 1, 4)))}
    linkers = defaultdict(set)
    for src, dst in edges:
        linkers[dst].add(src)
    expected = set()
    for title, own in linkers.items():
        near = [(-len(own & other) / len(own | other), -len(own & other), name) for name, other in linkers.items() if name != title and own & other]
        expected |= {(title, at, name, -shared, round(-share, 9)) for at, (share, shared, name) in enumerate(sorted(near)[:3], 1)}
    monkeypatch.setattr(related, "HUB_LINKS", 10)
    found = related_pages(spark.createDataFrame(sorted(edges), "src string, dst string"), 3).collect()
    assert {(r.title, r.position, r.related, r.shared, round(r.similarity, 9)) for r in found} == expected and len(found) == len(expected)
