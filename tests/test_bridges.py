"""Bridge pages against a search that lists every shortest path. Small graphs are made up for these tests."""

import random
from collections import defaultdict

import pytest
from linkrank.plans import graphs


def plain_betweenness(titles, edges):
    """Lengths and counts of shortest paths for all pairs, then each page's part in each pair."""
    follow = defaultdict(set)
    for src, dst in edges:
        follow[src].add(dst)
    length, ways = {}, {}
    for start in titles:
        length[start], ways[start], level = {start: 0}, defaultdict(int, {start: 1}), [start]
        while level:
            after = []
            for page in level:
                for other in follow[page]:
                    if other not in length[start]:
                        length[start][other] = length[start][page] + 1
                        after.append(other)
                    if length[start][other] == length[start][page] + 1:
                        ways[start][other] += ways[start][page]
            level = after
    total = dict.fromkeys(titles, 0.0)
    for start in titles:
        for end, clicks in length[start].items():
            for page in length[start].keys() - {start, end} if end != start else ():
                if length[start][page] + length[page].get(end, len(titles)) == clicks:
                    total[page] += ways[start][page] * ways[page][end] / ways[start][end]
    pairs = (len(titles) - 1) * (len(titles) - 2)
    return {title: value / pairs if pairs > 0 else 0.0 for title, value in total.items()}


def test_bridges_of_the_wiki(spark, sf0001):
    titles = [row.title for row in graphs.graph_vertices_at_cutoff(spark, sf0001).collect()]
    edges = [tuple(row) for row in graphs.link_edges_at_cutoff(spark, sf0001).collect()]
    found = {row.title: row.betweenness for row in graphs.bridge_pages(spark, sf0001).collect()}
    assert found == pytest.approx(plain_betweenness(titles, edges), abs=0.01) and max(found.values()) > 0
