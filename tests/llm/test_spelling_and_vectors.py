"""Spelling variants and nearest vectors against plain versions. Words and vectors are made up for these tests."""

import random
from collections import Counter

import numpy as np
import pytest

from linkrank.llm import nearest_vectors, spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_comparing_all_words(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(700)} | {"a" * i for i in (300, 301, 303)}
    words |= {"unique", "uniqeu", "nique", "uniques"}
    times = {word: rng.choice((4, 5, 6, 30, 150, 800)) for word in words}
    rows = [(word,) for word, n in times.items() for _ in range(n)] + [(None,), ("",)]
    kept = {w: n for w, n in times.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-kept[v], v), default=None)
        form[word] = best if best and kept[best] >= 5 * kept[word] else None
    expected = set()
    for word, n in kept.items():
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, n, len(near[word]), kept[form[word]] if form[word] else None))
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string").repartition(5)).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_letter_runs_of_odd_texts(spark, docs_of):
    texts = ["Don't ÉTÉ été_x2 Straße", None, "", "漢字 12"]
    found = Counter(spelling.letter_runs(docs_of(texts)).collect())
    assert found == Counter((0, word) for word in ("don", "t", "ÉtÉ", "été", "x", "straße"))
    assert spelling.spelling_variants(spelling.letter_runs(docs_of(texts))).count() == 0


VECTORS = "id long, vector array<double>"


def exact(rows, query_id, query, count):
    scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id)
    return [i for _, i in scores[:count]]


@pytest.mark.parametrize("block", [nearest_vectors.BLOCK, 700])
def test_most_nearest_vectors_are_found(spark, monkeypatch, block):
    monkeypatch.setattr(nearest_vectors, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 24))
    vectors = centres[rng.integers(0, 8, 3000)] + rng.normal(size=(3000, 24))
    rows = list(enumerate(vectors.tolist()))
    frame = spark.createDataFrame(rows, VECTORS).repartition(4)
    found = nearest_vectors.nearest_vectors(frame, frame.where("id % 60 = 0"), 10).orderBy("query_id", "rank").collect()
    hits = 0
    for query_id in range(0, 3000, 60):
        own = [r for r in found if r.query_id == query_id]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r.score - vectors[query_id] @ vectors[r.id]) < 1e-9 for r in own)
        hits += len({r.id for r in own} & set(exact(rows, query_id, rows[query_id][1], 10)))
    assert hits >= 0.95 * len(found)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    rows += [(None, [1.0, 1.0]), (6, []), (9, [0.5, 1.0]), (8, [0.5, -1.0]), (9, [0.5, 1.0]), (7, [-3.0, 0.0]), (10, [1.0, 1.0, 1.0])]
    frame = spark.createDataFrame(rows, VECTORS)
    found = nearest_vectors.nearest_vectors(frame, frame.where("id IN (0, 1, 2, 10)")).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 8, 0.5), (0, 2, 9, 0.5), (0, 3, 7, -3.0)]
    assert nearest_vectors.nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0
