"""Clustering and searching embeddings against plain Python. All vectors are made up for the tests."""

import hashlib
import math
import random

from cohortforge.llm.centroids import assign_clusters, fit_centroids
from cohortforge.llm.exact_search import top_matches


def table(spark, rows):
    return spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v]) for i, v in rows], "id long, vector array<float>")


def vectors(rng, n, size, spread):
    """Tight bunches and loose vectors, with repeated ones among them."""
    out = []
    for i in range(n):
        middle = random.Random(i % 5).choices(range(-3, 4), k=size)
        out.append([m + rng.randrange(-8, 9) / 8 * (spread if i % 3 else 5) for m in middle] if i % 10 else list(out[i // 2] if i else middle))
    return out


def whole(v):
    return [math.floor(256 * x) for x in v]


def plain_clusters(rows, k, rounds, seed):
    rows = [(i, whole(v)) for i, v in rows]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    centroids = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]]
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v), []).append(v)
        centroids = [[sum(x) // len(members[c]) for x in zip(*members[c])] if c in members else old for c, old in enumerate(centroids)]
    return centroids, {(i, nearest(v), apart(v, centroids[nearest(v)])) for i, v in rows}


def test_clusters_equal_plain_rounds(spark):
    rows = list(enumerate(vectors(random.Random(1), 300, 6, 0.3)))
    odd = [(900, None), (901, [1.0] * 5), (902, [None] + [1.0] * 5), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [])]
    data = table(spark, rows + odd).repartition(5)
    for k in (1, 7, 400):
        centroids, expected = plain_clusters(rows, k, 3, 2)
        got = fit_centroids(data, k, 3, size=6)
        assert got.tolist() == centroids
        assert {tuple(r) for r in assign_clusters(data, got).collect()} == expected
    assert assign_clusters(data.limit(0), fit_centroids(data.limit(0), 3, 2, size=6)).count() == 0


def plain_search(queries, data, k):
    score = {}
    for q, a in queries:
        for i, b in data:
            if i != q:
                value = sum(x * y for x, y in zip(whole(a), whole(b)))
                score.setdefault(q, {})[i] = max(value, score.get(q, {}).get(i, value))
    best = {q: sorted(s.items(), key=lambda x: (-x[1], x[0]))[:k] for q, s in score.items()}
    return {(q, rank, i, value) for q, found in best.items() for rank, (i, value) in enumerate(found, 1)}


def test_search_equals_scoring_every_pair(spark):
    rows = list(enumerate(vectors(random.Random(2), 400, 8, 0.1)))
    rows += rows[:30] * 3 + [(7, [9.0] * 8), (8, [2.0] * 3), (9, [])]
    odd = [(None, [9.0] * 8), (901, None), (902, [None, 1.0]), (903, [float("inf")] * 8)]
    data = table(spark, rows + odd).repartition(4)
    queries = data.where("id % 9 = 0 or id = 7 or id > 900 or id is null")
    asked = [(i, v) for i, v in rows if i % 9 == 0 or i == 7]
    for k, pivots, cell_rows, block in ((5, 16, 20, 17), (3, 64, 1000, 1000), (1000, 4, 1000, 1000)):
        got = {tuple(r) for r in top_matches(queries, data, k, pivots, cell_rows, block).collect()}
        assert got == plain_search(asked, rows, k)
    assert top_matches(queries, data.limit(0)).count() == 0 and top_matches(queries.limit(0), data).count() == 0
