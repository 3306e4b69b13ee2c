"""The search for neighbours against a comparison of all vectors."""

import math
import random

import numpy as np

from vigil.llm import neighbours

VECTORS = "vec_id long, embedding array<float>"


def clustered(n, seed=1, size=16):
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(40, size))
    return [(i, [float(np.float32(x)) for x in centres[rnd.integers(40)] + rnd.normal(size=size) * 0.3]) for i in range(n)]


def plain(rows, asked, nearest):
    """All pairs of the usable rows of the usual length."""
    rows = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    sizes = [len(v) for _, v in rows]
    rows = list({(i, tuple(v)) for i, v in rows if len(v) == max(set(sizes), key=sizes.count)})
    for query_id in sorted({i for i, _ in rows if asked(i)}):
        pairs = {(-sum(a * b for a, b in zip(q, v)), i) for own, q in rows if own == query_id for i, v in rows if i != query_id}
        for rank, (score, i) in enumerate(sorted(pairs)[:nearest], 1):
            yield query_id, rank, i, -score


def test_odd_vectors_found_exactly(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(x) for x in (i % 3, i % 5, 1)]) for i in range(0, 90)] + [
        (100, None), (120, [0.0, 0.0, 0.0]), (140, [1.0, None, 2.0]), (160, [nan, 1.0, 1.0]), (180, [inf, 1.0, 1.0]), (200, [1.0, 2.0]), (220, []),
        (None, [9.0, 9.0, 9.0]), (20, [2.0, 0.0, 1.0]), (20, [2.0, 0.0, 1.0]), (40, [7.0, -7.0, 0.5]), (240, [-1.0, -1.0, -1.0])]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3).selectExpr("*", "'x' as leaf", "0 as query_id")
    got = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), nearest=7).collect()
    assert sorted(map(tuple, got)) == list(plain(rows, lambda i: i % 20 == 0, 7))


def test_recall_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    rows = clustered(3000) + [(i, [1.0] * 16) for i in range(3000, 4000)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(4)
    got = [tuple(r) for r in neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), leaf=100).collect()]
    matrix = np.array([v for _, v in rows])
    hits = 0
    for query in range(0, 4000, 20):
        own = [r for r in got if r[0] == query]
        assert [r[1] for r in own] == list(range(1, 21)) and own == sorted(own, key=lambda r: (-r[3], r[2]))
        scores = matrix @ matrix[query]
        assert all(abs(scores[i] - score) < 1e-9 for _, _, i, score in own)
        order = sorted((i for i in range(4000) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len(set(order) & {r[2] for r in own})
    assert hits >= 0.9 * 20 * 200


def test_shared_queue_finds_the_own_leaf_first():
    vectors = np.array([v for _, v in clustered(2000)])
    forest = neighbours.Forest(vectors, float(np.linalg.norm(vectors, axis=1).max()), 4)
    flat = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * forest.length
    for query, leaves in random.Random(1).sample(list(zip(flat, forest.leaves(flat).tolist())), 50):
        found = forest.search(query, 48)
        assert sorted(found) == list(range(48)) and found[0] in leaves
        assert len(set(found[:3]) & set(leaves)) >= 1


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.5])], VECTORS)
    assert neighbours.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
    assert neighbours.nearest_vectors(vectors, vectors.limit(0)).count() == 0
    assert neighbours.nearest_vectors(vectors, vectors).count() == 0


def test_each_task_drops_far_neighbours_before_the_shuffle(spark):
    vectors = spark.createDataFrame(clustered(300), VECTORS)
    plan = neighbours.nearest_vectors(vectors, vectors, leaf=30)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit [query_id" in plan and "collect_list" not in plan
