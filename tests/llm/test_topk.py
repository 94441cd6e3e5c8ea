"""Exact top-k search against all products."""

from __future__ import annotations

import numpy as np

from shopstar.llm.topk import BallTree, _search, top_k
from tests.llm.support import rows

VECTORS = "vec_id long, embedding array<float>, rank int"


def test_equals_all_products_with_ties_and_odd_rows(spark):
    chance = np.random.default_rng(1)
    made = [(i, [float(x) for x in chance.integers(-3, 4, 4) / 7], 1) for i in range(900)]
    made += [(2000 + i, [0.5, 0.5, 0.5, 0.5], 1) for i in range(400)]  # one frequent vector
    odd = [(5000, None, 1), (5001, [0.5, None, 0.5, 0.5], 1), (5002, [9.0, float("nan"), 9.0, 9.0], 1),
           (5003, [9.0, float("inf"), 9.0, 9.0], 1), (None, [9.0, 9.0, 9.0, 9.0], 1)]
    table = spark.createDataFrame(made + odd, VECTORS)
    ids = np.array([m[0] for m in made])
    whole = np.floor(256 * np.array([m[1] for m in made], np.float32).astype(float))
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want += [(int(ids[q]), r, int(ids[i]), int(scores[i])) for r, i in enumerate(best, 1)]
    for block in (4096, 10):
        found = top_k(table, table.where("vec_id % 50 = 0"), block_queries=block, shard_rows=300)
        assert rows(found, "query_id", "rank", "vec_id", "score") == sorted(want, key=repr)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [-1.0], 1), (1, [-1.0], 1)], VECTORS)
    found = top_k(table, table.where("vec_id = 0"))
    assert rows(found, "*") == [(0, 1, 1, -65536), (0, 2, 1, -65536)]
    assert top_k(table, table.where("vec_id > 5")).count() == 0
    assert top_k(table.where("vec_id > 5"), table).count() == 0


def test_large_negative_products(spark):
    made = [(i, [-1000.0 + i / 256] + [0.0] * 3, 1) for i in range(1, 700)] + [(1000, [1000.0, 0.0, 0.0, 0.0], 1)]
    table = spark.createDataFrame(made, VECTORS)
    found = rows(top_k(table, table.where("vec_id = 1000"), shard_rows=600), "rank", "vec_id")
    assert found == [(r, 700 - r) for r in range(1, 6)]


def test_other_lengths_take_no_part(spark):
    table = spark.createDataFrame([(0, [1.0, 1.0], 1), (1, [1.0], 1), (2, [], 1), (3, [2.0, 0.0], 1), (4, [], 1),
                                   (5, [3.0], 1)], VECTORS)
    assert rows(top_k(table, table.where("vec_id < 3")), "query_id", "vec_id", "score") == [
        (0, 3, 131072), (1, 5, 196608), (2, 4, 0)]


def test_bounds_hold_and_subtrees_are_skipped():
    chance = np.random.default_rng(2)
    points, queries = chance.integers(-99, 99, (1000, 8)) * 1.0, chance.integers(-99, 99, (20, 8)) * 1.0
    tree = BallTree(points, 50)
    assert sorted(tree.order) == list(range(1000))
    for node, (start, stop) in enumerate(zip(tree.starts, tree.stops)):
        assert ((points[tree.order[start:stop]] @ queries.T).max(axis=0) <= tree.bounds(node, queries)).all()
    groups = np.repeat(np.eye(8) * 1000, 1000, axis=0) + chance.normal(0, 1, (8000, 8))
    best = np.full((1, 5), -np.inf), np.full((1, 5), -1)
    visited = _search(np.arange(8000), groups, np.array([-1]), np.eye(8)[:1] * 1.0, best)
    assert visited < BallTree(groups).halves.count(0)  # fewer nodes than there are leaves
    assert sorted(best[1][0]) == sorted(np.argsort(-groups[:, 0])[:5])
