import math

import numpy as np
import pytest

from ledgerlight.llm import forest

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def brute_force(rows, query, k):
    own, vector = query
    others = [(math.dist(v, vector), i) for i, v in rows if i != own]
    return sorted(others)[:k]


@pytest.mark.parametrize("block", [10_000, 7])
def test_recall_and_exact_scores(spark, monkeypatch, block):
    monkeypatch.setattr(forest, "QUERY_BLOCK", block)
    vectors = np.random.default_rng(0).normal(size=(2000, 16)).astype(np.float32)
    vectors[1000:1600] = vectors[1000]  # one very common vector
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = {}
    for r in forest.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.vec_id)
    hits = 0
    assert set(found) == set(range(0, 2000, 100))
    for query, ranks in found.items():
        assert sorted(ranks) == list(range(1, 11)) and [ranks[i] for i in range(1, 11)] == sorted(ranks.values())
        want = brute_force(rows, rows[query], 10)
        assert all(math.isclose(s, math.dist(rows[query][1], rows[i][1]), abs_tol=1e-12) for s, i in ranks.values())
        hits += len({i for _, i in want} & {i for _, i in ranks.values()})
    assert hits >= 0.9 * 200


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [3.0, 0.0]), (3, [3.0, 0.0])]
    odd = [(4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, []), (None, [1.0, 1.0]), (10, [1.0])]
    table = spark.createDataFrame([(*r, "x", "y") for r in good + odd], SCHEMA)
    found = forest.nearest_neighbours(table, table).orderBy("query_id", "rank").collect()
    near = {q: [r.vec_id for r in found if r.query_id == q] for q in {r.query_id for r in found}}
    assert near == {0: [1, 2, 3], 1: [2, 0, 3], 2: [1, 0, 3], 3: [0, 1, 2]}
    assert forest.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
