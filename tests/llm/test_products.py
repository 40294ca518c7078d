"""Exact inner-product search against a comparison of all pairs."""

import numpy as np
import pytest

from ledgerlight.llm import ball_trees, queries

SCHEMA = "vec_id long, embedding array<double>, score string"


def expected(rows, asked, k):
    """Best rows of each query by plain sorting."""
    found = {}
    for name, query in asked:
        near = [(-int(np.dot(query, x)), key) for key, x in rows if key != name]
        found[name] = [(key, -s) for s, key in sorted(near)[:k]]
    return found


def answers(result):
    found = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def whole(vector):
    return np.floor(1024 * np.array(vector, float)).astype(int)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(ball_trees, "QUERY_BLOCK", 20)
    monkeypatch.setattr(ball_trees, "SAMPLE_ROWS", 30)
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(6, 8))
    vectors = middles[rng.integers(0, 6, 1500)] + spread * rng.normal(size=(1500, 8))
    vectors[700:760] = vectors[3]  # ties
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(5)
    result = ball_trees.highest_products(df, df.where("vec_id % 25 = 0"), k=7)
    stored = [(i, whole(v)) for i, v in rows]
    assert answers(result) == expected(stored, stored[::25], 7)


def test_balls_below_the_current_score_stay_shut(monkeypatch):
    rng = np.random.default_rng(2)
    middles = np.eye(16) * 5000
    vectors = (middles[np.arange(8000) % 16] + rng.integers(-50, 50, (8000, 16))).astype(int)
    best = ball_trees.Best(np.array([0]), vectors[:1], np.full(1, -np.inf), 10)
    seen = []
    take = best._take
    monkeypatch.setattr(best, "_take", lambda asked, keys, scores: (seen.append(len(keys)), take(asked, keys, scores)))
    best.search(np.arange(8000), vectors)
    assert sum(seen) < 2000
    assert list(zip(best.found[1], best.found[2])) == expected(list(enumerate(vectors)), [(0, vectors[0])], 10)[0]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 2.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]),
        (5, [None, 1.0]), (6, [0.0, 0.0]), (7, [1.0]), (None, [9.0, 9.0]), (8, [-1.0, -0.0005]),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = answers(ball_trees.highest_products(df, df))
    assert sorted(found) == [0, 1, 6, 8]
    assert found[0] == [(1, 5242880), (1, 5242880), (6, 0), (8, -1024 * 1024 - 2048)]
    assert [key for key, _ in found[6]] == [0, 1, 1, 8]
    assert ball_trees.highest_products(df.limit(0), df.limit(0)).count() == 0
    assert ball_trees.highest_products(df, df.limit(0)).count() == 0


def test_large_numbers_stay_exact(spark):
    big = 2.0**20 + 1 / 1024
    df = spark.createDataFrame([(0, [big, big], ""), (1, [big, big - 1 / 1024], ""), (2, [big, big], "")], SCHEMA)
    found = answers(ball_trees.highest_products(df, df.where("vec_id = 0"), k=2))
    x = 2**30 + 1
    assert found[0] == [(2, 2 * x * x), (1, x * x + x * (x - 1))]


def test_stored_embeddings(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=5).tolist(), "") for i in range(250)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = [(i, whole(v)) for i, v, _ in rows]
    assert answers(queries.highest_products(spark, str(tmp_path))) == expected(stored, stored[::100], 10)
