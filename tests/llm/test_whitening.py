"""Exact components against numpy's, and exact polynomials against known ones."""

import numpy as np

from ledgerlight.llm import polynomials, queries, whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def test_polynomial_of_known_matrices(spark):
    # (x - 5)**3 (x - 2) x**2
    whole = np.diag([5, 5, 0, 5, 2, 0]).astype(object)
    assert polynomials.characteristic_polynomial(spark, whole) == [0, 0, 250, -275, 105, -17, 1]
    half = np.array([[2, 1, 0], [1, 3, 1], [0, 1, 2]], object)  # (x - 1)(x - 2)(x - 4)
    assert polynomials.characteristic_polynomial(spark, half) == [-8, 14, -7, 1]
    large = half * 10**30
    assert polynomials.characteristic_polynomial(spark, large) == [-8 * 10**90, 14 * 10**60, -7 * 10**30, 1]


def test_roots_with_repeats_and_close_neighbours():
    def expand(roots):
        coefficients = [1]
        for root in roots:
            longer = [0, *coefficients]
            for k, c in enumerate(coefficients):
                longer[k] -= root * c
            coefficients = longer
        return coefficients

    roots, shift = polynomials.largest_roots(expand([10**12 + 1, 10**12, 7, 7, 7, 0]), 9)
    assert [round(r / 2**shift) for r in roots] == [10**12 + 1, 10**12, 7, 7, 7]
    assert polynomials.largest_roots(expand([0, 0]), 2) == ([], 0)


def test_equals_floating_point_components(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 20)) * np.linspace(3, 1, 20)
    rows = [(i, v.tolist(), "") for i, v in enumerate(vectors)] + [(400 + i, vectors[0].tolist(), "") for i in range(50)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_components(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 450 * 16 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for part in range(16):
        one = found[found.component == part + 1].sort_values("vec_id")
        plain = (x - sums / n) @ axes[:, part] / np.sqrt(values[part])
        sign = np.sign(plain @ one.whitened)
        np.testing.assert_allclose(one.whitened * sign, plain, atol=1e-8)
        np.testing.assert_allclose(one.explained, values[part] / values.sum(), rtol=1e-9)
        assert one.deviation.tolist() == ((n * x - sums) ** 2).sum(1).tolist()


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0, 5.0]), (1, [0.0, 1.0, 5.0]), (2, [-1.0, 0.0, 5.0]), (3, [0.0, -1.0, 5.0]), (3, [0.0, -1.0, 5.0]),
        (4, None), (5, [nan, 1.0, 1.0]), (6, [inf, 1.0, 1.0]), (7, [None, 1.0, 1.0]), (8, [1.0]), (None, [1.0, 0.0, 5.0]),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = whitening.whiten(df).collect()
    assert sorted(str(r.vec_id) for r in found) == ["0", "1", "2", "3", "3", "None"]
    # Two directions vary, both alike; the third never does.
    assert {r.n for r in found} == {4} and {tuple(r.explained) for r in found} == {(0.5, 0.5)}
    assert all(abs(sum(x * x for x in r.whitened) - 2) < 1e-12 for r in found)
    assert {int(r.deviation) for r in found} == {(4 * 64) ** 2}
    assert whitening.whiten(df.limit(0)).count() == 0
    assert whitening.whiten(df.where("vec_id = 3")).count() == 0
