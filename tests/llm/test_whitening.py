"""Components and whitened vectors against the library's eigenvalues and exact sums."""

import numpy as np
import pytest

from alertsmith.llm import whitening


def symmetric(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turn * np.array(values, float) @ turn.T


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 2, 1], [5, 5, 5, 5, 5, 1], [5, 5 - 1e-9, 5 - 2e-9, 4, 3, 3], [1e6, 1, 1e-3, 0, 0, 0], [4, 0, 0, 0, 0, 0], [2.0] * 6,
    [3], [3, 1], list(np.linspace(1, 2, 60)), list(0.7 ** np.arange(64)), [1e-20, 1e-21, 1e-22]])
def test_leading_components_equal_the_library(values):
    matrix = (symmetric(values) + symmetric(values).T) / 2
    got, vectors = whitening.leading_components(matrix, 4)
    want = np.sort(values)[::-1][:4]
    want = want[want > 1e-13 * max(want)]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-13 * max(want)) and np.allclose(vectors.T @ vectors, np.eye(len(got)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * got).max() < 1e-13 * max(want) * len(values)


def test_more_components_than_one_interval_holds():
    matrix = symmetric(np.linspace(1, 50, 50) ** 2)
    got, vectors = whitening.leading_components(matrix, 40)
    assert np.allclose(got, np.linspace(50, 11, 40) ** 2) and np.allclose(vectors.T @ vectors, np.eye(40), atol=1e-9)


def test_inertia_counts_eigenvalues():
    matrix = symmetric([3, 1, 0, -2, 8])
    assert [whitening.count_above(*whitening.tridiagonal(matrix), s) for s in (-3, -1, .5, 2, 5, 9)] == [5, 4, 3, 2, 1, 0]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, .5] + 70).tolist()
    # Made-up odd rows: copies, a vector of another length, and ones that can't be used.
    rows = vectors + [vectors[0]] * 200 + [None, [], [1.0], [float("nan")] * 6, [None] * 6, [float("inf")] * 6]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, n string")
    got = {r["vec_id"]: r for r in whitening.whiten(table).collect()}
    assert sorted(got) == list(range(500))
    x = np.floor(np.array(vectors) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    for i in (0, 17, 299, 400):
        own = x[i if i < 300 else 0]
        assert got[i]["n"] == n and int(got[i]["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums))
        want = (own - sums / n) @ turned[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(got[i]["whitened"]), np.abs(want), atol=1e-9)
    assert np.allclose(got[0]["explained"], values[::-1][:4] / values.sum()) and got[0]["identity_error"] < 1e-9


def test_deviations_are_exact_at_any_size():
    model = whitening.Whitening(10 ** 10, [10 ** 15 + 7, -3], np.zeros(0), np.zeros((2, 0)), 0.0)
    x = np.array([[2 ** 40, -5], [100000, 0]])
    assert model.deviations(x) == [sum((10 ** 10 * int(a) - s) ** 2 for a, s in zip(row, model.sums)) for row in x]


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in whitening.whiten(one).collect()] == [(1, 0, [], [])] * 2
    assert whitening.whiten(one.where("vec_id > 5")).count() == 0
