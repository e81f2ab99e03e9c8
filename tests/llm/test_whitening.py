"""Whitening against numpy's covariance and eigenvectors, on vectors that the tests build."""

import numpy as np
import pytest

from tallyframe.llm import bidiagonal, whitening


def random_orthogonal(rng, n):
    return np.linalg.qr(rng.normal(size=(n, n)))[0]


@pytest.mark.parametrize("singular", [
    [5, 4, 3, 2, 1, 1e-4], [3, 3, 3, 3], [5, 5, 4, 4 * (1 + 1e-11), 1, 1, 1, 0, 0], [0, 0, 0], [7], np.logspace(0, -8, 40)])
def test_singular_values_and_vectors(singular):
    rng = np.random.default_rng(3)
    n = len(singular)
    matrix = random_orthogonal(rng, n) * np.asarray(singular, dtype=float) @ random_orthogonal(rng, n)
    values, vectors = bidiagonal.right_singular(matrix)
    largest = max(singular) ** 2 or 1
    assert np.allclose(values / largest, np.sort(np.square(singular, dtype=float))[::-1] / largest, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-9)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-10 * largest)


def test_small_singular_values_keep_their_digits():
    diagonal, above = np.array([1, 1e-5, 1e-9]), np.array([1e-3, 1e-8])
    values = bidiagonal.squared_singular_values(diagonal, above)
    assert np.isclose(np.prod(values), np.prod(diagonal ** 2), rtol=1e-13)


def test_projections_match_the_covariance(spark):
    rng = np.random.default_rng(1)
    made = (rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.1] + 40).tolist()
    rows = [(i, v, "clash") for i, v in enumerate(made)] + [(500 + i, made[0], "x") for i in range(200)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (903, [float("nan")] * 6, ""),
           (904, [float("inf")] * 6, ""), (905, [1.0, 2.0], ""), (None, made[1], "")]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, x string").repartition(5)
    found = whitening.whiten(frame).collect()
    x = np.floor(256 * np.array(made)).astype(np.int64)
    values, vectors = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - x.mean(axis=0)) @ vectors[:, :4] / np.sqrt(values[:4])
    assert len(found) == 4 * (len(rows) + 1)
    assert {r.n for r in found} == {300} and max(r.identity_error for r in found) < 1e-10
    place = {i: i for i in range(300)} | {500 + i: 0 for i in range(200)} | {None: 1}
    signs = {r.component: np.sign(r.whitened * expected[0, r.component - 1]) for r in found if r.vec_id == 0}
    sums = x.sum(axis=0)
    for r in found:
        i, c = place[r.vec_id], r.component - 1
        assert np.isclose(r.whitened, signs[r.component] * expected[i, c], atol=1e-9)
        assert np.isclose(r.explained, values[c] / values.sum(), rtol=1e-10)
        assert r.deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))


def test_vectors_without_variance(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained) for r in same) == [
        (i, c, 1, 0, None, None) for i in (1, 2) for c in (1, 2)]
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 5.0, -float(i)]) for i in range(9)], schema)).collect()
    assert {(r.component, r.whitened is None) for r in line} == {(1, False), (2, True), (3, True)}


def test_deviations_beyond_64_bits_are_null(spark):
    rows = np.array([[2 ** 40, 0], [1, 1]])
    assert whitening.deviations(rows, 3, [2 ** 40 + 1, 1]) == [None, None]
    assert whitening.deviations(np.array([[2 ** 31, 0]]), 1, [1, 0]) == [(2 ** 31 - 1) ** 2]
