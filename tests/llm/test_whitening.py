"""Whitened vectors against a dense eigenvalue routine, and the exact steps against known answers."""

import numpy as np
import pytest

from shelfcast.llm import queries, whitening


def _check(rows, x, k):
    """``x`` holds each row's rounded vector."""
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.atleast_2d(np.cov(fit.T, bias=True)))
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    expected = (x - fit.mean(axis=0)) @ directions / np.sqrt(values)
    got = np.array([r.whitened for r in rows])
    assert got.shape == expected.shape
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected * signs, atol=1e-8)
    n, sums = len(fit), fit.sum(axis=0).astype(int)
    assert [r.deviation for r in rows] == [int(((n * v.astype(int) - sums) ** 2).sum()) for v in x]
    assert {r.n for r in rows} == {n} and rows[0].identity_error < 1e-9


def test_equals_dense_eigenvectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (300, 12)) * np.arange(1, 13)
    vectors[50:90] = vectors[50]  # copies count once
    docs = spark.createDataFrame([(v.tolist(), "mine") for v in vectors], "embedding array<double>, n string")
    _check(whitening.whiten(docs, components=5).collect(), np.floor(64 * vectors), 5)


def test_odd_rows(spark):
    odd = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [], [1.0, 2.0, 3.0]]
    flat = [[float(i), 7.0] for i in range(4)]  # the second dimension never varies
    docs = spark.createDataFrame([(v,) for v in odd + flat], "embedding array<float>")
    rows = whitening.whiten(docs).collect()
    assert len(rows) == 4 and all(len(r.whitened) == 1 for r in rows) and rows[0].explained == [1.0]
    for some in (docs.limit(0), docs.limit(1), spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<float>")):
        assert all(r.whitened == [] for r in whitening.whiten(some).collect())
    huge = spark.createDataFrame([([1e300, 1.0],), ([-1e300, 2.0],)], "embedding array<double>")
    assert [abs(r.whitened[0]) for r in whitening.whiten(huge).collect()] == pytest.approx([1.0, 1.0])


def test_equal_variances_get_different_directions(spark):
    square = [[a, b, 0.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    rows = whitening.whiten(spark.createDataFrame([(v,) for v in square], "embedding array<double>")).collect()
    white = np.array([r.whitened for r in rows])
    assert white.shape == (4, 2) and np.allclose(white.T @ white / 4, np.eye(2)) and rows[0].identity_error < 1e-12


def test_polynomial_and_roots_are_exact(spark):
    matrix = np.diag([5, 5, 3, 0]).astype(object)
    turn = np.array([[1, 1, 0, 0], [-1, 1, 0, 0], [0, 0, 1, 1], [0, 0, -1, 1]], object)
    matrix = turn.T @ matrix @ turn  # twice the eigenvalues
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -600, 220, -26, 1]
    assert [r / 2 ** 64 for r in whitening.largest_roots(polynomial, 9)] == [10, 10, 6]


def test_products_of_large_numbers_are_exact():
    x = np.array([[1 << 40, -3], [-(1 << 40), 5 << 30]])
    assert (whitening.exact_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_report_has_a_row_for_each_component(spark, sf0001):
    report = queries.whitening_report(spark, sf0001)
    assert report.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding is not null").count()
    assert report.count() == 16 * vectors
