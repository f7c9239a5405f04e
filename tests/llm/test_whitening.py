"""Whitening against numpy's eigenvectors and exact integer sums."""

from __future__ import annotations

import os

import numpy as np
import pytest

from pkgvault.llm import jobs
from pkgvault.llm.whitening import eigen_components, polar_factor, whiten_vectors


@pytest.mark.parametrize("values", [
    [5.0, 3, 2, 1], [1.0, 0, -1], [4.0, 4, 4, 1, 1], [1e6, 1, 1e-3, 1e-6], [7.0], [2.0, 2, 2],
    list(range(40)), [1e3, *[1.0] * 20, 0, 0]])
def test_eigen_components(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    found, vectors = eigen_components(a)
    scale = max(map(abs, values))
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * scale * len(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * scale * len(values)


def test_polar_factor_is_the_sign_of_the_eigenvalues():
    a = np.array([[2.0, 1], [1, -3]])
    values, vectors = np.linalg.eigh(a)
    assert np.allclose(polar_factor(a), vectors * np.sign(values) @ vectors.T, atol=1e-14)


def test_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 6)) * [9, 5, 5, 3, 1, 0] @ rng.standard_normal((6, 6)) * 20).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [rows[0], (None, x[1].tolist(), "x"), (900, None, "x"), (901, [], "x"), (902, [1, 2], "x")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<long>, component string").repartition(5)
    found = whiten_vectors(table, 4).toPandas()
    kept = np.vstack((x, x[:2]))
    n, total = len(kept), kept.sum(0)
    values, vectors = np.linalg.eigh(np.cov(kept.T, bias=True))
    assert len(found) == 4 * n and set(found.n) == {n} and found.identity_error.max() < 1e-10
    assert found.vec_id.isna().sum() == 4 and (found.vec_id == 0).sum() == 8
    for r in found[found.vec_id.notna()].itertuples():
        v = x[int(r.vec_id)]
        e, axis = values[-r.component], vectors[:, -r.component]
        assert r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(v, total))
        assert abs(abs(r.whitened) - abs((v - total / n) @ axis / np.sqrt(e))) < 1e-8
        assert abs(r.explained - e / values.sum()) < 1e-10


def test_nothing_to_whiten(spark):
    schema = "vec_id long, vector array<long>"
    assert whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], schema)).count() == 0
    line = whiten_vectors(spark.createDataFrame([(1, [0, 5]), (2, [2, 5])], schema)).collect()
    assert sorted(abs(r.whitened) for r in line) == pytest.approx([1, 1]) and {r.explained for r in line} == {1.0}


def test_all_embeddings(spark):
    found = jobs.whitened_embeddings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).toPandas()
    assert found.identity_error.max() < 1e-8 and found.groupby("vec_id").component.nunique().eq(32).all()
