"""Whitened embeddings against exact integers and a plain eigendecomposition."""

import numpy as np
import pytest

from clvforge.llm import whitening


def vectors(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")


def test_components_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(700, 9)) @ rng.normal(size=(9, 9)) + 3).astype(np.float32)
    data[:, 8] = data[:, 0]  # one dimension says nothing new
    data[5] = data[6]
    odd = [None, [], [float("nan")] * 9, [None] + [1.0] * 8, [float("inf")] + [0.0] * 8]
    rows = whitening.whitened_components(vectors(spark, [*data.tolist(), *odd]).repartition(7)).collect()
    steps = np.floor(64 * data.astype(float)).astype(int) + 1_000_000
    n, sums = len(data), steps.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    assert len(rows) == n * 8 and {r.n for r in rows} == {n}
    assert max(r.identity_error for r in rows) < 1e-9
    got = np.zeros((n, 8))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[r.component - 1] / np.var(steps, axis=0).sum(), rel=1e-9)
        assert r.deviation == int(((n * steps[r.vec_id] - sums) ** 2).sum())
    expected = (steps - sums / n) @ axes / np.sqrt(values)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-6


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_small_eigenvalues_keep_their_digits(size):
    rng = np.random.default_rng(size)
    scales = 10.0 ** -np.arange(size).clip(max=5)
    axes = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values, found = whitening.jacobi(whitening.pivoted_cholesky(axes * scales @ axes.T))
    assert values == pytest.approx(np.sort(scales)[::-1], rel=1e-8)
    assert np.abs(found.T @ found - np.eye(size)).max() < 1e-12


def test_large_counts_stay_exact():
    steps = np.array([[5_000_000, -3], [7, 11]])
    model = whitening.Whitening(10**9, [10**15 + 1, 17], np.eye(2), np.ones(2), 1.0)
    assert model.deviations(steps) == [sum((10**9 * int(x) - s) ** 2 for x, s in zip(row, model.sums)) for row in steps]


def test_vectors_that_do_not_vary_and_no_rows(spark):
    assert whitening.whitened_components(vectors(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whitened_components(vectors(spark, [None])).count() == 0
    with pytest.raises(ValueError, match="2 to 3 entries"):
        whitening.whiten(vectors(spark, [[1.0, 2.0], [1.0, 2.0, 3.0]]))
