"""Whitening against numpy's own eigenvectors and exact whole-number arithmetic."""

import numpy as np
import pytest

from labelflow.llm.eigen import leading_eigenpairs
from labelflow.llm.whitening import complete_vectors, fit_whitening, on_grid, whiten


@pytest.mark.parametrize("kind", ["random", "steep", "equal", "repeated", "zero"])
@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_eigenpairs(size, kind):
    rng = np.random.default_rng(size)
    turned, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = {"random": rng.random(size), "steep": np.logspace(0, -9, size), "equal": np.ones(size),
              "repeated": np.repeat([4.0, 4.0, 1.0, 1.0, 1.0], size)[:5 * size:5], "zero": np.zeros(size)}[kind]
    matrix = turned * values @ turned.T
    found, vectors = leading_eigenpairs(matrix, 8)
    np.testing.assert_allclose(found, np.sort(np.linalg.eigvalsh(matrix))[::-1][:8], atol=1e-13)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-13)


def whitened(spark, rows, components=3):
    vectors = complete_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation string"), "embedding")
    vectors = vectors.select("vec_id", "deviation", on_grid("embedding", 64, 1_000_000).alias("vector"))
    fitted = fit_whitening(vectors, components=components)
    return fitted, {r.vec_id: r for r in whiten(vectors, fitted).collect()} if fitted else {}


def test_matches_numpy_on_distinct_vectors(spark):
    data = np.random.default_rng(1).standard_normal((200, 6)).astype(np.float32) * [1, 2, 3, 4, 5, 6]
    rows = [(i, [float(c) for c in v], "own") for i, v in enumerate(data)]
    odd = [(900 + i, rows[0][1], None) for i in range(50)]  # copies don't count
    odd += [(990, None, ""), (991, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (992, [float("nan")] * 6, ""),
            (993, [float("-inf")] * 6, ""), (994, [], ""), (995, [1.0], "")]
    fitted, found = whitened(spark, rows + odd)
    assert set(found) == set(range(200)) | set(range(900, 950))

    grid = np.floor(data.astype(np.float32).astype(np.float64) * 64).astype(int) + 1_000_000
    centred = grid - grid.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 200)
    expected = centred @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([found[i].whitened for i in range(200)])
    np.testing.assert_allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    np.testing.assert_allclose(fitted.explained, values[::-1][:3] / values.sum(), rtol=1e-12)
    assert fitted.n == 200 and fitted.identity_error < 1e-10 and found[900].whitened == found[0].whitened
    sums = [int(s) for s in grid.sum(axis=0)]
    assert found[7].deviation == sum((200 * int(x) - s) ** 2 for x, s in zip(grid[7], sums, strict=True))


def test_flat_directions_have_no_component(spark):
    fitted, found = whitened(spark, [(1, [0.0, 1.0], ""), (2, [1.0, 1.0], ""), (3, [2.0, 1.0], "")])
    assert len(fitted.explained) == 1 and len(found[1].whitened) == 1
    fitted, found = whitened(spark, [(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")])
    assert fitted.explained == [] and found[2].whitened == [] and found[2].deviation == 0


def test_nothing_to_fit(spark):
    assert whitened(spark, []) == (None, {})
    assert whitened(spark, [(1, None, "")]) == (None, {})
