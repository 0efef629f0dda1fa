"""Leading eigenpairs of a symmetric matrix: Householder, Sturm counts and inverse iteration.

The matrix is small (one row per dimension of an embedding), whatever the
number of vectors behind it.
"""

from __future__ import annotations

import numpy as np

SPREAD = 1e-3  # eigenvalues closer than this share of the matrix's norm form a cluster
STEPS = 4  # of the inverse iteration; two are nearly always enough


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal, the off-diagonal and the orthogonal ``q`` with ``matrix = q t q'``."""
    a = np.array(matrix, np.float64)
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if not np.any(v[1:]):
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        # The reflection 1 - 2 v v' from both sides, as one symmetric update of rank two.
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
        a[k, k + 1:] = a[k + 1:, k]
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value: the negative pivots of the shifted matrix."""
    tiny = np.finfo(np.float64).tiny ** 0.5
    pivots = diagonal[0] - at
    below = (pivots < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivots = d - at - e * e / np.where(np.abs(pivots) < tiny, -tiny, pivots)
        below += pivots < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected until doubles lie side by side."""
    radius = np.abs(np.concatenate((off, [0]))) + np.abs(np.concatenate(([0], off)))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    high += np.abs(high) * 1e-15
    rank = len(diagonal) - np.arange(count)  # so many eigenvalues lie below any value above the wanted one
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    count = min(count, n)
    scale = np.abs(matrix).max(initial=0.0)
    if not count or not scale:
        return np.zeros(count), np.eye(n)[:, :count]
    diagonal, off, q = tridiagonalise(matrix / scale)
    values = leading_eigenvalues(diagonal, off, count)
    norm = np.abs(values).max(initial=0.0)
    shifted = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors = np.zeros((n, count))
    random = np.random.default_rng(5)
    first = 0  # of the cluster
    for i, value in enumerate(values):
        if i and values[i - 1] - value > SPREAD * norm:
            first = i
        # Values in a cluster are set apart a little, and so is each from the matrix's own.
        system = shifted - (value + (1 + i - first) * 4 * np.finfo(np.float64).eps * norm) * np.eye(n)
        v = random.standard_normal(n)
        for _ in range(STEPS):
            v = np.linalg.solve(system, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= vectors[:, first:i] @ (vectors[:, first:i].T @ v)
        vectors[:, i] = v / np.linalg.norm(v)
    return values * scale, q @ vectors
