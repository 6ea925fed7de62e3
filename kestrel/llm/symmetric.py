"""Leading eigenvalues and eigenvectors of one small symmetric matrix."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder's reduction: q, the diagonal and the side diagonal of a tridiagonal t with ``a = q t q'``."""
    a, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return q, np.diag(a).copy(), np.diag(a, 1).copy()


def count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of some numbers, by the signs of a Sturm sequence."""
    tiny = EPS * EPS * (np.abs(diagonal).max() + np.abs(side).max(initial=0.0)) + np.finfo(float).tiny
    below, pivot = np.zeros(len(at), int), np.ones(len(at))
    for k, d in enumerate(diagonal):
        pivot = d - at - (side[k - 1] ** 2 / pivot if k else 0.0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def greatest(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The k greatest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(k)  # eigenvalues below each one
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, side, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to k greatest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out.  Vectors come
    from inverse iteration on the tridiagonal form; those of close eigenvalues
    are kept at right angles to each other in every step.
    """
    q, diagonal, side = tridiagonal(a)
    values = greatest(diagonal, side, min(k, len(a)))
    scale = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0.0)
    values = values[values > len(a) * EPS * scale]
    t = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    vectors = np.empty((len(a), len(values)))
    start = np.random.default_rng(0).standard_normal((len(a), len(values)))
    for j, value in enumerate(values):
        cluster = vectors[:, :j][:, values[:j] - value < 1e-3 * scale]
        # a shift of a few units in the last place keeps the system solvable
        shifted = t - (value + (j + 1) * 4 * EPS * scale) * np.eye(len(a))
        v = start[:, j]
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v = v - cluster @ (cluster.T @ v)
        vectors[:, j] = v / np.linalg.norm(v)
    return values, q @ vectors
