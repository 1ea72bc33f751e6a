"""Eigenvectors of symmetric matrices by spectral divide and conquer.

The orthogonal polar factor of a shifted matrix has the eigenvalues 1 and -1:
1 where the matrix's own lie above the shift. It gives projectors onto the two
invariant subspaces, in which the problem is solved again, until every
subspace holds equal eigenvalues only. Matrices here have one row per
dimension of a vector, so they are small whatever the table's size.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically
    weighted Halley steps (QDWH), which need no inverse and no more than seven steps."""
    size = len(a)
    x, low = a / np.linalg.norm(a), EPS
    while 1 - low > EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        weight = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        x = b / c * x + (weight - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
    # One Newton-Schulz step removes what rounding has left.
    return x @ (3 * np.eye(size) - x @ x) / 2


def _split(a: np.ndarray, spread: float) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first ``rank`` columns span the upper invariant subspace."""
    size, middle = len(a), np.trace(a) / len(a)
    rng = np.random.default_rng(size)
    # The mean has eigenvalues on both sides; a little beside it, too. A shift
    # that meets an eigenvalue gives no projector, and another one is tried.
    shift = middle
    while True:
        upper = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(upper))
        if 0 < rank < size and np.linalg.norm(upper @ upper - upper) < 1e-10:
            break
        shift = middle + rng.uniform(-0.5, 0.5) * spread / size
    basis = rng.standard_normal((size, size))
    for _ in range(2):
        basis = np.hstack([upper @ basis[:, :rank], basis[:, rank:] - upper @ basis[:, rank:]])
        basis = np.linalg.qr(basis)[0]
    return basis, rank


def _solve(a: np.ndarray, scale: float) -> np.ndarray:
    size = len(a)
    spread = np.linalg.norm(a - np.trace(a) / size * np.eye(size))
    if size == 1 or spread <= size * EPS * scale:
        return np.eye(size)
    basis, rank = _split(a, spread)
    parts = []
    for columns in (basis[:, :rank], basis[:, rank:]):
        inner = columns.T @ a @ columns
        parts.append(columns @ _solve((inner + inner.T) / 2, scale))
    return np.hstack(parts)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of symmetric ``a`` in falling order, and their unit vectors as columns."""
    vectors = _solve(a, np.linalg.norm(a))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
