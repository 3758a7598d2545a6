"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of a shifted matrix has the eigenvalue 1 wherever the matrix has one above the shift, and
-1 elsewhere, so it gives the projector onto the invariant subspace above the shift. The matrix is split along
such subspaces again and again until each has one eigenvalue.
"""

from __future__ import annotations

import numpy as np


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the dynamically weighted Halley iteration with QR."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = np.finfo(float).eps / size  # below the least singular value, unless the matrix is singular
    for _ in range(12):
        step = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        a = np.sqrt(1 + step) + np.sqrt(8 - 4 * step + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + step))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        change = np.linalg.norm(new - x)
        x, low = new, min(low * (a + b * low ** 2) / (1 + c * low ** 2), 1.0)
        if change < 1e-12 * size and low > 0.99:
            break
    return x


def _split(matrix: np.ndarray, spread: float) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the invariant subspace above a shift, and their number."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    # All these shifts lie between the least and the largest eigenvalue; one that hits an eigenvalue gives no projector.
    for part in (0.0, 0.5, -0.5, 0.3, -0.3, 0.7, -0.7, 0.1, -0.1, 0.9, -0.9):
        sign = polar_factor(matrix - (middle + part * spread / size) * np.eye(size))
        above = int(round((np.trace(sign) + size) / 2))
        if 0 < above < size and np.abs(sign @ sign - np.eye(size)).max() < 1e-9:
            projector = (sign + np.eye(size)) / 2
            basis = np.random.default_rng(0).normal(size=(size, above))
            for _ in range(3):
                basis, _ = np.linalg.qr(projector @ basis)
            return np.linalg.qr(basis, mode="complete")[0], above
    raise ArithmeticError("no shift separates the eigenvalues")


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues (fewer for a smaller matrix), falling, and their unit eigenvectors as columns.

    Only subspaces that hold some of these are split further. Equal eigenvalues get any basis of their subspace.
    """
    tiny = 8 * np.finfo(float).eps * np.linalg.norm(matrix)
    open_parts = [(matrix, np.eye(len(matrix)))]  # the subspaces with the largest eigenvalues last
    values: list[float] = []
    vectors: list[np.ndarray] = []
    while open_parts and len(values) < k:
        part, basis = open_parts.pop()
        spread = np.linalg.norm(part - np.trace(part) / len(part) * np.eye(len(part)))
        if len(part) == 1 or spread <= tiny:
            values.extend(np.diag(part))
            vectors.extend(basis.T)
            continue
        turned, above = _split(part, spread)
        whole = turned.T @ part @ turned
        open_parts.append((whole[above:, above:], basis @ turned[:, above:]))
        open_parts.append((whole[:above, :above], basis @ turned[:, :above]))
    return np.array(values[:k]), np.array(vectors[:k]).reshape(-1, len(matrix)).T
