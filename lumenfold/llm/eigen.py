"""Eigendecomposition of a scatter matrix using pivoted Cholesky and one-sided Jacobi (Veselic and Hari, 1989).

If ``scatter = L @ L.T`` and the columns of ``L`` are orthogonalised by rotations, those columns are eigenvectors and
their squared norms are the eigenvalues. Small eigenvalues retain their relative accuracy even when the dimensions
differ widely in scale, which matters because whitening divides by them.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(np.float64).eps
# A dimension is treated as linearly dependent once its relative residual is at most this value times the matrix size.
RANK_TOLERANCE = 64 * EPSILON
MAX_SWEEPS = 60


def compute_eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as rows.

    The sign of each eigenvector is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalise(pivoted_cholesky(scatter)[0].T)
    norms = np.linalg.norm(columns, axis=1)
    order = np.argsort(-norms, kind="stable")
    vectors = columns[order] / norms[order, None]
    signs = np.array([np.sign(vector[np.abs(vector).argmax()]) for vector in vectors])
    return np.square(norms[order]), vectors * signs.reshape(-1, 1)


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the Cholesky factor ``L`` of shape ``(size, rank)`` and the pivots. ``L[pivots]`` is lower triangular."""
    size = len(scatter)
    factor, pivots = np.zeros((size, size)), []
    residuals = scatter.diagonal().copy()
    tolerance = RANK_TOLERANCE * size * scatter.diagonal()
    while (is_candidate := residuals > tolerance).any():
        rank = len(pivots)
        pivot = int(np.where(is_candidate, residuals, 0).argmax())
        column = (
            scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        ) / np.sqrt(residuals[pivot])
        column[pivots], column[pivot] = 0, np.sqrt(residuals[pivot])
        factor[:, rank] = column
        residuals -= np.square(column)
        residuals[pivot] = 0
        pivots.append(pivot)
    return factor[:, : len(pivots)], pivots


def orthogonalise(vectors: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations until all rows are orthogonal to working precision. Disjoint pairs are rotated together."""
    vectors = vectors.copy()
    tolerance = EPSILON * max(np.sqrt(vectors.shape[1]), 4)
    for _ in range(MAX_SWEEPS):
        n_rotated = 0
        for first, second in _round_robin_pairs(len(vectors)):
            left, right = vectors[first], vectors[second]
            alpha = np.vecdot(left, left)
            beta = np.vecdot(right, right)
            gamma = np.vecdot(left, right)
            to_rotate = np.flatnonzero(
                np.abs(gamma) > tolerance * np.sqrt(alpha) * np.sqrt(beta)
            )
            zeta = ((beta - alpha)[to_rotate] / (2 * gamma[to_rotate]))[:, None]
            tangent = np.copysign(1, zeta) / (np.abs(zeta) + np.hypot(1, zeta))
            cosine = 1 / np.hypot(1, tangent)
            vectors[first[to_rotate]] = cosine * (
                left[to_rotate] - tangent * right[to_rotate]
            )
            vectors[second[to_rotate]] = cosine * (
                right[to_rotate] + tangent * left[to_rotate]
            )
            n_rotated += len(to_rotate)
        if not n_rotated:
            return vectors
    raise ArithmeticError(f"the rotations have not converged in {MAX_SWEEPS} sweeps")


def _round_robin_pairs(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every pair of indices in ``range(n)`` exactly once, in rounds of disjoint pairs."""
    indices = np.arange(n + n % 2)
    for _ in range(len(indices) - 1):
        first = indices[: len(indices) // 2]
        second = indices[::-1][: len(indices) // 2]
        in_range = np.maximum(first, second) < n
        yield first[in_range], second[in_range]
        indices = np.append(indices[0], np.roll(indices[1:], 1))
