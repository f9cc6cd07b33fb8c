"""Eigendecomposition of a scatter matrix using pivoted Cholesky and one-sided Jacobi rotations.

Rotating the columns of a factor L leaves ``L @ L.T`` unchanged. Once the columns are orthogonal,
they are parallel to the eigenvectors and their squared norms are the eigenvalues. Working on the
factor preserves the relative accuracy of small eigenvalues (Veselic and Hari, 1989).
"""

from collections.abc import Iterator

import numpy as np

MAX_SWEEPS = 60

_EPSILON = np.finfo(np.float64).eps


def compute_eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as rows.

    Signs are chosen so that each vector's largest-magnitude entry is positive.
    """
    columns = orthogonalise_columns(pivoted_cholesky(scatter))
    eigenvalues = np.square(columns).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")
    eigenvectors = (columns / np.sqrt(eigenvalues)).T[order]
    for vector in eigenvectors:
        vector *= np.sign(vector[np.argmax(np.abs(vector))])
    return eigenvalues[order], eigenvectors


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor of shape ``(size, rank)`` that is triangular in pivot order.

    Each step pivots on the dimension with the largest residual variance. A dimension is skipped
    once its residual is within rounding error of zero, relative to its own original variance.
    """
    size = len(scatter)
    residual = scatter.diagonal().copy()
    factor = np.zeros((size, size))
    tolerance = 16 * size * _EPSILON * residual
    is_unpivoted = np.ones(size, bool)
    for rank in range(size):
        candidates = np.where(is_unpivoted & (residual > tolerance), residual, 0)
        pivot = np.argmax(candidates)
        if not candidates[pivot]:
            return factor[:, :rank]
        column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = is_unpivoted * column / np.sqrt(residual[pivot])
        residual -= np.square(factor[:, rank])
        is_unpivoted[pivot] = False
    return factor


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate column pairs until all are orthogonal, vectorising over disjoint pairs."""
    columns = factor.T.copy()
    tolerance = 4 * np.sqrt(len(factor)) * _EPSILON
    for _ in range(MAX_SWEEPS):
        n_rotated = sum(
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        )
        if not n_rotated:
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def _round_robin_pairs(n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield rounds of disjoint index pairs that together cover every column pair exactly once."""
    indices = np.arange(n_columns + n_columns % 2)
    for _ in range(len(indices) - 1):
        left_idx = indices[: len(indices) // 2]
        right_idx = indices[::-1][: len(indices) // 2]
        is_valid = np.maximum(left_idx, right_idx) < n_columns
        yield left_idx[is_valid], right_idx[is_valid]
        indices[1:] = np.roll(indices[1:], 1)


def _apply_jacobi_rotations(
    columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise each pair in place using the smaller rotation angle.

    Returns the number of pairs that were not already orthogonal within ``tolerance``.
    """
    left = columns[left_idx]
    right = columns[right_idx]
    alpha = np.vecdot(left, left)
    beta = np.vecdot(right, right)
    gamma = np.vecdot(left, right)
    exceeds_tolerance = np.abs(gamma) > tolerance * np.sqrt(alpha) * np.sqrt(beta)
    # A rotation that is negligible for a large-norm column still corrects a much smaller one.
    should_rotate = exceeds_tolerance | (gamma != 0) & (
        np.abs(gamma) < tolerance * np.abs(beta - alpha)
    )
    gap = (beta - alpha)[should_rotate, None]
    two_gamma = 2 * gamma[should_rotate, None]
    tangent = two_gamma / (gap + np.copysign(np.hypot(gap, two_gamma), gap))
    cosine = 1 / np.hypot(1, tangent)
    columns[left_idx[should_rotate]] = cosine * (
        left[should_rotate] - tangent * right[should_rotate]
    )
    columns[right_idx[should_rotate]] = cosine * (
        right[should_rotate] + tangent * left[should_rotate]
    )
    return exceeds_tolerance.sum()
