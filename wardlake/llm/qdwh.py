"""Symmetric eigendecomposition by spectral divide and conquer.

The orthogonal factor U in the polar decomposition of A - sI has eigenvalue 1 for each eigenvalue of
A above the shift s, and -1 for the rest. Hence (I + U) / 2 projects onto an invariant subspace,
which splits A into two smaller subproblems. U is computed with QDWH, the QR-based dynamically
weighted Halley iteration (Nakatsukasa and Higham, 2013).
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np

_MACHINE_EPSILON = np.finfo(np.float64).eps
# Smallest distance from the shift, relative to the norm, at which an eigenvalue's sign is resolved.
_MIN_SINGULAR_VALUE = _MACHINE_EPSILON / 100
# Up to this weight, a step is well-conditioned enough to use a linear solve instead of QR.
_CHOLESKY_WEIGHT_THRESHOLD = 100
_MAX_SHIFTS = 50


def _halley_weights(lower_bound: float) -> Iterator[tuple[float, float, float]]:
    """Yield the optimal weights (a, b, c) for driving singular values from ``lower_bound`` to 1."""
    while 1 - lower_bound > 5 * _MACHINE_EPSILON:
        bound_squared = lower_bound**2
        cube_root = np.cbrt(4 * (1 - bound_squared) / bound_squared**2)
        square_root = np.sqrt(1 + cube_root)
        a = square_root + np.sqrt(
            2 - cube_root + 2 * (2 - bound_squared) / (bound_squared * square_root)
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        yield a, b, c
        lower_bound *= (a + b * bound_squared) / (1 + c * bound_squared)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the orthogonal U with ``matrix`` = UH and H positive definite."""
    size, identity = len(matrix), np.eye(len(matrix))
    factor = matrix / np.linalg.norm(matrix)
    for a, b, c in _halley_weights(_MIN_SINGULAR_VALUE):
        if c > _CHOLESKY_WEIGHT_THRESHOLD:
            q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, identity])).Q
            correction = q[:size] @ q[size:].T / np.sqrt(c)
        else:
            correction = np.linalg.solve(identity + c * factor.T @ factor, factor.T).T
        factor = b / c * factor + (a - b / c) * correction
    return factor


def _candidate_shifts(centred: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield an estimate of the median eigenvalue, then random fallback shifts near the mean."""
    yield np.median(np.diag(centred))
    spread = np.linalg.norm(centred) / len(centred)
    yield from spread * rng.uniform(-1, 1, _MAX_SHIFTS)


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a chosen shift."""
    size, identity = len(block), np.eye(len(block))
    centred = block - np.trace(block) / size * identity
    for shift in _candidate_shifts(centred, rng):
        projector = (identity + polar_factor(centred - shift * identity)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            initial_basis = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            ).Q
            upper_basis, lower_basis = np.hsplit(
                np.linalg.qr(projector @ initial_basis, "complete").Q, [rank]
            )
            if np.linalg.norm(lower_basis.T @ centred @ upper_basis) <= tolerance:
                return upper_basis, lower_basis
    raise np.linalg.LinAlgError("no shift splits the spectrum")


def _descending_eigenvectors(matrix: np.ndarray) -> Iterator[np.ndarray]:
    tolerance = 10 * _MACHINE_EPSILON * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    stack = [(matrix, np.eye(len(matrix)))]
    while stack:
        block, basis = stack.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
            yield from basis.T[np.argsort(-diagonal, kind="stable")]
            continue
        for subspace in reversed(_split_spectrum(block, tolerance, rng)):
            projected = subspace.T @ block @ subspace
            stack.append(((projected + projected.T) / 2, basis @ subspace))


def leading_eigenpairs(
    matrix: np.ndarray, count: int | None = None
) -> tuple[np.ndarray, ...]:
    """Return the ``count`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    Subspaces containing only smaller eigenvalues are never split. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace. Each vector's sign is chosen so that its
    largest-magnitude entry is positive.
    """
    scaled = matrix / (np.abs(matrix).max(initial=0) or 1)
    leading_vectors = islice(_descending_eigenvectors(scaled), count)
    oriented_vectors = [
        vector * np.sign(vector[np.abs(vector).argmax()]) for vector in leading_vectors
    ]
    vectors = np.reshape(oriented_vectors, (len(oriented_vectors), len(matrix))).T
    return (vectors * (matrix @ vectors)).sum(axis=0), vectors
