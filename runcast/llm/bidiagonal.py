"""Singular values and right singular vectors of a small square matrix, computed by bidiagonalisation.

Values are computed with the dqds algorithm (Fernando and Parlett, "Accurate singular values and differential qd
algorithms", 1994), and vectors with twisted factorisations (Dhillon and Parlett, "Orthogonal eigenvectors and
relative gaps", 2004). Neither forms the Gram matrix explicitly, so small singular values retain their precision.

An upper bidiagonal matrix B is represented by its ``diagonal`` and ``superdiagonal``. ``q`` and ``e`` are their
element-wise squares.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

EPSILON = float(np.finfo(float).eps)
_MAX_SWEEPS_PER_VALUE = 500
# Offsetting the shift from an eigenvalue cluster by this factor amplifies all of its eigenvectors equally.
_CLUSTER_SHIFT_FACTOR = 1 + 64 * EPSILON
_INVERSE_ITERATIONS = 3


def principal_axes(
    matrix: np.ndarray, k: int, noise: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return all squared singular values in descending order, and up to ``k`` right singular vectors as columns.

    No vector is returned for a singular value that is numerically zero or no larger than ``noise``.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size), np.zeros((size, 0))
    diagonal, superdiagonal, right_basis = bidiagonalise(matrix / scale)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    rank = np.count_nonzero(
        np.sqrt(eigenvalues)
        > max(size * EPSILON * np.sqrt(eigenvalues[0]), noise / scale)
    )
    return eigenvalues * scale**2, right_basis @ right_vectors(
        diagonal, superdiagonal, eigenvalues[: min(k, rank)]
    )


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute B and the orthogonal V in ``matrix = U B V'`` using left and right Householder reflections."""
    work = matrix.astype(float)
    right_basis = np.eye(len(matrix))
    for i in range(len(work) - 1):
        left = _householder_vector(work[i:, i])
        work[i:, i:] -= np.outer(left, left @ work[i:, i:])
        right = _householder_vector(work[i, i + 1 :])
        work[i:, i + 1 :] -= np.outer(work[i:, i + 1 :] @ right, right)
        right_basis[:, i + 1 :] -= np.outer(right_basis[:, i + 1 :] @ right, right)
    return np.diag(work), np.diag(work, 1), right_basis


def squared_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Compute the eigenvalues of B'B to high relative accuracy, in descending order.

    Each sweep subtracts a shift from all eigenvalues and drives ``e`` towards zero. The matrix splits into two
    blocks wherever an entry of ``e`` becomes negligible, and a 1x1 block yields a converged eigenvalue.
    """
    eigenvalues = []
    blocks = [(np.square(diagonal).tolist(), np.square(superdiagonal).tolist(), 0.0)]
    for _ in range(_MAX_SWEEPS_PER_VALUE * len(diagonal)):
        q, e, total_shift = blocks.pop()
        if not e:
            eigenvalues.append(total_shift + q[0])
        elif min(e) <= EPSILON**2 * total_shift:
            split = e.index(min(e)) + 1
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        else:
            shift = _newton_shift(q, e)
            while (next_qe := _dqds_step(q, e, shift)) is None:
                shift /= 4
            blocks.append((*next_qe, total_shift + shift))
        if not blocks:
            return np.sort(eigenvalues)[::-1]
    raise ArithmeticError("the singular values did not converge")


def right_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: Sequence[float]
) -> np.ndarray:
    """Return orthonormal eigenvectors of B'B, as columns, for the given positive eigenvalues.

    Repeated eigenvalues would all produce the same vector, so their remaining vectors use inverse iteration.
    """
    vectors = np.zeros((len(diagonal), len(eigenvalues)))
    rng = np.random.default_rng(0)

    def orthogonalise(vector: np.ndarray) -> np.ndarray:
        vector = vector / np.linalg.norm(vector)
        for _ in range(2):
            vector = vector - vectors @ (vector @ vectors)
        return vector

    for i, eigenvalue in enumerate(eigenvalues):
        vector = orthogonalise(
            _TwistedFactorisation(diagonal, superdiagonal, eigenvalue).null_vector()
        )
        if np.linalg.norm(vector) < 0.5:
            factorisation = _TwistedFactorisation(
                diagonal, superdiagonal, eigenvalue * _CLUSTER_SHIFT_FACTOR
            )
            vector = rng.standard_normal(len(diagonal))
            for _ in range(_INVERSE_ITERATIONS):
                vector = orthogonalise(factorisation.solve(vector))
        vectors[:, i] = vector / np.linalg.norm(vector)
    return vectors


class _TwistedFactorisation:
    """The factorisation ``B'B - shift = N D N'``, computed by eliminating from both ends towards the twist index.

    N holds the elimination multipliers. The twist index is the row whose pivot has the smallest magnitude.
    """

    def __init__(
        self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
    ) -> None:
        q = np.square(diagonal)
        e = np.square(superdiagonal)
        size = len(diagonal)
        tiny_pivot = -EPSILON * shift
        top_aux = np.full(size, -shift)
        bottom_aux = np.full(size, q[-1] - shift)
        top_pivots = np.ones(size)
        bottom_pivots = np.ones(size)
        for i in range(size - 1):
            top_pivots[i] = q[i] + top_aux[i] or tiny_pivot
            top_aux[i + 1] = e[i] * top_aux[i] / top_pivots[i] - shift
        for i in range(size - 1, 0, -1):
            bottom_pivots[i] = e[i - 1] + bottom_aux[i] or tiny_pivot
            bottom_aux[i - 1] = q[i - 1] * bottom_aux[i] / bottom_pivots[i] - shift
        gamma = top_aux + bottom_aux + shift

        self._twist = twist = int(np.abs(gamma).argmin())
        self._pivots = np.concatenate(
            [
                top_pivots[:twist],
                [gamma[twist] or tiny_pivot],
                bottom_pivots[twist + 1 :],
            ]
        )
        steps = [(i, i + 1) for i in range(twist)] + [
            (i, i - 1) for i in range(size - 1, twist, -1)
        ]
        off_diagonal = diagonal[:-1] * superdiagonal
        self._steps = [
            (outer, inner, off_diagonal[min(outer, inner)] / self._pivots[outer])
            for outer, inner in steps
        ]

    def null_vector(self) -> np.ndarray:
        """Return the eigenvector for the shift, assuming the shift is an eigenvalue."""
        return self._outwards(np.eye(1, len(self._pivots), self._twist)[0])

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(B'B - shift) x = rhs`` for x."""
        reduced_rhs = rhs.copy()
        for outer, inner, multiplier in self._steps:
            reduced_rhs[inner] -= multiplier * reduced_rhs[outer]
        return self._outwards(reduced_rhs / self._pivots)

    def _outwards(self, vector: np.ndarray) -> np.ndarray:
        for outer, inner, multiplier in reversed(self._steps):
            vector[outer] -= multiplier * vector[inner]
        return vector


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return u such that ``I - u u'`` reflects ``vector`` onto the first axis, or zeros if it is already aligned."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal * np.sqrt(2 / (normal @ normal))


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Run one dqds step, returning None if ``shift`` exceeds the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if d < 0:
            return None
        new_q.append(d + e_i)
        new_e.append(e_i / new_q[-1] * q_next)
        d = d / new_q[-1] * q_next - shift
    return None if d < 0 else ([*new_q, d], new_e)


def _newton_shift(q: list[float], e: list[float]) -> float:
    """Return the Newton shift, ``1 / trace(inv(B'B))``, which never exceeds the smallest eigenvalue."""
    if not all(q):
        return 0.0
    term = trace = 1 / q[0]
    for e_i, q_next in zip(e, q[1:]):
        term = (1 + e_i * term) / q_next
        trace += term
    return (1 - 4 * len(q) * EPSILON) / trace
