"""Singular values and right singular vectors of a small square matrix, computed via bidiagonalization.

Householder reflections give the bidiagonal B (Golub and Kahan, 1965). The dqds algorithm finds the
eigenvalues of B'B to high relative accuracy (Fernando and Parlett, 1994), and a twisted factorization at
each eigenvalue gives its eigenvector (Dhillon and Parlett, 2004). B'B is never formed explicitly.
"""

from __future__ import annotations

import numpy as np

_EPSILON = float(np.finfo(float).eps)
# Candidate shifts, as fractions of an upper bound on the smallest eigenvalue. The zero shift always succeeds.
_SHIFT_FRACTIONS = (0.9999, 0.97, 0.5, 0.1, 0.001, 0.0)
# Relative eigenvalue gap thresholds. Below _NEAR, vectors need reorthogonalization to reach full precision.
# Below _TIED, the twisted factorization may return the same vector twice.
_NEAR, _TIED = 1e-3, 1e-10


def _householder_vector(values: np.ndarray) -> np.ndarray:
    """Return the unit Householder vector that zeroes `values[1:]`, or a zero vector if they are already zero."""
    if not values[1:].any():
        return np.zeros_like(values)
    reflector = values / np.abs(values).max()
    reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
    return reflector / np.linalg.norm(reflector)


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor the matrix as U B V' with orthogonal U, and return (diagonal of B, superdiagonal of B, V)."""
    work = np.array(matrix, float)
    basis = np.eye(len(matrix))
    for step in range(len(work)):
        submatrix = work[step:, step:]
        reflector = _householder_vector(submatrix[:, 0])
        submatrix -= np.outer(2 * reflector, reflector @ submatrix)
        reflector = _householder_vector(submatrix[0, 1:])
        for block in (submatrix[:, 1:], basis[:, step + 1 :]):
            block -= np.outer(block @ reflector, 2 * reflector)
    return np.diag(work).copy(), np.diag(work, 1).copy(), basis


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float], float] | None:
    """Apply one dqds transform, reducing the eigenvalues by `shift`.

    Return the new q and e and an upper bound on the smallest eigenvalue, or None if it would become negative.
    """
    next_q, next_e = [], []
    min_pivot = pivot = q[0] - shift
    for e_i, q_i_plus_1 in zip(e, q[1:], strict=True):
        if pivot < 0:
            return None
        total = pivot + e_i
        next_q.append(total)
        next_e.append(q_i_plus_1 * (e_i / total))
        pivot = q_i_plus_1 * (pivot / total) - shift
        min_pivot = min(min_pivot, pivot)
    return None if pivot < 0 else ([*next_q, pivot], next_e, min_pivot)


def squared_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Return the eigenvalues of B'B in descending order.

    Only the shifts are ever subtracted, so small eigenvalues keep their relative accuracy.
    """
    eigenvalues = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        upper_bound = min(q)
        while e and min(e) > _EPSILON**2 * total_shift:
            for fraction in _SHIFT_FRACTIONS:
                if step_result := _dqds_step(q, e, fraction * upper_bound):
                    total_shift += fraction * upper_bound
                    q, e, upper_bound = step_result
                    break
        if e:
            split = e.index(min(e)) + 1
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        else:
            eigenvalues.append(total_shift + q[0])
    return np.sort(eigenvalues)[::-1]


class _TwistedFactorization:
    """Twisted factorization B'B - shift = N D N', eliminating from both ends towards the smallest pivot."""

    def __init__(self, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float):
        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        tiny = _EPSILON**2 * shift
        stationary, forward_pivots = [-shift], []
        for q_i, e_i in zip(q, e, strict=False):
            forward_pivots.append(q_i + stationary[-1] or tiny)
            stationary.append(stationary[-1] * e_i / forward_pivots[-1] - shift)
        progressive, backward_pivots = [q[-1] - shift], []
        for q_i, e_i in zip(q[-2::-1], e[::-1], strict=True):
            backward_pivots.append(e_i + progressive[-1] or tiny)
            progressive.append(progressive[-1] * q_i / backward_pivots[-1] - shift)
        twist_pivots = np.add(stationary, progressive[::-1]) + shift
        self._twist = twist = int(np.argmin(np.abs(twist_pivots)))
        pivots = forward_pivots[:twist] + backward_pivots[::-1][twist:]
        multipliers = (diagonal[:-1] * superdiagonal / pivots).tolist()
        self._pivots = np.insert(pivots, twist, twist_pivots[twist] or tiny)
        # The entries of N as (row, adjacent row towards the twist index, multiplier), ordered from the ends inwards.
        self._steps = [(row, row + 1, multipliers[row]) for row in range(twist)]
        self._steps += [
            (row + 1, row, multipliers[row]) for row in reversed(range(twist, len(e)))
        ]

    def _outwards(self, values: list[float]) -> np.ndarray:
        for outer, inner, multiplier in reversed(self._steps):
            values[outer] -= multiplier * values[inner]
        return np.array(values)

    def null_vector(self) -> np.ndarray:
        return self._outwards(
            [float(row == self._twist) for row in range(len(self._pivots))]
        )

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        values = rhs.tolist()
        for outer, inner, multiplier in self._steps:
            values[inner] -= multiplier * values[outer]
        return self._outwards((values / self._pivots).tolist())


def _orthonormalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
        vector /= np.linalg.norm(vector)
    return vector


def right_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return orthonormal eigenvectors of B'B as columns, given its largest eigenvalues, which must be positive.

    Repeated eigenvalues get an arbitrary basis of their eigenspace, by inverse iteration with the same factorization.
    """
    vectors = np.zeros((len(diagonal), len(eigenvalues)))
    rng = np.random.default_rng(0)
    for i, value in enumerate(eigenvalues.tolist()):
        gaps = eigenvalues[:i] / value - 1
        cluster_vectors = vectors[:, np.flatnonzero(gaps < _NEAR)]
        if (gaps < _TIED).any():
            # Perturb the shift so that all directions in the eigenspace are amplified equally and none dominates.
            factors = _TwistedFactorization(
                diagonal, superdiagonal, value * (1 + 64 * _EPSILON)
            )
            vector = rng.normal(size=len(diagonal))
            for _ in range(4):
                vector = factors.solve(_orthonormalize(vector, cluster_vectors))
        else:
            vector = _TwistedFactorization(diagonal, superdiagonal, value).null_vector()
        vectors[:, i] = _orthonormalize(vector, cluster_vectors)
    return vectors
