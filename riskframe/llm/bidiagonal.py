"""Singular values and right singular vectors of a small square matrix, via bidiagonalisation.

The values come from the dqds iteration (Fernando and Parlett, 1994) and the vectors from twisted
factorisations (Dhillon and Parlett, 2004). Both work on the squared diagonal ``q`` and squared
superdiagonal ``e``, and never form the Gram matrix, so small singular values retain their
precision.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Vectors are reorthogonalised when their squared singular values have a relative gap below this.
CLUSTER_GAP = 1e-3
CLUSTER_ITERATIONS = 3
CLUSTER_ATTEMPTS = 4
MAX_SWEEPS_PER_VALUE = 200


def _householder_vector(x: np.ndarray) -> np.ndarray:
    """Return v such that ``I - v v'`` reflects ``x`` onto the first axis; 0 if already aligned."""
    if not x[1:].any():
        return np.zeros_like(x)
    v = x / np.abs(x).max()
    v[0] += math.copysign(np.linalg.norm(v), v[0])
    return v * math.sqrt(2) / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return B's diagonal, B's superdiagonal and V from the Householder reduction ``U B V'``."""
    work = matrix.astype(float)
    right_basis = np.eye(len(matrix))
    for step in range(len(work) - 1):
        v = _householder_vector(work[step:, step])
        submatrix = work[step:, step:]
        submatrix -= np.outer(v, v @ submatrix)
        v = _householder_vector(work[step, step + 1 :])
        for submatrix in (work[step:, step + 1 :], right_basis[:, step + 1 :]):
            submatrix -= np.outer(submatrix @ v, v)
    return np.diag(work), np.diag(work, 1), right_basis


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list, float] | None:
    """Run one dqds sweep and return the new ``q``, the new ``e`` and the minimum pivot.

    Return None if ``shift`` exceeds the smallest eigenvalue.
    """
    new_q, new_e = [], []
    min_pivot = pivot = q[0] - shift
    for next_q, off_diag in zip(q[1:], e):
        if pivot < 0:
            return None
        new_q.append(pivot + off_diag)
        new_e.append(next_q * (off_diag / new_q[-1]))
        pivot = next_q * (pivot / new_q[-1]) - shift
        min_pivot = min(min_pivot, pivot)
    return None if pivot < 0 else ([*new_q, pivot], new_e, min_pivot)


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Return the squared singular values in descending order, to high relative accuracy.

    A sweep's minimum pivot is an upper bound on the smallest eigenvalue, and is tight once the last
    off-diagonal entry is small. The next shift starts just below it and backs off on failure.
    """
    eigenvalues = []
    pending = [(q.tolist(), e.tolist(), 0.0, 0.0)]
    for _ in range(MAX_SWEEPS_PER_VALUE * len(q)):
        q, e, total_shift, bound = pending.pop()
        splits = [
            i + 1
            for i, off_diag in enumerate(e)
            if off_diag <= EPSILON**2 * total_shift
        ]
        if not e:
            eigenvalues.append(total_shift + q[0])
        elif splits:
            for start, stop in pairwise([0, *splits, len(q)]):
                pending.append((q[start:stop], e[start : stop - 1], total_shift, 0.0))
        else:
            margin = min(0.5, math.sqrt(e[-1] / (q[-2] + e[-1])) + 4 * EPSILON)
            for shift in (bound * (1 - margin), bound / 4, bound / len(q) / 2, 0.0):
                if result := _dqds_sweep(q, e, shift):
                    pending.append((*result[:2], total_shift + shift, result[2]))
                    break
        if not pending:
            return np.sort(eigenvalues)[::-1]
    raise FloatingPointError("The singular values did not converge")


class _TwistedFactorization:
    """Factorisation ``B'B - value = N D N'``, eliminating from both ends towards ``twist``.

    The twist index has the smallest pivot, which corresponds to the largest eigenvector component.
    """

    def __init__(self, diagonal: np.ndarray, superdiag: np.ndarray, value: float):
        def clamp_pivot(pivot: float) -> float:
            return pivot if abs(pivot) > EPSILON * value else EPSILON * value

        size = len(diagonal)
        q = (diagonal**2).tolist()
        e = (superdiag**2).tolist()
        forward = [-value]
        backward = [q[-1] - value]
        top_pivots = []
        bottom_pivots = []
        for i in range(size - 1):
            top_pivots.append(clamp_pivot(q[i] + forward[-1]))
            forward.append(e[i] * (forward[-1] / top_pivots[-1]) - value)
            bottom_pivots.append(clamp_pivot(e[-1 - i] + backward[-1]))
            backward.append(q[-2 - i] * (backward[-1] / bottom_pivots[-1]) - value)
        twist_pivots = np.add(forward, backward[::-1]) + value
        self.twist = twist = int(np.abs(twist_pivots).argmin())
        outer_pivots = top_pivots[:twist] + bottom_pivots[::-1][twist:]
        self._pivots = np.insert(outer_pivots, twist, clamp_pivot(twist_pivots[twist]))
        multipliers = (diagonal[:-1] * superdiag / outer_pivots).tolist()
        self._inwards = [(i, i + 1, multipliers[i]) for i in range(twist)]
        self._inwards += [
            (i + 1, i, multipliers[i]) for i in reversed(range(twist, size - 1))
        ]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``N D N' x = rhs`` and return x normalised to unit length."""
        x = rhs.tolist()
        for outer, inner, multiplier in self._inwards:
            x[inner] -= multiplier * x[outer]
        x = (x / self._pivots * np.abs(self._pivots).min()).tolist()
        for outer, inner, multiplier in reversed(self._inwards):
            x[outer] -= multiplier * x[inner]
        return x / np.linalg.norm(x)


def _inverse_iteration(
    diagonal: np.ndarray,
    superdiag: np.ndarray,
    value: float,
    cluster: np.ndarray,
    vector: np.ndarray,
) -> np.ndarray:
    """Run inverse iteration from ``vector``, retrying with a new shift if factors are unstable."""
    for attempt in range(1, CLUSTER_ATTEMPTS + 1):
        # Perturb the shift so that all eigenvectors of a repeated eigenvalue are amplified equally.
        factors = _TwistedFactorization(
            diagonal, superdiag, value * (1 - 16 * EPSILON * len(cluster) * attempt)
        )
        for _ in range(CLUSTER_ITERATIONS):
            vector = factors.solve(vector)
            for _ in range(2):
                vector -= cluster @ vector @ cluster
        product = diagonal * vector + np.r_[superdiag * vector[1:], 0]
        residual = (
            diagonal * product + np.r_[0, superdiag * product[:-1]] - value * vector
        )
        if np.linalg.norm(residual) <= 16 * len(vector) * EPSILON * np.linalg.norm(
            vector
        ):
            break
    return vector


def _eigenvectors(
    diagonal: np.ndarray, superdiag: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return one block's eigenvectors of ``B'B`` as rows, for positive, descending ``values``.

    An isolated eigenvalue needs one solve against the unit vector at the twist index. In a cluster
    that would give duplicate vectors, so inverse iteration with reorthogonalisation is used.
    """
    vectors = np.zeros((len(values), len(diagonal)))
    rng = np.random.default_rng(0)
    for i, value in enumerate(values.tolist()):
        cluster = vectors[:i][values[:i] < value * (1 + CLUSTER_GAP)]
        if len(cluster):
            initial_vector = rng.normal(size=len(diagonal))
            vector = _inverse_iteration(
                diagonal, superdiag, value, cluster, initial_vector
            )
        else:
            factors = _TwistedFactorization(diagonal, superdiag, value)
            vector = factors.solve(np.eye(1, len(diagonal), factors.twist)[0])
        vectors[i] = vector / np.linalg.norm(vector)
    return vectors


def leading_directions(
    matrix: np.ndarray, count: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` singular values (all if None) and their right singular vectors.

    Values indistinguishable from rounding error are dropped.
    """
    size, scale = len(matrix), np.linalg.norm(matrix)
    if not scale:
        return np.zeros(0), np.zeros((0, size))
    diagonal, superdiag, right_basis = bidiagonalise(matrix / scale)
    values, vectors = [], []
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.abs(superdiag) <= EPSILON) + 1), size]
    ):
        block = diagonal[start:stop], superdiag[start : stop - 1]
        eigenvalues = dqds(*map(np.square, block))[:count]
        values.append(eigenvalues[eigenvalues > (16 * size * EPSILON) ** 2])
        vectors.append(_eigenvectors(*block, values[-1]) @ right_basis[:, start:stop].T)
    values = np.concatenate(values)
    vectors = np.concatenate(vectors)
    order = np.argsort(-values, kind="stable")[:count]
    return np.sqrt(values[order]) * scale, vectors[order]
