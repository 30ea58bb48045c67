"""Singular values and right singular vectors of a square matrix, largest first.

The matrix is brought to upper bidiagonal form by Householder reflections. The
differential quotient-difference algorithm with shifts (dqds) then finds the
squared singular values without ever forming the product of the matrix with
itself, so even the small ones are accurate. Twisted factorisations, which join
an elimination from the top with one from the bottom where they fit best, give
the vector of each value.

All of this works on one small matrix, as wide as a row of the data.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
PASSES = 3  # of inverse iteration for each vector; one would do if no values lay close together


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector ``u`` so that ``x - 2 u (u.x)`` has only its first entry left; zeros if ``x`` is that already."""
    u = x.copy()
    scale = np.abs(x).max(initial=0.0)
    if scale == 0 or not np.any(x[1:]):
        return np.zeros_like(x)
    u /= scale
    u[0] += np.copysign(np.linalg.norm(u), u[0])
    return u / np.linalg.norm(u)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, above, right)``: ``matrix = U B right.T`` with orthogonal factors and B upper bidiagonal."""
    b = np.array(matrix, float)
    n = len(b)
    right = np.eye(n)
    for k in range(n):
        u = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < n - 2:
            v = _reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, float]:
    """One differential step; returns the new ``q`` and ``e``, the least pivot and the sum of inverse pivots."""
    new_q, new_e = [], []
    d = q[0] - shift
    least, inverse = d, 1 / d if d > 0 else np.inf
    for i in range(len(e)):
        total = d + e[i]
        new_q.append(total)
        ratio = q[i + 1] / total if total else 0.0
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
        least = min(least, d)
        inverse += 1 / d if d > 0 else np.inf
    new_q.append(d)
    return new_q, new_e, least, inverse


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    waiting = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while waiting:
        q, e, shifted = waiting.pop()
        while len(q) > 1:
            # An entry above the diagonal that no longer matters splits the matrix.
            cut = next((i for i, x in enumerate(e) if x <= EPS * EPS * (shifted + min(q[i], q[i + 1]))), None)
            if cut is not None:
                waiting.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            q, e, least, inverse = _qd_step(q, e, 0.0)
            if least <= 0:
                continue  # singular: the next step moves the zero to the end
            # Newton's step from zero towards the smallest value, which it never passes.
            shift = (1 - 4 * len(q) * EPS) / inverse
            new_q, new_e, least, _ = _qd_step(q, e, shift)
            if least >= 0:
                q, e, shifted = new_q, new_e, shifted + shift
        found.append(shifted + q[0])
    return np.array(sorted(found, reverse=True))


class _Twisted:
    """``B.T B - value``, eliminated from the top and from the bottom up to row ``at``.

    The row is the one where both ends fit best, that is, where the vector of
    ``value`` has much of its weight.
    """

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        n = self.n = len(diagonal)
        q, square, off = diagonal**2, above**2, diagonal[:-1] * above
        least = EPS * EPS * (q.max() + square.max(initial=0.0)) or EPS

        def pivot(x: float) -> float:
            return x if abs(x) > least else least

        # Pivots, multipliers, and what is left of a pivot without the matrix's own entries.
        self.down, self.down_by, from_top = np.zeros(n), np.zeros(n), np.full(n, -value)
        self.up, self.up_by, from_bottom = np.zeros(n), np.zeros(n), np.full(n, q[-1] - value)
        for i in range(n - 1):
            self.down[i] = pivot(q[i] + from_top[i])
            self.down_by[i] = off[i] / self.down[i]
            from_top[i + 1] = square[i] * (from_top[i] / self.down[i]) - value
        for i in range(n - 1, 0, -1):
            self.up[i] = pivot(square[i - 1] + from_bottom[i])
            self.up_by[i - 1] = off[i - 1] / self.up[i]
            from_bottom[i - 1] = q[i - 1] * (from_bottom[i] / self.up[i]) - value
        meeting = from_top + from_bottom + value
        self.at = int(np.argmin(np.abs(meeting)))
        self.pivot = pivot(meeting[self.at])

    def solve(self, right: np.ndarray) -> np.ndarray:
        """``z`` with ``(B.T B - value) z = right``, which is mostly the vector of ``value``."""
        z, r = right.copy(), self.at
        for i in range(1, r + 1):
            z[i] -= self.down_by[i - 1] * z[i - 1]
        for i in range(self.n - 2, r - 1, -1):
            z[i] -= self.up_by[i] * z[i + 1]
        z[:r] /= self.down[:r]
        z[r + 1 :] /= self.up[r + 1 :]
        z[r] /= self.pivot
        for i in range(r - 1, -1, -1):
            z[i] -= self.down_by[i] * z[i + 1]
        for i in range(r, self.n - 1):
            z[i + 1] -= self.up_by[i] * z[i]
        return z / np.abs(z).max()


def _apart_from(vector: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Unit vector in the direction of ``vector`` that is orthogonal to the ``earlier`` columns."""
    noise = np.random.default_rng(earlier.shape[1])
    while True:
        before = np.linalg.norm(vector)
        for _ in range(2):  # once is not enough if little is left
            vector = vector - earlier @ (earlier.T @ vector)
        size = np.linalg.norm(vector)
        if size > 1e-6 * before:
            return vector / size
        vector = noise.normal(size=len(vector))  # nothing new in it, as two values are equal


def _right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Orthonormal right singular vectors (columns) of a bidiagonal matrix for some of its squared values."""
    vectors = np.zeros((len(diagonal), len(squares)))
    for j, value in enumerate(squares):
        twisted = _Twisted(diagonal, above, value)
        vector = np.zeros(len(diagonal))
        vector[twisted.at] = 1
        for _ in range(PASSES):
            vector = _apart_from(twisted.solve(vector), vectors[:, :j])
        vectors[:, j] = vector
    return vectors


def largest_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` squared singular values and their right vectors (columns), largest first.

    Values that are zero but for rounding are left out.
    """
    diagonal, above, right = bidiagonalise(matrix)
    squares = squared_values(diagonal, above)
    squares = squares[squares > (4 * len(matrix) * EPS) ** 2 * squares.max(initial=0.0)][:count]
    return squares, right @ _right_vectors(diagonal, above, squares)
