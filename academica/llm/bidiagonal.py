"""Singular values and right singular vectors of a small matrix.

Householder reflections reduce the matrix to two diagonals, the dqds algorithm finds
its singular values from them, and twisted factorisations give a vector for each.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, v) of a square matrix: matrix = u B v' with orthogonal u and v."""
    a, n = np.array(matrix, float), len(matrix)
    v = np.eye(n)

    def reflect(x: np.ndarray) -> np.ndarray:
        """Unit vector w such that x - 2 w (w'x) has only a first entry."""
        w, size = x.copy(), np.linalg.norm(x)
        w[0] += size if x[0] >= 0 else -size
        length = np.linalg.norm(w)
        return w / length if length else w

    for i in range(n):
        w = reflect(a[i:, i])
        a[i:, i:] -= 2 * np.outer(w, w @ a[i:, i:])
        if i + 2 < n:
            w = reflect(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ w, w)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transformation.

    None if the shift is far above the smallest eigenvalue; if it is slightly above, the last entry is negative.
    """
    qs, es, d = [], [], q[0] - shift
    for off, below in zip(e, q[1:]):
        if d < 0:
            return None
        total = d + off
        ratio = below / total if total else 0.0
        qs.append(total)
        es.append(off * ratio)
        d = d * ratio - shift
    return qs + [d], es


def _reduced(q: list[float], e: list[float]) -> tuple[list[float], list[float], float]:
    """(q, e, shift) after a transformation by nearly the smallest eigenvalue, never more than it."""
    # That of the last two rows is close to it, and never below.
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    shift = max((a + b) / 2 - math.sqrt((a - b) ** 2 / 4 + c), 0.0)
    for _ in range(6):
        after = _step(q, e, shift)
        if after is not None and after[0][-1] >= 0:
            return *after, shift
        # What the last entry lacks tells how much the shift must fall.
        lower = (shift + after[0][-1]) * (1 - 4 * EPS) if after else 0.0
        shift = lower if lower > 0 else shift / 4
    return *_step(q, e, 0.0), 0.0


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by dqds."""
    found: list[float] = []
    parts = [([float(a) ** 2 for a in diagonal], [float(b) ** 2 for b in above], 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS ** 2 * (moved + min(q[i], q[i + 1]))), None)
            if cut is None:
                q, e, shift = _reduced(q, e)
                moved += shift
            else:                                                  # the two sides no longer touch
                parts.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
        found.append(moved + q[0])
    return np.array(sorted(found, reverse=True))


def _twisted(centre: np.ndarray, beside: np.ndarray, value: float, avoid: list[np.ndarray]) -> np.ndarray:
    """Eigenvector of a tridiagonal matrix, by factoring it from both ends to the row where they meet best.

    It is made orthogonal to ``avoid``, the vectors of nearly equal eigenvalues.
    """
    n, tiny = len(centre), EPS * (np.abs(centre).max() + np.abs(beside).max(initial=0)) * EPS + 1e-300
    down, up = centre - value, centre - value
    for i in range(1, n):
        down[i] -= beside[i - 1] ** 2 / (down[i - 1] if abs(down[i - 1]) > tiny else tiny)
    for i in range(n - 2, -1, -1):
        up[i] -= beside[i] ** 2 / (up[i + 1] if abs(up[i + 1]) > tiny else tiny)
    meet = np.abs(down + up - (centre - value))
    # Rows that earlier vectors already fill make poor meeting points.
    free = 1 - sum((z ** 2 for z in avoid), np.zeros(n))
    for k in np.argsort(meet / np.maximum(free, EPS)):
        z = np.zeros(n)
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -beside[i] * z[i + 1] / (down[i] if abs(down[i]) > tiny else tiny)
        for i in range(k, n - 1):
            z[i + 1] = -beside[i] * z[i] / (up[i + 1] if abs(up[i + 1]) > tiny else tiny)
        z /= np.linalg.norm(z)
        for other in avoid + avoid:
            z -= other * (other @ z)
        size = np.linalg.norm(z)
        if size > 1e-3:
            return z / size
    raise ArithmeticError("no further direction")


def principal_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(squared singular values, their unit right vectors as columns, sum of all squares).

    At most ``count`` of them, by falling value; values that rounding can't tell from zero are left out.
    """
    scale = np.abs(triangle).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(triangle), 0)), 0.0
    diagonal, above, v = bidiagonalise(triangle / scale)
    centre, beside = diagonal ** 2 + np.r_[0, above ** 2], diagonal[:-1] * above
    values = squared_singular_values(diagonal, above)
    values = values[values > (len(centre) * EPS) ** 2 * values[0]][:count]
    vectors: list[np.ndarray] = []
    for i, value in enumerate(values):
        near = [vectors[j] for j in range(i) if values[j] - value <= 1e-3 * values[j]]
        vectors.append(_twisted(centre, beside, value, near))
    return values * scale ** 2, v @ np.stack(vectors, 1), float((triangle ** 2).sum())
