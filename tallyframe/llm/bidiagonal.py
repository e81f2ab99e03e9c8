"""Singular values and right singular vectors of a small matrix by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal. The differential quotient-difference algorithm with
shifts (dqds) finds the squared singular values to high relative accuracy, and each vector comes from a
twisted factorisation of the shifted tridiagonal matrix.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
# Squared singular values closer than this, relative to their size, share one set of directions.
CLOSE = 1e-9


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of ``U.T @ matrix @ W``, and the orthogonal ``W``; the matrix is square."""
    a = np.array(matrix, dtype=float)
    n = len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size > 0 else v

    for i in range(n):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < n:
            v = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float] | None:
    """One transform of the qd arrays, and its smallest intermediate; None where the shift is too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e, least)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix by dqds, largest first."""
    found = []
    blocks = [(diagonal ** 2, above ** 2, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        least = 0.0
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS ** 2 * (shifted + np.minimum(q[:-1], q[1:])))
            if len(small):
                cut = int(small[-1]) + 1
                blocks.append((q[:cut], e[:cut - 1], shifted))
                q, e, least = q[cut:], e[cut:], 0.0
                continue
            shift = least
            while (step := _dqds_step(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * least else 0.0
            q, e, least = step
            shifted += shift
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float, twists: int) -> np.ndarray:
    """Vectors nearly solving ``(B.T @ B - value) z = 0``, from the ``twists`` best places to twist at.

    They are columns of the inverse of ``B.T @ B - value``, up to a common factor.
    """
    n = len(diagonal)
    squares = diagonal ** 2
    lower = above / diagonal[:-1]
    tiny = EPS ** 2 * max(squares.max(), value) + np.finfo(float).tiny
    down, down_l, s = np.empty(n), np.empty(n - 1), np.empty(n)
    s[0] = -value
    for i in range(n - 1):  # stationary transform, from the top
        down[i] = s[i] + squares[i] or tiny
        down_l[i] = lower[i] * squares[i] / down[i]
        s[i + 1] = down_l[i] * lower[i] * s[i] - value
    up_u, p = np.empty(n - 1), np.empty(n)
    p[-1] = squares[-1] - value
    for i in range(n - 2, -1, -1):  # progressive transform, from the bottom
        pivot = squares[i] * lower[i] ** 2 + p[i + 1] or tiny
        up_u[i] = lower[i] * squares[i] / pivot
        p[i] = p[i + 1] * squares[i] / pivot - value
    gamma = s + p + value
    gamma[gamma == 0] = tiny
    vectors = np.zeros((n, twists))
    best = np.argsort(np.abs(gamma), kind="stable")[:twists]
    for column, k in enumerate(best):
        z = vectors[:, column]
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -down_l[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up_u[i] * z[i]
        z *= gamma[best[0]] / gamma[k]
    return vectors


def _block_vectors(diagonal: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, largest first, and their right vectors, for a block without a zero above."""
    values = squared_singular_values(diagonal, above)
    n = len(values)
    vectors = np.ones((n, n))
    rank = int((values > (n * EPS) ** 2 * values[0]).sum()) if n > 1 else 0
    start = 0
    while start < rank:
        stop = start + 1
        while stop < rank and values[stop - 1] - values[stop] <= CLOSE * values[start]:
            stop += 1
        # values this close span a space that twists at different places reach from different sides
        count = stop - start
        spanned = _twisted(diagonal, above, values[start], n if count > 1 else 1)
        vectors[:, start:stop] = np.linalg.svd(spanned, full_matrices=False)[0][:, :count]
        start = stop
    if 0 < rank < n:  # directions without variance: whatever is at right angles to the others
        vectors[:, rank:] = np.linalg.qr(vectors[:, :rank], mode="complete")[0][:, rank:]
    return values, vectors


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, largest first, and its right singular vectors as columns."""
    diagonal, above, right = bidiagonalise(matrix)
    size = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if size == 0:
        return np.zeros(len(matrix)), right
    # a zero on the diagonal is a direction without variance; this much more changes no other value
    diagonal = np.where(np.abs(diagonal) < EPS * size, EPS * size, diagonal)
    edges = [0, *(np.flatnonzero(np.abs(above) <= EPS * size) + 1).tolist(), len(diagonal)]
    values, vectors = np.zeros(len(diagonal)), np.zeros((len(diagonal), len(diagonal)))
    for a, b in zip(edges, edges[1:]):
        values[a:b], vectors[a:b, a:b] = _block_vectors(diagonal[a:b], above[a:b - 1])
    order = np.argsort(-values, kind="stable")
    return values[order], right @ vectors[:, order]
