"""Leading eigenvectors of a symmetric matrix that fits one machine's memory.

The matrix is brought to tridiagonal form with Householder reflections. Sturm counts, which
tell how many eigenvalues lie below a number, enclose each wanted eigenvalue by bisection.
Inverse iteration then finds the vectors; those of close eigenvalues are kept at right angles.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(float).eps)
#: Eigenvalues closer than this share of the matrix's norm form a cluster.
_CLOSE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and unit reflectors (in order of use) of a similar tridiagonal matrix."""
    rest = np.array(matrix, dtype=float)
    diagonal, beside, reflectors = [], [], []
    while len(rest) > 1:
        mirror = rest[1:, 0].copy()
        length = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= length
        mirror /= np.linalg.norm(mirror) or 1.0
        diagonal.append(rest[0, 0])
        beside.append(length)
        reflectors.append(mirror)
        rest = rest[1:, 1:]
        image = 2 * rest @ mirror
        image -= (mirror @ image) * mirror
        rest = rest - np.outer(mirror, image) - np.outer(image, mirror)
    return np.array([*diagonal, rest[0, 0]]), np.array(beside), reflectors


def count_below(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point."""
    tiny = _EPS * _EPS * (1 + np.abs(diagonal).max())
    pivot = diagonal[0] - points
    count = (pivot < 0).astype(int)
    for centre, squared in zip(diagonal[1:], beside**2):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = centre - points - squared / pivot
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each enclosed until no double lies between."""
    reach = np.abs(diagonal) + np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = np.full(count, -reach.max()), np.full(count, np.nextafter(reach.max(), np.inf))
    smaller = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the wanted one
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return low
        above = count_below(diagonal, beside, middle) > smaller
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solves (T - shift) y = right by elimination with row exchanges; a zero pivot becomes a tiny one."""
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) or 1.0
    pivot, next1 = (diagonal - shift).tolist(), [*beside.tolist(), 0.0]
    next2, y = [0.0] * len(pivot), right.tolist()
    for i, lower in enumerate(beside.tolist()):
        if abs(lower) > abs(pivot[i]):
            pivot[i], lower = lower, pivot[i]
            next1[i], pivot[i + 1] = pivot[i + 1], next1[i]
            next2[i], next1[i + 1] = next1[i + 1], 0.0
            y[i], y[i + 1] = y[i + 1], y[i]
        factor = lower / (pivot[i] or tiny)
        pivot[i + 1] -= factor * next1[i]
        next1[i + 1] -= factor * next2[i]
        y[i + 1] -= factor * y[i]
    after1 = after2 = 0.0
    for i in reversed(range(len(y))):
        y[i] = (y[i] - next1[i] * after1 - next2[i] * after2) / (pivot[i] if abs(pivot[i]) > tiny * _EPS else tiny)
        after1, after2 = y[i], after1
    return np.array(y)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues (falling) and, as columns, their unit eigenvectors."""
    count = min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not count or not scale:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, beside, reflectors = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, beside, count)
    norm = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0)
    start = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    cluster = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > _CLOSE * norm:
            cluster = i
        vector = start.standard_normal(len(matrix))
        for _ in range(4):
            vector = _solve_shifted(diagonal, beside, value, vector / np.abs(vector).max())
            vector /= np.abs(vector).max()
            for _ in range(2):
                for other in vectors[cluster:]:
                    vector -= (other @ vector) * other
            vector /= np.linalg.norm(vector)
        vectors.append(vector)
    found = np.array(vectors).T
    for i in reversed(range(len(reflectors))):
        found[i + 1 :] -= 2 * np.outer(reflectors[i], reflectors[i] @ found[i + 1 :])
    return values * scale, found
