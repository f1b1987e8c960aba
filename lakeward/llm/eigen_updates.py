"""Eigendecomposition that is kept up to date while vectors are added one at a time."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_ROUNDS = 60


def _roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve 1 + sum(weights / (poles - x)) = 0, which has one root after each pole.

    Returns the roots and the matrix of pole minus root (a row per root). Each root is held as its
    distance from the nearest pole, so that small gaps keep all their digits.
    """
    n, rows = len(poles), np.arange(len(poles))
    width = np.append(np.diff(poles), weights.sum())
    beyond = 1 + (weights / (poles - (poles + width / 2)[:, None])).sum(1) < 0  # the root is in the upper half
    near_upper = beyond & (rows < n - 1)
    base = np.where(near_upper, np.append(poles[1:], 0), poles)
    apart = poles - base[:, None]
    low = np.where(near_upper, -width / 2, np.where(beyond, width / 2, 0))
    high = np.where(near_upper, 0, np.where(beyond, width, width / 2))
    after = 1 - np.tri(n)  # 1 for poles above the root
    x = (low + high) / 2
    for _ in range(_ROUNDS):
        gaps = apart - x[:, None]
        terms = weights / gaps
        value = 1 + terms.sum(1)
        unsolved = np.abs(value) > 8 * _EPS * (1 + np.abs(terms).sum(1))
        if not unsolved.any():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        terms /= gaps
        slope = terms.sum(1)
        # Replace the sum by one term for the poles below the root and one for those above.
        left, right = gaps[rows, rows], np.append(gaps[rows[:-1], rows[1:]], 0)
        upper = np.einsum("ij,ij->i", terms, after)
        c = value - left * (slope - upper) - right * upper
        b = (left + right) * value - left * right * slope
        root = np.sqrt(np.maximum(b * b - 4 * c * left * right * value, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(b > 0, 2 * left * right * value / (b + root), (b - root) / (2 * c))
            step[-1] = left[-1] * value[-1] / c[-1]
        moved = x + step
        x = np.where(unsolved, np.where((moved > low) & (moved < high), moved, (low + high) / 2), x)
    return base + x, apart - x[:, None]


class Spectrum:
    """Eigenvalues, ascending, and eigenvectors (columns) of a sum of outer products."""

    def __init__(self, size: int) -> None:
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        """Add the outer product of a vector with itself."""
        values, vectors = self.values, self.vectors
        z = vector @ vectors
        total = z @ z
        same = 8 * _EPS * max(values[-1], total)
        if total <= 0:
            return
        edges = np.flatnonzero(np.diff(values) > same) + 1
        if len(edges) + 1 < len(values):  # equal eigenvalues: turn their vectors so that one meets the update
            for a, b in zip([0, *edges], [*edges, len(values)], strict=True):
                length = np.linalg.norm(z[a:b])
                if b - a > 1 and length > 0:
                    mirror = z[a:b].copy()
                    mirror[-1] += np.copysign(length, mirror[-1])
                    vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror * (2 / (mirror @ mirror)))
                    z[a:b], z[b - 1] = 0, -np.copysign(length, z[b - 1])
        moving = np.flatnonzero(np.abs(z) * np.sqrt(total) > same)  # the others stay as they are
        if not len(moving):
            return
        poles, z = values[moving], z[moving]
        roots, gaps = _roots(poles, z * z)
        # Weights for which these roots are exact keep the vectors orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1)
        exact = np.copysign(np.sqrt(np.abs(np.prod(gaps / between, axis=0))), z)
        turn = exact / gaps
        turn /= np.linalg.norm(turn, axis=1)[:, None]
        values[moving], vectors[:, moving] = roots, vectors[:, moving] @ turn.T
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def merge(self, other: Spectrum) -> None:
        """Add another sum, one eigenvector at a time."""
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.add(np.sqrt(value) * vector)

    def to_bytes(self) -> bytes:
        return np.vstack([self.values, self.vectors]).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> Spectrum:
        out, table = cls(size), np.frombuffer(data).reshape(size + 1, size)
        out.values, out.vectors = table[0].copy(), table[1:].copy()
        return out
