"""A hidden Markov model over symbol sequences, in numpy.

Sequences are cut into segments of SEGMENT symbols that are computed side by side. Training
takes expected counts per segment. Scoring is exact: each segment becomes a matrix from its
state before to its state after, and a text's matrices are multiplied in order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SEGMENT = 64
STATES = 8


@dataclass
class Counts:
    """Expected uses of each transition and of each symbol in each state, and the log-likelihood."""

    moves: np.ndarray
    symbols: np.ndarray
    log: float


class HMM:
    def __init__(self, weights: np.ndarray, seed: int = 4):
        """Start near the symbols' overall ``weights``, with states that mostly stay."""
        rng = np.random.default_rng(seed)
        self.usual = (weights + 0.5) / (weights + 0.5).sum()
        self.moves = np.full((STATES, STATES), 0.2 / (STATES - 1))
        np.fill_diagonal(self.moves, 0.8)
        self.start = np.full(STATES, 1 / STATES)
        emit = self.usual[:, None] * rng.uniform(0.5, 1.5, (len(weights), STATES))
        self._set(emit / emit.sum(axis=0))

    def _set(self, emit: np.ndarray) -> None:
        # One more symbol fills up segments; it is certain in every state and so changes nothing.
        self.emit = np.concatenate([emit, np.ones((1, STATES))]).astype(np.float32)

    def expect(self, segments: np.ndarray) -> Counts:
        """Forward-backward over each row of symbols; len(usual) fills up short rows."""
        n, length = segments.shape
        moves, e = self.moves.astype(np.float32), self.emit[segments]
        forward, scale = np.empty_like(e), np.empty((length, n, 1), np.float32)
        now = np.broadcast_to(self.start.astype(np.float32), (n, STATES))
        for t in range(length):
            now = (now @ moves) * e[:, t]
            scale[t] = np.maximum(now.sum(axis=1, keepdims=True), 1e-30)
            now = now / scale[t]
            forward[:, t] = now
        real = segments < len(self.usual)
        total = np.zeros((STATES, STATES))
        later = np.ones((n, STATES), np.float32)
        for t in range(length - 1, -1, -1):
            ahead = later * e[:, t] / scale[t]
            forward[:, t] *= later * real[:, t, None]
            if t:
                # forward[:, t - 1] still is the filtered state here
                total += (forward[:, t - 1] * real[:, t, None]).T @ ahead * moves
            later = ahead @ moves.T
        flat = segments.ravel()
        symbols = np.stack(
            [np.bincount(flat, weights=forward[:, :, k].ravel(), minlength=len(self.emit))[:-1] for k in range(STATES)], axis=1
        )
        return Counts(total, symbols, float(np.log(scale).sum(dtype=np.float64)))

    def update(self, counts: Counts) -> None:
        moves = counts.moves + 0.1
        self.moves = moves / moves.sum(axis=1, keepdims=True)
        self.start = (counts.symbols.sum(axis=0) + 1) / (counts.symbols.sum() + STATES)
        emit = counts.symbols + self.usual[:, None]
        self._set(emit / emit.sum(axis=0))

    def log_likelihood(self, segments: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Exact natural log-likelihood of each text; ``first`` has its first row, and the end."""
        n = len(segments)
        moves, e = self.moves.astype(np.float32), self.emit[segments]
        top = e.max(axis=2)
        log = np.log(top).sum(axis=1, dtype=np.float64)
        e /= top[:, :, None]
        step = np.broadcast_to(np.eye(STATES, dtype=np.float32), (n, STATES, STATES)).copy()
        for t in range(segments.shape[1]):
            step = (step.reshape(-1, STATES) @ moves).reshape(n, STATES, STATES)
            step *= e[:, t, None, :]
            if t % 4 == 3:
                largest = np.maximum(step.max(axis=(1, 2)), 1e-37)
                step /= largest[:, None, None]
                log += np.log(largest.astype(np.float64))
        sizes = np.diff(first)
        out = np.add.reduceat(log, first[:-1]) if n else np.zeros(len(sizes))
        now = np.broadcast_to(self.start, (len(sizes), STATES)).copy()
        live = np.arange(len(sizes))
        for k in range(int(sizes.max(initial=0))):
            live = live[sizes[live] > k]
            now[live] = np.einsum("nk,nkj->nj", now[live], step[first[live] + k])
            total = np.maximum(now[live].sum(axis=1), 1e-300)
            now[live] /= total[:, None]
            out[live] += np.log(total)
        return out


def cut(symbols: np.ndarray, firsts: np.ndarray, fill: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of SEGMENT symbols, the last one of each text filled up, and each text's first row."""
    sizes = np.diff(firsts)
    first = np.concatenate([[0], np.cumsum(-(-sizes // SEGMENT))])
    rows = np.full(first[-1] * SEGMENT, fill, dtype=np.int32)
    rows[np.arange(len(symbols)) + np.repeat(first[:-1] * SEGMENT - firsts[:-1], sizes)] = symbols
    return rows.reshape(-1, SEGMENT), first
