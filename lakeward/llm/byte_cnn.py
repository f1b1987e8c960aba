"""A small convolutional network over the bytes of a text, in numpy.

Filters slide over every byte of the document. Their strongest responses are taken per
overlapping chunk, a hidden layer reads each chunk, and the chunks' mean and maximum give
one probability. Documents of any length are covered whole, in memory bounded by BLOCK.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128  # bytes; a chunk is two neighbouring blocks
STRIDE = 4  # bytes between two places of a filter; a filter sees twice as many
FILTERS = 24
HIDDEN = 16
#: Blocks that are convolved together, which bounds memory.
BLOCKS_AT_ONCE = 2048


def _byte_features() -> np.ndarray:
    """What a filter sees of a byte: its kind, and a random code that tells letters apart."""
    b = np.arange(256)
    kinds = [
        b == 0, b == 32, b == 10, (b >= 97) & (b <= 122), (b >= 65) & (b <= 90), (b >= 48) & (b <= 57), b >= 128,
        (b > 32) & (b < 48) | (b > 57) & (b < 65) | (b > 90) & (b < 97) | (b > 122) & (b < 128),
    ]
    codes = np.random.default_rng(3).normal(0, 0.7, (256, 8)) * (b[:, None] > 32)
    return np.concatenate([np.array(kinds, dtype=float).T, codes], axis=1).astype(np.float32)


FEATURES = _byte_features()
WIDTH = STRIDE * FEATURES.shape[1]


def blocks_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into rows of BLOCK bytes, the last one of each filled with zeros, and each text's first row.

    ``data`` has one more byte after each text, which is left out.
    """
    sizes = np.diff(starts) - 1
    first = np.concatenate([[0], np.cumsum(np.maximum(-(-sizes // BLOCK), 1))])
    rows = np.zeros(first[-1] * BLOCK, dtype=np.uint8)
    for at, start, size in zip((first[:-1] * BLOCK).tolist(), starts[:-1].tolist(), sizes.tolist(), strict=True):
        rows[at : at + size] = data[start : start + size]
    return rows.reshape(-1, BLOCK), first


class ByteCNN:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {
            "near": normal(WIDTH, FILTERS), "far": normal(WIDTH, FILTERS), "filter": np.zeros(FILTERS, np.float32),
            "hidden": normal(FILTERS, HIDDEN), "bias": np.full(HIDDEN, 0.1, np.float32),
            "out": normal(2 * HIDDEN, 1)[:, 0], "base": np.zeros(1, np.float32),
        }

    def _respond(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's responses at every place of the blocks, and the bytes' features."""
        w = self.weights
        x = FEATURES[blocks].reshape(len(blocks), BLOCK // STRIDE, WIDTH)
        both = x.reshape(-1, WIDTH) @ np.concatenate([w["near"], w["far"]], axis=1)
        both = both.reshape(len(blocks), -1, 2 * FILTERS)
        return both[:, :-1, :FILTERS] + both[:, 1:, FILTERS:] + w["filter"], x

    def _chunks(self, peaks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each block the next block of its text (the last one stands alone), and the chunks' peaks."""
        following = np.arange(1, len(peaks) + 1)
        following[first[1:] - 1] -= 1
        return following, np.maximum(peaks, peaks[following])

    def _combine(self, chunks: np.ndarray, first: np.ndarray) -> tuple:
        w = self.weights
        hidden = np.maximum(chunks @ w["hidden"] + w["bias"], 0)
        mean = np.add.reduceat(hidden, first[:-1], axis=0) / np.diff(first)[:, None]
        top = np.maximum.reduceat(hidden, first[:-1], axis=0)
        pooled = np.concatenate([mean, top], axis=1)
        return hidden, pooled, 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["base"], -30, 30)))

    def score(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        if len(starts) < 2:
            return np.zeros(0)
        blocks, first = blocks_of(data, starts)
        peaks = np.concatenate([
            np.maximum(self._respond(blocks[i : i + BLOCKS_AT_ONCE])[0].max(axis=1), 0)
            for i in range(0, len(blocks), BLOCKS_AT_ONCE)
        ])
        return self._combine(self._chunks(peaks, first)[1], first)[2].astype(float)

    def _gradients(self, blocks: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(labels)
        responses, x = self._respond(blocks)
        place = responses.argmax(axis=1)
        peaks = np.maximum(np.take_along_axis(responses, place[:, None], axis=1)[:, 0], 0)
        following, chunks = self._chunks(peaks, first)
        hidden, pooled, chance = self._combine(chunks, first)
        error = ((chance - labels) / n).astype(np.float32)
        g = {"out": pooled.T @ error, "base": error.sum(keepdims=True)}
        sizes, text = np.diff(first), np.repeat(np.arange(n), np.diff(first))
        to_pool = error[:, None] * w["out"]
        d_hidden = (to_pool[:, :HIDDEN] / sizes[:, None])[text] + to_pool[text, HIDDEN:] * (hidden == pooled[text, HIDDEN:])
        d_hidden *= hidden > 0
        g |= {"hidden": chunks.T @ d_hidden, "bias": d_hidden.sum(axis=0)}
        d_chunks = d_hidden @ w["hidden"].T
        own = peaks >= peaks[following]
        d_peaks = d_chunks * own
        np.add.at(d_peaks, following, d_chunks * ~own)
        d_peaks *= peaks > 0
        g["filter"] = d_peaks.sum(axis=0)
        row = np.arange(len(blocks))[:, None]
        g["near"] = np.einsum("bfw,bf->wf", x[row, place], d_peaks, optimize=True)
        g["far"] = np.einsum("bfw,bf->wf", x[row, place + 1], d_peaks, optimize=True)
        return g

    def train(self, data: np.ndarray, starts: np.ndarray, labels: np.ndarray, passes: int = 8, rate: float = 0.01) -> ByteCNN:
        """Fit by Adam on logistic loss, in batches of 32 texts."""
        blocks, first = blocks_of(data, starts)
        rng, step = np.random.default_rng(1), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        total = passes * -(-len(labels) // 32)
        for _ in range(passes):
            order = rng.permutation(len(labels))
            for i in range(0, len(order), 32):
                texts = order[i : i + 32]
                rows = np.concatenate([np.arange(first[t], first[t + 1]) for t in texts])
                cuts = np.concatenate([[0], np.cumsum(first[texts + 1] - first[texts])])
                step += 1
                pace = rate * (1 - step / (total + 1))
                for k, g in self._gradients(blocks[rows], cuts, labels[texts]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    fix = mean[k] / (1 - 0.9**step), square[k] / (1 - 0.99**step)
                    self.weights[k] = (self.weights[k] - pace * fix[0] / (np.sqrt(fix[1]) + 1e-7)).astype(np.float32)
        return self
