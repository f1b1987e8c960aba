"""An FM-index over the words of one shard of documents.

The index answers where phrases occur: backward search narrows a range of sorted suffixes
by ranks in a wavelet matrix, and sampled suffix positions locate the occurrences.
Phrases are searched together, so each step is an array operation.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


class FMIndex:
    """Index over runs of symbols 1..n_symbols, each run followed by a 0."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        n = len(text)
        order = _suffix_order(text)
        self.last = text[order - 1]  # the symbol before each suffix; text[-1] is a 0
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        # Wavelet matrix: per bit, how many ones stand before each place.
        self.levels = []
        symbols = self.last
        for bit in range(int(n_symbols).bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1
            counts = np.zeros(n + 1, dtype=np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, n - int(counts[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        # Every run's start is sampled, so a walk to a sample never leaves its run.
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.position = np.where(sampled, order, -1)

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place in the last column."""
        low = np.zeros_like(places)
        for bit, counts, zeros in self.levels:
            one = ((symbols >> bit) & 1).astype(bool)
            low_ones, ones = counts[low], counts[places]
            low = np.where(one, zeros + low_ones, low - low_ones)
            places = np.where(one, zeros + ones, places - ones)
        return places - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase (rows of equal length)."""
        live = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.last), dtype=np.int64)
        for symbols in phrases.T[::-1]:
            s = symbols[live]
            low[live] = self.before[s] + self.rank(s, low[live])
            high[live] = self.before[s] + self.rank(s, high[live])
            live = live[low[live] < high[live]]
        high = np.maximum(low, high)
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text positions of all suffixes in the ranges, and the range each is from."""
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        place = np.arange(sizes.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        found = self.position[place]
        steps = np.zeros(len(place), dtype=np.int64)
        away = np.flatnonzero(found < 0)
        while len(away):
            symbols = self.last[place[away]]
            place[away] = self.before[symbols] + self.rank(symbols, place[away])
            steps[away] += 1
            found[away] = self.position[place[away]]
            away = away[found[away] < 0]
        return found + steps, owner


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in sorted order, by prefix doubling; each 0 ends its run and is unique."""
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + int(ends.sum()))
    width = 1
    while True:
        ahead = np.zeros(n, dtype=np.int64)
        ahead[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (max(n, int(rank.max(initial=0))) + 2) + ahead
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        steps = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])]) if n else np.zeros(0, dtype=np.int64)
        rank[order] = steps
        if n == 0 or steps[-1] == n - 1:
            return order
        width *= 2
