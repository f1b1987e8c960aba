"""Vantage-point trees over 64-bit fingerprints: find all pairs that differ in few bits.

A node of the tree has a fingerprint, its vantage point, and a radius. Fingerprints within the
radius go inside, the others outside. By the triangle inequality, two fingerprints that differ in
``reach`` bits have distances from the vantage point that differ by no more. So only those just
within the radius can have a partner outside, and they go both ways: each close pair then meets
in at least one leaf.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Vantage points tried for a node.
TRIED = 8
#: Fingerprints that are compared with each other without a further split.
FEW = 512
#: Close pairs that are held at a time.
HELD = 1 << 21


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits in which fingerprints differ."""
    return np.bitwise_count(a ^ b)


def best_split(points: np.ndarray, reach: int, random: np.random.Generator) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that leave the fewest pairs to compare; None if no split helps."""
    best, found = 0.9 * len(points) ** 2, None
    for vantage in random.choice(points, min(TRIED, len(points)), replace=False):
        inside = np.cumsum(np.bincount(apart(points, vantage), minlength=65)).astype(float)
        outside = len(points) - np.concatenate([np.zeros(reach), inside])[:65]  # further than radius - reach
        pairs = inside**2 + outside**2
        radius = int(np.argmin(pairs))
        if pairs[radius] < best:
            best, found = pairs[radius], (vantage, radius)
    return found


@dataclass
class VantageTree:
    """Nodes by number; ``inside`` and ``outside`` name the next node, or a leaf as -1 - leaf."""

    reach: int
    points: list = field(default_factory=list)
    radii: list = field(default_factory=list)
    inside: list = field(default_factory=list)
    outside: list = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def build(cls, sample: np.ndarray, reach: int, leaf: int) -> VantageTree:
        """Split a sample until its parts have ``leaf`` members or can't be split further."""
        tree, random = cls(reach), np.random.default_rng(64)
        tree._grow(sample, leaf, random)
        return tree

    def _grow(self, sample: np.ndarray, leaf: int, random: np.random.Generator) -> int:
        split = best_split(sample, self.reach, random) if len(sample) > leaf else None
        if split is None:
            self.leaves += 1
            return -self.leaves
        node, distance = len(self.points), apart(sample, split[0])
        self.points.append(split[0])
        self.radii.append(split[1])
        self.inside.append(0)
        self.outside.append(0)
        self.inside[node] = self._grow(sample[distance <= split[1]], leaf, random)
        self.outside[node] = self._grow(sample[distance > split[1] - self.reach], leaf, random)
        return node

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All leaves of each fingerprint: its place in ``points``, and the leaf."""
        vantage, radii = np.array(self.points, np.uint64), np.array(self.radii, np.int64)
        inside, outside = np.array(self.inside, np.int64), np.array(self.outside, np.int64)
        place, node = np.arange(len(points)), np.zeros(len(points), np.int64) if self.points else np.full(len(points), -1)
        done = []
        while len(place):
            ended = node < 0
            done.append((place[ended], -1 - node[ended]))
            place, node = place[~ended], node[~ended]
            distance = apart(points[place], vantage[node]).astype(np.int64)
            within, beyond = distance <= radii[node], distance > radii[node] - self.reach
            place, node = np.concatenate([place[within], place[beyond]]), np.concatenate([inside[node[within]], outside[node[beyond]]])
        return tuple(np.concatenate(parts) for parts in zip(*done, strict=True)) if done else (place, node)


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places the same label, the smallest place they reach."""
    while True:
        low = np.minimum(labels[a], labels[b])
        if (labels[a] == labels[b]).all():
            return
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def groups(points: np.ndarray, reach: int) -> np.ndarray:
    """For each of these fingerprints the place of the first that links of ``reach`` bits lead to."""
    labels, random = np.arange(len(points)), np.random.default_rng(65)
    links, held, open_parts = [], 0, [np.arange(len(points))]
    while open_parts:
        part = open_parts.pop()
        split = best_split(points[part], reach, random) if len(part) > FEW else None
        if split is not None:
            distance = apart(points[part], split[0])
            open_parts += [part[distance <= split[1]], part[distance > split[1] - reach]]
            continue
        for start in range(0, len(part), FEW):
            for other in range(start, len(part), FEW):
                a, b = part[start : start + FEW], part[other : other + FEW]
                i, j = np.nonzero(apart(points[a][:, None], points[b]) <= reach)
                links.append((a[i], b[j]))
                held += len(i)
                if held > HELD:
                    _join(labels, *map(np.concatenate, zip(*links, strict=True)))
                    links, held = [], 0
    if links:
        _join(labels, *map(np.concatenate, zip(*links, strict=True)))
    return labels
