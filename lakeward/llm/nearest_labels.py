"""Score texts by their nearest labelled examples.

Examples and texts are TF-IDF vectors over every term that an example has, so a copy of an
example always finds it. Terms whose presence goes with the label weigh more. The nearest
examples by cosine are exact: terms that many examples share are multiplied as one matrix, all
others are added up from inverted lists.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lakeward.llm.text_arrays import ALPHANUMERIC, mix, slices, split_words

PREFIX = 4  # bytes; a word's beginning is a term of its own, so that variants of a word meet
LEAST_EXAMPLES = 4
LEAST_Z = 4.0
LEAST_LIFT = 2.0
NEIGHBOURS = 15
#: Terms that this share of the examples has are multiplied as a matrix.
FREQUENT = 0.1
#: Texts that are compared with all examples at a time.
TEXTS = 256


def in_pieces(texts: pa.Array, find: Callable[[pa.Array], tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """What ``find`` returns for all texts, found slice by slice to bound memory; rows come first."""
    parts, start = [find(texts.slice(0, 0))], 0
    for piece in slices(pa.record_batch([texts], names=["text"]), "text"):
        rows, *others = find(piece.column("text"))
        parts.append((rows + start, *others))
        start += len(piece)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text: row, term and how often, sorted by row and term."""
    words = split_words(texts, ALPHANUMERIC)
    rows, whole = words.rows, words.hashes()
    long = words.ends - words.starts > PREFIX
    words.starts, words.ends = words.starts[long], words.starts[long] + PREFIX
    terms = np.concatenate([whole, mix(words.hashes() + np.uint64(1))])
    rows = np.concatenate([rows, rows[long]])
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
    first = np.flatnonzero(new)
    return rows[first], terms[first], np.diff(np.append(first, len(rows)))


def known_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like text_terms, with places in the sorted ``vocabulary`` and no other terms."""
    if not len(vocabulary):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    slots = np.full(1 << 22, -1, dtype=np.int32)  # most words are placed, or ruled out, by 22 bits of their hash
    slots[vocabulary & np.uint64(0x3FFFFF)] = np.arange(len(vocabulary))
    words = split_words(texts, ALPHANUMERIC)
    all_rows, keys = words.rows, []
    long = words.ends - words.starts > PREFIX
    whole = words.hashes()
    words.starts, words.ends = words.starts[long], words.starts[long] + PREFIX
    for rows, terms in ((all_rows, whole), (all_rows[long], mix(words.hashes() + np.uint64(1)))):
        place = slots[terms & np.uint64(0x3FFFFF)]
        maybe = np.flatnonzero(place >= 0)
        terms, place = terms[maybe], place[maybe].astype(np.int64)
        other = np.flatnonzero(vocabulary[place] != terms)
        place[other] = np.minimum(np.searchsorted(vocabulary, terms[other]), len(vocabulary) - 1)
        found = vocabulary[place] == terms
        keys.append(rows[maybe[found]] * len(vocabulary) + place[found])
    key, counts = np.unique(np.concatenate(keys), return_counts=True)
    return *np.divmod(key, len(vocabulary)), counts


def telling_terms(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Terms that clearly more examples of label 1 have than of label 0.

    Their odds of label 1 are LEAST_LIFT times the usual or more, LEAST_Z deviations from chance.
    Copies count once: examples are taken as one when their rare terms have the same smallest hash.
    """
    rows, terms, _ = in_pieces(texts, text_terms)
    names, place = np.unique(terms, return_inverse=True)
    rare = np.bincount(place, minlength=len(names))[place] <= 0.05 * len(labels) + 1
    smallest = np.full(len(labels), np.iinfo(np.uint64).max)
    np.minimum.at(smallest, rows[rare], terms[rare])
    _, group = np.unique(smallest, return_inverse=True)
    _, once = np.unique(place * len(labels) + group[rows], return_index=True)
    n = np.bincount(place[once], minlength=len(names))
    ones = np.bincount(place[once], weights=labels[rows[once]], minlength=len(names))
    share = labels.mean() if len(labels) else 0.5
    z = (ones - n * share) / np.sqrt(n * share * (1 - share) + 0.25)
    lift = (ones + share) * (1 - share) >= LEAST_LIFT * share * (n - ones + 1 - share)
    return names[(n >= LEAST_EXAMPLES) & (z >= LEAST_Z) & lift]


class LabelIndex:
    """Weights of the examples' terms: a matrix of the frequent ones, inverted lists of the others.

    ``idf`` weighs the terms of ``vocabulary``. Terms that no example has favour none of them, so
    they don't count towards a text's length.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, texts: pa.Array, vocabulary: np.ndarray,
                 idf: np.ndarray, rate: float):
        self.ids, self.labels, self.vocabulary, self.idf = ids, labels, vocabulary, idf
        # Examples may be dealt evenly over the labels; votes are weighed back to the true rate.
        share = labels.mean() if len(labels) else 0.5
        self.vote = np.where(labels == 1, rate / max(share, 1e-9), (1 - rate) / max(1 - share, 1e-9))
        rows, terms, counts = in_pieces(texts, lambda piece: known_terms(piece, vocabulary))
        weights = self._weights(rows, terms, counts, len(labels))
        empty = np.bincount(rows, minlength=len(labels)) == 0
        sizes = np.bincount(terms, minlength=len(vocabulary))
        frequent = sizes > FREQUENT * len(labels)
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.matrix = np.zeros((int(frequent.sum()), len(labels)))
        dense = frequent[terms]
        self.matrix[self.column[terms[dense]], rows[dense]] = weights[dense]
        rows, terms, weights = rows[~dense], terms[~dense], weights[~dense]
        order = np.lexsort((rows, terms))
        self.example, self.weight = rows[order], weights[order]
        self.first = np.searchsorted(terms[order], np.arange(len(vocabulary) + 1))
        # Texts without a known term are as likely as the examples without one.
        votes = self.vote * empty
        self.nothing = float((votes @ labels + rate) / (votes.sum() + 1)) if len(labels) else 0.0

    def _weights(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[terms]
        return weights / np.sqrt(np.bincount(rows, weights=weights**2, minlength=n))[rows]

    def _frequent(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """What frequent terms add to the cosine of each of ``n`` texts with each example."""
        dense = self.column[terms] >= 0
        table = np.zeros((n, len(self.matrix)))
        table[rows[dense], self.column[terms[dense]]] = weights[dense]
        return table @ self.matrix

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, frequent: np.ndarray | None = None) -> list[tuple[float, int]]:
        """The k examples of highest cosine, best first; of equal ones those that stand first."""
        if frequent is None:
            frequent = self._frequent(np.zeros(len(terms), dtype=int), terms, weights, 1)[0]
        sizes = self.first[terms + 1] - self.first[terms]
        places = np.repeat(self.first[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        added = np.bincount(self.example[places], weights=np.repeat(weights, sizes) * self.weight[places], minlength=len(self.labels))
        scores = frequent + added
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
        near = np.flatnonzero((scores >= least - 1e-9) & (scores > 0))
        rounded = np.round(scores[near], 9)
        order = np.lexsort((near, -rounded))[:k]
        return list(zip(rounded[order].tolist(), near[order].tolist(), strict=True))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Chance of label 1 for each text, and the ids of the three nearest examples."""
        scores, evidence = np.full(len(texts), self.nothing), [[] for _ in range(len(texts))]
        rows, terms, counts = known_terms(texts, self.vocabulary)
        weights = self._weights(rows, terms, counts, len(texts))
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        for start in range(0, len(texts), TEXTS):
            stop = min(start + TEXTS, len(texts))
            part = slice(bounds[start], bounds[stop])
            frequent = self._frequent(rows[part] - start, terms[part], weights[part], stop - start)
            for row in np.unique(rows[part]).tolist():
                mine = slice(bounds[row], bounds[row + 1])
                found = self.nearest(terms[mine], weights[mine], frequent=frequent[row - start])
                examples = np.array([i for _, i in found], dtype=int)
                # A copy of an example outvotes all that are merely similar.
                near = self.vote[examples] / (1.001 - np.array([s for s, _ in found]))
                scores[row] = near @ self.labels[examples] / near.sum()
                evidence[row] = self.ids[examples[:3]].tolist()
        return scores, evidence
