"""Vectorised text scanning for Arrow batches.

Texts are handled as one flat byte array per slice of a batch, so words are found and
hashed by array operations instead of per-row Python. Memory is about 40 bytes per byte
of the largest slice; a slice holds at most SLICE_BYTES, or one text that is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words are runs of anything but white space.
NOT_SPACE = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Words are runs of digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = np.isin(np.arange(256), [*range(48, 58), *range(97, 123), *range(128, 256)])

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next slice."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: byte positions in ``data`` and words per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    text_starts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _power_table(_BASE, n), out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * _power_table(_INVERSE, n + 1)[self.starts])

    def joined(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All words with one space after each, and where each word starts and ends there."""
        lengths = self.ends - self.starts
        after = np.cumsum(lengths + 1)
        spaced = self.data.copy()
        spaced[self.ends] = 32
        inside = np.zeros(len(spaced) + 1, dtype=np.int8)
        inside[self.starts] += 1
        inside[self.ends + 1] -= 1
        return spaced[np.cumsum(inside, dtype=np.int8)[:-1] > 0].tobytes(), after - lengths - 1, after - 1


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes, each text followed by a line break, and where each text starts (and the end)."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(filled, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = joined.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find all words of the texts after lower-casing A-Z; a null text has none."""
    raw, text_starts = flat_bytes(texts)
    data = LOWER[raw]
    inside = word_bytes[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, text_starts)), text_starts)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a piece have at most ``size`` bytes, or are one text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, length in enumerate(lengths.tolist()):
        if i > start and total + length > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += length
    if len(lengths) > start:
        yield batch.slice(start)


def spare_name(columns: list[str], name: str) -> str:
    """``name``, with underscores in front until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_text_columns(
    frame: DataFrame, text: str, compute: Callable[..., list[pa.Array]], fields: str, keep: list[str] | None = None,
    given: tuple[str, ...] = (),
) -> DataFrame:
    """Add columns that ``compute`` derives from whole texts, slice by slice.

    ``fields`` is a DDL string naming them. ``keep`` lists the input columns to return, all
    by default; those that have the name of a new column are dropped. ``compute`` also gets the
    columns ``given``, which are not returned.
    """
    new = StructType.fromDDL(fields)
    names = {f.name.lower() for f in new}
    kept = [c for c in (frame.columns if keep is None else keep) if c.lower() not in names and c not in given]
    alias = spare_name([*frame.columns, *new.names], "text_in")
    source = frame.select(*[F.col(quoted(c)) for c in [*kept, *given]], F.col(quoted(text)).cast("string").alias(alias))
    schema = StructType([source.schema[c] for c in kept] + list(new))
    same = kept.index(text) if text in kept else -1
    if same >= 0 and dict(frame.dtypes)[text] == "string":  # send the text once
        source, alias = source.drop(alias), text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, alias):
                yield pa.RecordBatch.from_arrays(
                    [piece.column(c) for c in kept] + compute(*[piece.column(c) for c in (alias, *given)]), names=schema.names
                )

    return source.mapInArrow(run, schema)
