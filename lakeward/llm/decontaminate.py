"""Find benchmark passages in training documents and cut them out.

Each slice of a document partition becomes a shard with its own FM-index; all benchmark
windows are searched in it at once. Only words that the benchmark uses are indexed: any
other word ends a run, since no window can cross it. A large benchmark is searched in blocks
of items, one after the other; what the blocks find is merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.fm_index import FMIndex
from lakeward.llm.text_arrays import ALPHANUMERIC, flat_bytes, quoted, spare_name, split_words, with_text_columns
from lakeward.session import materialize

WINDOW = 10
#: Items are sent to every task in blocks of this size; only a longer item makes a larger one.
BLOCK_BYTES = 4 << 20


class Phrases:
    """Distinct windows of the benchmark items, and the items that hold each."""

    def __init__(self, ids: list, texts: list, window: int):
        words = split_words(pa.array(texts, pa.large_string()), ALPHANUMERIC)
        self.words, symbols = np.unique(words.hashes(), return_inverse=True)
        windows: dict[tuple, set[int]] = {}
        self.ids = [str(i) for i in ids]
        firsts = words.firsts.tolist()
        symbols = (symbols + 1).tolist()
        for item, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
            size = min(window, b - a)
            for i in range(a, b - size + 1 if size else a):
                windows.setdefault(tuple(symbols[i : i + size]), set()).add(item)
        self.by_length = []
        for size in sorted({len(w) for w in windows}):
            some = [w for w in windows if len(w) == size]
            self.by_length.append((np.array(some, dtype=np.int64), [sorted(windows[w]) for w in some]))
        self.shortest = min((len(w) for w in windows), default=0)


def find_in_shard(texts: pa.Array, phrases: Phrases) -> tuple:
    """Words of the shard, which of them are hit, and the items found in each text."""
    words = split_words(texts, ALPHANUMERIC)
    n = len(words.starts)
    hit = np.zeros(n + 1, dtype=np.int64)
    items: list[set[int]] = [set() for _ in range(len(texts))]
    if not n or not phrases.shortest:
        return words, hit[:n] > 0, items
    hashes = words.hashes()
    symbol = np.searchsorted(phrases.words, hashes)
    symbol[symbol == len(phrases.words)] = 0
    known = phrases.words[symbol] == hashes
    # Runs of known words, cut where a text ends; runs shorter than every window can't hold one.
    place = np.flatnonzero(known)
    rows = words.rows
    new_run = np.ones(len(place), dtype=bool)
    new_run[1:] = (np.diff(place) > 1) | (np.diff(rows[place]) > 0)
    run = np.cumsum(new_run) - 1
    long_enough = np.bincount(run)[run] >= phrases.shortest if len(place) else new_run
    place, run = place[long_enough], run[long_enough]
    if not len(place):
        return words, hit[:n] > 0, items
    run = np.concatenate([[0], np.cumsum(np.diff(run) > 0)])
    at = np.arange(len(place)) + run  # leaves room for a 0 after each run
    text = np.zeros(at[-1] + 2, dtype=np.int64)
    text[at] = symbol[place] + 1
    back = np.zeros(len(text), dtype=np.int64)
    back[at] = place
    index = FMIndex(text, len(phrases.words))
    for windows, owners in phrases.by_length:
        low, high = index.search(windows)
        found = np.flatnonzero(high > low)
        positions, owner = index.locate(low[found], high[found])
        first = back[positions]
        np.add.at(hit, first, 1)
        np.add.at(hit, first + windows.shape[1], -1)
        for row, w in set(zip(rows[first].tolist(), found[owner].tolist(), strict=True)):
            items[row].update(owners[w])
    return words, np.cumsum(hit[:n]) > 0, items


def _blocks(items: DataFrame, size: int) -> Iterator[list]:
    """The items in lists of at most ``size`` bytes of text (or one item), fetched partition by partition."""
    rows, total = [], 0
    for row in items.toLocalIterator():
        if rows and total + row.size > size:
            yield rows
            rows, total = [], 0
        rows.append(row)
        total += row.size
    yield rows


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = WINDOW, keep: list[str] | None = None, clean: str | None = None, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add n_words, n_hit, n_items, items_sha256 and contaminated to every document.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window,
    an item without words (or null) has none. Words of a document inside any occurrence of a
    window are hit. ``items_sha256`` is the digest of the sorted ids of the items found. With
    ``clean``, a column of that name has the text without the hit words and what stands
    between them. Null texts have no words and stay null. Rows stay as they are, repeated ones
    too; columns with the names of results are replaced. A benchmark of any size is searched in
    full: every ``block_bytes`` of it cost one more pass over the documents.
    """
    body = F.col(quoted(item_text)).cast("string")
    source = benchmark.select(F.col(quoted(item)).cast("string").alias("id"), body.alias("text"), F.octet_length(body).alias("size"))
    blocks = _blocks(source.where("id is not null and text is not null"), block_bytes)
    hits, found = (spare_name([*documents.columns, clean or ""], c) for c in ("hits_in", "found_in"))
    keep = documents.columns if keep is None else keep
    block, given, frame = next(blocks), (), documents
    while (following := next(blocks, None)) is not None:
        search = _search(documents.sparkSession, block, window)

        def mark(texts: pa.Array, *seen: pa.Array, search=search) -> list[pa.Array]:
            words, hit, ids = search(texts, *seen)
            marks = [np.packbits(hit[a:b]).tobytes() if i else None for a, b, i in zip(words.firsts[:-1], words.firsts[1:], ids, strict=True)]
            return [pa.array(marks, pa.binary()), pa.array([sorted(i) for i in ids], pa.list_(pa.string()))]

        frame = frame.select(*[quoted(c) for c in dict.fromkeys([*keep, text, *given])])
        columns = [c for c in frame.columns if c not in given]
        # New names each time, since a column can't be read and replaced at once.
        hits, found = "_" + hits, "_" + found
        frame = with_text_columns(frame, text, mark, f"{quoted(hits)} binary, {quoted(found)} array<string>", columns, given)
        frame, given, block = materialize(frame, "benchmark-hits"), (hits, found), following
    search = _search(documents.sparkSession, block, window)

    def conclude(texts: pa.Array, *seen: pa.Array) -> list[pa.Array]:
        words, hit, ids = search(texts, *seen)
        n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.firsts])
        out = [
            pa.array(words.counts, pa.int64()), pa.array(n_hit, pa.int64()), pa.array([len(i) for i in ids], pa.int64()),
            pa.array([hashlib.sha256(",".join(sorted(i)).encode()).hexdigest() for i in ids]), pa.array(n_hit > 0),
        ]
        return [*out, _cut(texts, words, hit, n_hit > 0)] if clean else out

    fields = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return with_text_columns(frame, text, conclude, fields + (f", {quoted(clean)} string" if clean else ""), keep, given)


def _search(spark: SparkSession, block: list, window: int) -> Callable[..., tuple]:
    """A function that finds the block's items in texts and adds what earlier blocks found there."""
    shared = spark.sparkContext.broadcast(Phrases([r.id for r in block], [r.text for r in block], window))

    def search(texts: pa.Array, hits: pa.Array | None = None, found: pa.Array | None = None) -> tuple:
        words, hit, items = find_in_shard(texts, shared.value)
        ids = [{shared.value.ids[i] for i in some} for some in items]
        for row in np.flatnonzero(hits.is_valid().to_numpy(zero_copy_only=False)).tolist() if hits is not None else []:
            a, b = words.firsts[row], words.firsts[row + 1]
            hit[a:b] |= np.unpackbits(np.frombuffer(hits[row].as_buffer(), np.uint8), count=b - a).astype(bool)
            ids[row].update(found[row].as_py())
        return words, hit, ids

    return search


def _cut(texts: pa.Array, words, hit: np.ndarray, touched: np.ndarray) -> pa.Array:
    """The texts without their removal spans: neighbouring hit words are one span."""
    raw, starts = flat_bytes(texts)
    out = texts.to_pylist()
    for row in np.flatnonzero(touched).tolist():
        a, b = words.firsts[row], words.firsts[row + 1]
        mask = np.concatenate([[0], hit[a:b], [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(mask)).reshape(-1, 2) + a
        parts, start = [], starts[row]
        for first, end in edges.tolist():
            parts.append(raw[start : words.starts[first]].tobytes())
            start = words.ends[end - 1]
        parts.append(raw[start : starts[row + 1] - 1].tobytes())
        out[row] = b"".join(parts).decode("utf-8")
    return pa.array(out, pa.string())
