"""Group documents whose SimHash fingerprints are nearly the same.

Equal fingerprints are one node. A vantage-point tree, grown on a bounded sample, deals all nodes
into shards of near neighbours; nodes at a border go to both sides. Every shard finds its close
pairs by itself and returns at most one link per node, which is all that the groups need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeward.llm.components import components
from lakeward.llm.text_arrays import NOT_SPACE, quoted, split_words, with_text_columns
from lakeward.llm.vantage_tree import VantageTree, groups
from lakeward.session import materialize, materialize_counted

SHINGLE, SEED = 3, 42
#: Fingerprints that differ in so many bits or fewer are linked.
REACH = 2
#: Nodes that a shard should have, and nodes that the tree is grown on at most.
SHARD, SAMPLE = 4096, 1 << 20
_HASHED = 1 << 18
_BYTES = np.uint64(0x0101010101010101)


def _shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of the texts, in order, and the number of shingles per text."""
    words = split_words(texts, NOT_SPACE)
    if not len(words.starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    joined, starts, ends = words.joined()
    counts, after = words.counts, np.repeat(words.firsts[1:], words.counts)
    first = np.arange(len(starts))
    first = first[(after - first >= SHINGLE) | (np.repeat(counts, counts) < SHINGLE) & (first == np.repeat(words.firsts[:-1], counts))]
    starts, ends = starts[first], ends[np.minimum(first + SHINGLE, after[first]) - 1]
    hashes = np.zeros(len(first), np.uint64)
    for i in range(0, len(first), _HASHED):
        spans = zip(starts[i : i + _HASHED].tolist(), ends[i : i + _HASHED].tolist(), strict=True)
        part = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
        hashes[i : i + len(part)] = part
    return hashes, np.where(counts < SHINGLE, np.minimum(counts, 1), counts - SHINGLE + 1)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """64 bits per text: each is set if it is set in over half of the text's shingle hashes."""
    hashes, counts = _shingle_hashes(texts)
    out = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    # Eight bits are counted at a time, in the bytes of one number, over at most 255 hashes.
    pieces = -(-counts[full] // 255)
    first_piece = np.cumsum(pieces) - pieces
    within = np.arange(pieces.sum()) - np.repeat(first_piece, pieces)
    starts = np.repeat((np.cumsum(counts) - counts)[full], pieces) + 255 * within
    for shift in range(8):
        set_ = np.add.reduceat((hashes >> np.uint64(shift)) & _BYTES, starts).view(np.uint8).reshape(-1, 8).astype(np.int64)
        most = 2 * np.add.reduceat(set_, first_piece) > counts[full][:, None]
        for byte in range(8):
            out[full] |= most[:, byte].astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def _links(nodes: DataFrame, count: int) -> DataFrame:
    """Links a, b between nodes such that close ones are connected."""
    share = min(1.0, SAMPLE / max(count, 1))
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(share * (1 << 30))).select("node").toArrow()
    points = np.sort(sample.column("node").to_numpy()).view(np.uint64)
    tree = VantageTree.build(points, REACH, max(int(SHARD * share), 16))

    def deal(batches):
        for batch in batches:
            place, shard = tree.route(batch.column("node").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(shard), batch.column("node").take(pa.array(place))], names=["shard", "node"])

    def link(shard: pa.Table) -> pa.Table:
        points = np.sort(shard.column("node").to_numpy())
        labels = groups(points.view(np.uint64), REACH)
        linked = labels != np.arange(len(points))
        return pa.table({"a": points[labels[linked]], "b": points[linked]})

    return nodes.select("node").mapInArrow(deal, "shard long, node long").groupBy("shard").applyInArrow(link, "a long, b long")


def similar_fingerprints(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, ``fingerprint`` (hexadecimal) and ``component_id``.

    Documents link when their fingerprints differ in two bits or fewer; ``component_id`` is the
    smallest id that links reach. A text of one or two words is one shingle. A text without words,
    or null, has the fingerprint zero and links like any other. Repeated rows and ids stay as rows
    of their own; a row without an id links others, and has no component_id if no other row is
    in its group.
    """
    source = documents.select(F.col(quoted(key)).alias("id"), F.col(quoted(text)).cast("string").alias("text"))
    marked = materialize(
        with_text_columns(source, "text", lambda texts: [pa.array(fingerprints(texts).view(np.int64))], "node long", keep=["id"]), "fingerprints"
    )
    nodes, count = materialize_counted(marked.groupBy("node").agg(F.min("id").alias("id")), "nodes")
    found = components(_links(nodes, count))
    named = nodes.join(found, "node", "left").select("node", "id", F.coalesce("label", "node").alias("label"))
    smallest = named.groupBy("label").agg(F.min("id").alias("component_id"))
    named = materialize(named.join(smallest, "label").select("node", "component_id"), "named-nodes")
    return marked.join(named, "node", "left").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id"
    )
