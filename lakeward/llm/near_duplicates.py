"""Group documents whose word shingles are nearly the same.

Every document gets parity sketches: tokens are XOR-hashed, so what two sets share cancels
out. One sketch covers all shingles; its Hamming distance never exceeds the symmetric
difference and rules pairs out. The others cover blocks of a min-wise sample of the shingles;
by the pigeonhole principle, sets that differ little agree in a whole block, so an equi-join
on blocks finds them. Exact set sizes confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.components import components
from lakeward.llm.text_arrays import NOT_SPACE, mix, quoted, split_words, with_text_columns
from lakeward.session import materialize

SHINGLE = 5
#: Sets are linked when 100 x shared >= SIMILAR x united.
SIMILAR = 75
#: At the least similarity a block of 5 samples agrees with chance 0.237; all 64 differ with chance 3e-8.
BLOCKS, PER_BLOCK = 64, 5
PARITY_WORDS = 16  # 1,024 bits
#: Blocks with more sets outside their largest component are joined on a second block as well.
CROWDED = 1000
LEADER_ROUNDS = 2

_random = np.random.default_rng(11)
_WORD_PLACES = _random.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = _random.integers(1, 2**31, BLOCKS * PER_BLOCK, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BLOCK_SALTS = _random.integers(1, 2**63, BLOCKS * PER_BLOCK, dtype=np.uint64)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each, and where each text's begin (and the end)."""
    words = split_words(texts, NOT_SPACE)
    hashes, counts, firsts = words.hashes(), words.counts, words.firsts
    n = len(hashes)
    joined = np.zeros(n, dtype=np.uint64)
    rest = np.repeat(firsts[1:], counts) - np.arange(n)  # words from here to the text's end
    for j, place in enumerate(_WORD_PLACES):
        there = np.flatnonzero(rest > j)
        joined[there] += hashes[there + j] * place
    # A text of fewer words is one shingle, which begins at its first word.
    whole = (rest >= SHINGLE) | (np.repeat(counts, counts) < SHINGLE) & (rest == np.repeat(counts, counts))
    values, rows = mix(joined[whole]), words.rows[whole]
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def _identity(values: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Size, sum and XOR of each set, which together stand for it."""
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    out = np.zeros((2, len(sizes)), dtype=np.uint64)
    if len(full):
        out[0, full] = np.add.reduceat(values, bounds[full])
        out[1, full] = np.bitwise_xor.reduceat(mix(values + np.uint64(7)), bounds[full])
    return [pa.array(sizes, pa.int64()), pa.array(out[0].view(np.int64)), pa.array(out[1].view(np.int64))]


def _packed(texts: pa.Array) -> list[pa.Array]:
    values, bounds = shingles(texts)
    packed = [values[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return [*_identity(values, bounds), pa.array(packed, pa.binary())]


def _sketch(texts: pa.Array) -> list[pa.Array]:
    values, bounds = shingles(texts)
    full = np.flatnonzero(np.diff(bounds))
    starts = bounds[full]
    out = np.zeros((len(texts), BLOCKS + PARITY_WORDS), dtype=np.uint64)
    if len(full):
        short = (values >> np.uint64(32)).astype(np.uint32)
        for i, order in enumerate(_ORDERS):
            least = np.minimum.reduceat(short * order, starts).astype(np.uint64)
            out[full, i // PER_BLOCK] ^= mix(least + _BLOCK_SALTS[i])
        word, bit = (values >> np.uint64(6)) % np.uint64(PARITY_WORDS), np.uint64(1) << (values & np.uint64(63))
        for i in range(PARITY_WORDS):
            out[full, BLOCKS + i] = np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), starts)
    longs = out.view(np.int64)
    lists = lambda x: pa.ListArray.from_arrays(
        pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(np.ascontiguousarray(x).ravel())
    )
    return [*_identity(values, bounds), lists(longs[:, :BLOCKS]), lists(longs[:, BLOCKS:])]


def _may_link(size_a: Column, size_b: Column, parity_a: str, parity_b: str) -> Column:
    """False only for pairs that their sizes or sketches rule out."""
    apart = sum([F.bit_count(F.col(parity_a)[i].bitwiseXOR(F.col(parity_b)[i])) for i in range(PARITY_WORDS)], F.lit(0))
    # shared >= s x united means symmetric difference <= (1 - s) / (1 + s) x (size_a + size_b)
    return (
        (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * SIMILAR)
        & (apart * (100 + SIMILAR) <= (size_a + size_b) * (100 - SIMILAR))
    )


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar, by exact sizes."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(x, y), len(x) - 1)
                shared = int((x[place] == y).sum())
                linked.append(100 * shared >= SIMILAR * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    side = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def _apart(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks whose members are in several components, and how many are outside the largest."""
    labelled = shared.select("block", "node").join(found, "node", "left").select("block", "node", F.coalesce("label", "node").alias("label"))
    parts = labelled.groupBy("block", "label").agg(F.count("*").alias("n"))
    several = parts.groupBy("block").agg((F.sum("n") - F.max("n")).alias("outside"), F.sum("n").alias("members")).where("outside > 0")
    return labelled.join(several, "block")


def _leaders(shared: DataFrame) -> DataFrame:
    """For each node the leader that it shares most blocks with.

    A block's leader is the node with the most company in all its blocks: of a text and its
    many variants that is the text itself.
    """
    company = shared.groupBy("node").agg(F.sum("members").alias("company"))
    ranked = shared.join(company, "node")
    leaders = ranked.groupBy("block").agg(F.max(F.struct("company", "node", "label")).alias("leader"))
    votes = ranked.join(leaders, "block").where(F.col("label") != F.col("leader.label"))
    votes = votes.groupBy("node", F.col("leader.node").alias("a")).agg(F.count("*").alias("n"))
    return votes.groupBy(F.col("node").alias("b")).agg(F.max(F.struct("n", "a")).alias("best")).select("best.a", "b")


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: key, n_shingles and component_id.

    Documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or
    more; ``component_id`` is the smallest id that links reach. A text of one to four words is
    one shingle; a text without words, or null, has none and stands alone. Equal sets are one
    node, so copies never meet in pairs. Repeated rows and ids stay as rows of their own.
    """
    source = documents.select(F.col(quoted(key)).alias("id"), F.col(quoted(text)).cast("string").alias("text"))
    fields = "n long, sum long, parity long, blocks array<long>, sketch array<long>"
    node = F.xxhash64("n", "sum", "parity").alias("node")
    sketched = materialize(with_text_columns(source, "text", _sketch, fields, keep=["id"]).select("id", "n", node, "blocks", "sketch"), "sketches")
    nodes = sketched.where("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("blocks").alias("blocks"), F.first("sketch").alias("sketch")
    )
    nodes = materialize(nodes, "nodes")
    blocks = nodes.select("node", F.posexplode("blocks").alias("place", "block")).select("node", F.xxhash64("place", "block").alias("block"))
    sizes = blocks.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(blocks.join(sizes, "block"), "shared-blocks")

    # Shingle sets of all nodes that share a block with another.
    wanted = shared.select("node").distinct().join(nodes.select("node", "id"), "node").select("id").distinct()
    sets = materialize(
        with_text_columns(source.join(wanted, "id", "left_semi"), "text", _packed, "n long, sum long, parity long, shingles binary", keep=[])
        .select(node, "shingles").dropDuplicates(["node"]), "shingle-sets",
    )
    size = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    may = _may_link(F.col("n_a"), F.col("n_b"), "sketch_a", "sketch_b")

    # First nodes meet leaders, which joins up most of every group without its pairs.
    links = found = None
    apart = shared.withColumn("label", F.col("node"))
    for _ in range(LEADER_ROUNDS):
        pairs = _leaders(apart).join(size("a"), "a").join(size("b"), "b").where(may).select("a", "b")
        more = materialize(_confirm(pairs, sets), "links")
        links = more if links is None else links.unionAll(more)
        found = components(links)
        apart = materialize(_apart(shared, found), "open-blocks")

    # Only pairs across components of the same block are left. Where many nodes are outside a
    # block's largest component, a pair must share a second block too; similar sets share 15.
    crowded = apart.where(F.col("outside") > CROWDED).select("block", "node", "label")
    second = apart.select("node", F.col("block").alias("other"))
    crowded = crowded.join(second, "node").where("block < other").select(F.xxhash64("block", "other").alias("block"), "node", "label")
    members = apart.where(F.col("outside") <= CROWDED).select("block", "node", "label").unionAll(crowded)
    members = members.join(nodes.select("node", "n", "sketch"), "node")
    side = lambda x: members.select("block", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "label", "n", "sketch")])
    across = (
        side("a").join(side("b"), "block").where((F.col("node_a") < F.col("node_b")) & (F.col("label_a") != F.col("label_b")) & may)
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    )
    found = components(links.unionAll(materialize(_confirm(across, sets), "links")))

    ids = nodes.select("node", "id").join(found, "node", "left").select("node", "id", F.coalesce("label", "node").alias("label"))
    smallest = ids.groupBy("label").agg(F.min("id").alias("component_id"))
    named = ids.join(smallest, "label").select("node", "component_id")
    return (
        sketched.withColumn("node", F.when(F.col("n") > 0, F.col("node"))).join(named, "node", "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    )
