"""Score texts by a hidden Markov language model trained on the corpus itself.

Frequent words are symbols of the model; all others are known by their ending, and by how
often they occur among words of that ending. Word counts are grouped over the whole corpus.
Training starts on a sample; then each Baum-Welch round adds up expected counts from every
partition, until the likelihood settles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.hmm import HMM, STATES, Counts, cut
from lakeward.llm.labelled import excerpt
from lakeward.llm.text_arrays import NOT_SPACE, quoted, slices, spare_name, split_words, with_text_columns
from lakeward.session import materialize

#: Words with this share of all tokens are sent to every task (so at most a million of them) ...
COMMON = 1e-6
#: ... and those with this share are symbols of the model (at most 100,000), if seen 5 times.
SYMBOL = 1e-5
ENDINGS = 256
#: Distinct texts that the states are first told apart on, and the rounds for that.
SAMPLE, SAMPLE_ROUNDS = 1000, 15
#: Rounds over all texts end when one raises the log-likelihood by less than this share.
SETTLED = 0.005
END = np.uint64(1)  # stands for the end of a text
#: Words that a task counts before it hands them on.
HELD_WORDS = 1 << 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each word, an END after each text's last; and each text's first token."""
    words = split_words(texts, NOT_SPACE)
    firsts = words.firsts + np.arange(len(texts) + 1)
    at = np.arange(len(words.starts)) + words.rows
    hashes, endings = np.full(firsts[-1], END), np.zeros(firsts[-1], dtype=np.int32)
    hashes[at] = words.hashes()
    last, before = words.data[words.ends - 1].astype(np.int32), words.data[np.maximum(words.ends - 2, words.starts)]
    endings[at] = (last * 31 + before) % ENDINGS
    return hashes, endings, firsts


def count_words(documents: DataFrame, text: str) -> DataFrame:
    """Every distinct token of the texts with its ending and how often it occurs."""

    def merged(parts: list) -> tuple:
        hashes, endings, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        names, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        return names, endings[first], np.bincount(place, weights=n).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list = []
        out = lambda x: pa.RecordBatch.from_arrays([pa.array(x[0].view(np.int64)), pa.array(x[1]), pa.array(x[2])], names=["word", "ending", "n"])
        for batch in batches:
            for piece in slices(batch, "text"):
                hashes, endings, _ = tokens(piece.column("text"))
                parts.append(merged([(hashes, endings, np.ones(len(hashes)))]))
                if sum(len(p[0]) for p in parts) > HELD_WORDS:
                    parts = [merged(parts)]
                    if len(parts[0][0]) > HELD_WORDS // 2:
                        yield out(parts.pop())
        if parts:
            yield out(merged(parts))

    source = documents.select(F.col(quoted(text)).cast("string").alias("text"))
    counted = source.mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """Counts of common words, the model's symbols, and what is known of the other words."""

    def __init__(self, words: np.ndarray, n: np.ndarray, total: int, distinct: int, others: np.ndarray):
        order = np.argsort(words)
        self.words, self.n = words[order], n[order].astype(float)
        frequent = self.n >= max(total * SYMBOL, 5)
        self.symbol = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.n_frequent = int(frequent.sum())
        self.total, self.distinct = total, distinct
        self.others = others  # by ending: tokens and distinct words that aren't symbols
        self.size = self.n_frequent + ENDINGS
        self.weights = np.concatenate([self.n[frequent], others[:, 0]])

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's symbol of each token, and its count (-1: not a common word)."""
        if not len(self.words):
            return self.n_frequent + endings, np.full(len(hashes), -1.0)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[place] == hashes
        symbol = np.where(found, self.symbol[place], -1)
        return np.where(symbol < 0, self.n_frequent + endings, symbol), np.where(found, self.n[place], -1)


def first_sample(source: DataFrame) -> pa.Array:
    """SAMPLE distinct texts, long ones in parts. Only hashes are sorted; then the texts of the least are fetched."""
    hashed = source.select(F.xxhash64("text").alias("hash"), "text")
    least = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE)
    chosen = hashed.join(F.broadcast(least), "hash", "left_semi").select("hash", excerpt(F.col("text")).alias("text"))
    texts = chosen.dropDuplicates(["hash"]).orderBy("hash").toArrow()["text"]
    return pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())


def train(documents: DataFrame, text: str, vocabulary: Vocabulary) -> HMM:
    """Baum-Welch: rounds on a sample to tell the states apart, then rounds over all documents."""
    source = documents.select(F.col(quoted(text)).cast("string").alias("text")).where("text is not null")
    context = documents.sparkSession.sparkContext
    model = HMM(vocabulary.weights)
    segments = _segments(first_sample(source), vocabulary)
    if not len(segments):
        return model
    for _ in range(SAMPLE_ROUNDS):
        model.update(model.expect(segments))
    shared_words = context.broadcast(vocabulary)
    before = -np.inf
    while True:
        counts = _expect_all(source, context.broadcast(model), shared_words)
        model.update(counts)
        if counts.log - before <= SETTLED * abs(counts.log):
            return model
        before = counts.log


def _expect_all(source: DataFrame, model: Broadcast, vocabulary: Broadcast) -> Counts:
    """Expected counts of all texts: one table for each task, summed by symbol."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves, symbols, log = np.zeros((STATES, STATES)), np.zeros((vocabulary.value.size, STATES)), np.zeros((1, STATES))
        for batch in batches:
            for piece in slices(batch, "text"):
                counts = model.value.expect(_segments(piece.column("text"), vocabulary.value))
                moves += counts.moves
                symbols += counts.symbols
                log[0, 0] += counts.log
        used = np.flatnonzero(symbols.sum(axis=1))
        rows = np.concatenate([log, moves, symbols[used]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.arange(-STATES - 1, 0), used]))] + [pa.array(np.ascontiguousarray(c)) for c in rows.T],
            names=["symbol", *[f"s{k}" for k in range(STATES)]],
        )

    schema = "symbol long, " + ", ".join(f"s{k} double" for k in range(STATES))
    summed = source.mapInArrow(expect, schema).groupBy("symbol").agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)])
    rows = summed.toPandas().to_numpy()
    table = np.zeros((vocabulary.value.size + STATES + 1, STATES))  # the log-likelihood, the transitions, the symbols
    table[rows[:, 0].astype(int) + STATES + 1] = rows[:, 1:]
    return Counts(table[1 : STATES + 1], table[STATES + 1 :], table[0, 0])


def _segments(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    hashes, endings, firsts = tokens(texts)
    return cut(vocabulary.look_up(hashes, endings)[0], firsts, vocabulary.size)[0]


def score_texts(documents: DataFrame, training: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to every document.

    Tokens are lower-cased words and one end per text, so an empty or null text has one.
    ``n_known`` counts tokens seen in ``training`` and ``train_tokens`` all tokens there.
    ``base_score`` is the log10 probability by single-word counts with one added, ``score`` by
    the hidden Markov model. Without training texts both stay defined. Rows stay as they are,
    repeated ones too; columns with the names of results are replaced.
    """
    counts = materialize(count_words(training, text), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") >= max(total * COMMON, 1)).select("word", "n").toArrow()
    others = np.zeros((ENDINGS, 2))
    for r in counts.where(F.col("n") < max(total * SYMBOL, 5)).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        others[r["ending"]] = r["n"], r["words"]
    vocabulary = Vocabulary(common["word"].to_numpy().view(np.uint64), common["n"].to_numpy(), total, distinct, others)
    model = train(training, text, vocabulary)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, model))

    def local(texts: pa.Array) -> list[pa.Array]:
        vocabulary, model = shared.value
        hashes, endings, firsts = tokens(texts)
        symbols, n = vocabulary.look_up(hashes, endings)
        segments, first = cut(symbols, firsts, vocabulary.size)
        by_text = lambda x: np.add.reduceat(x, firsts[:-1]) if len(x) else x
        counted = np.log10(np.maximum(n, 0) + 1)
        unlisted = symbols >= vocabulary.n_frequent
        of_ending = np.log10(vocabulary.others.sum(axis=1) + 1)[endings]
        chance = model.log_likelihood(segments, first) / np.log(10) + by_text(np.where(unlisted, counted - of_ending, 0))
        rare = np.flatnonzero(n < 0)
        offsets = np.searchsorted(rare, firsts)
        return [
            pa.array(np.diff(firsts), pa.int64()), pa.array(by_text((n > 0).astype(np.int64)), pa.int64()),
            pa.array(by_text(counted), pa.float64()), pa.array(chance, pa.float64()),
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[rare].view(np.int64))),
        ]

    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() not in results]
    row = spare_name([*documents.columns, *results], "row_in")
    names = {n: spare_name([*documents.columns, row], n) for n in ("size_in", "known_in", "counted_in", "chance_in", "rare_in")}
    types = ("long", "long", "double", "double", "array<long>")
    fields = ", ".join(f"{n} {t}" for n, t in zip(names.values(), types, strict=True))
    scored = with_text_columns(documents.withColumn(row, F.monotonically_increasing_id()), text, local, fields, [*kept, row])
    # Rare words meet their counts in a join. The first of a text's rows carries its other columns.
    place, word = spare_name(scored.columns, "place_in"), spare_name(scored.columns, "word_in")
    carried = [c for c in scored.columns if c not in (row, names["rare_in"])]
    rows = scored.select("*", F.posexplode_outer(names["rare_in"]).alias(place, word)).select(
        row, F.coalesce(F.col(word), -F.col(row)).alias(word),  # texts without rare words don't meet on null
        F.when(F.coalesce(F.col(place), F.lit(0)) == 0, F.struct(*[F.col(quoted(c)) for c in carried])).alias("carried"),
    )
    rare = counts.where(F.col("n") < max(total * COMMON, 1)).select(F.col("word").alias(word), F.col("n").alias("n_in"))
    joined = rows.join(rare, word, "left").groupBy(row).agg(
        F.first("carried", ignorenulls=True).alias("carried"), F.count("n_in").alias("found"),
        F.sum(F.log10(F.coalesce("n_in", F.lit(0)) + 1)).alias("log"),
    )
    of = lambda n: F.col(f"carried.{names[n]}")
    return joined.select(
        *[F.col(f"carried.{quoted(c)}").alias(c) for c in kept], of("size_in").alias("n_tokens"),
        (of("known_in") + F.col("found")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (of("counted_in") + F.col("log") - of("size_in") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (of("chance_in") + F.col("log")).alias("score"),
    )
