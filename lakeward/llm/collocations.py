"""Mine phrases whose words occur together more often than apart.

A sample of the texts proposes phrases. A pass over all texts then counts these and their negative
border: the phrases that were not proposed though all their parts were. When a phrase of the border
turns out to be frequent, phrases that extend it were not counted yet, and another pass counts
them; when none does, no frequent phrase is missing. A last pass counts the frequent ones by name.

What is proposed travels to the tasks as a bitmap of fixed size. A phrase that only shares a bit
with a proposed one is counted as well, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeward.llm.text_arrays import Words, mix, quoted, slices, split_words
from lakeward.session import materialize

#: A phrase ends at these characters; its words, at a space or tab too.
PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
PHRASE_WORD = ~PIECE_END & ~np.isin(np.arange(256), [32, 9])

#: One text in so many is in the sample, where a phrase is proposed if it occurs twice.
SAMPLED, PROPOSED = 16, 2
BITMAP_BITS = 26
#: Phrases that a task holds before it hands on their counts, and bytes of text that it scans at once.
HELD, SCANNED = 1 << 21, 1 << 20
_EXTEND = np.uint64(0xD6E8FEB86659FD93)


def _marked(bitmap: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    """Whether each key is in the bitmap; all are if there is none."""
    if bitmap is None:
        return np.ones(len(keys), dtype=bool)
    place = keys >> np.uint64(65 - (len(bitmap) * 64).bit_length())
    return bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) != 0


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of a column of keys, put together by Spark one 64-bit word at a time."""
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits"))
    table, out = words.toArrow(), np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    out[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return out


def _phrases(piece: pa.RecordBatch, longest: int) -> tuple[Words, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """Words of the texts, and per phrase length: whether a phrase begins at a word, and its key."""
    words = split_words(piece.column("text"), PHRASE_WORD)
    ends_before = np.concatenate([[0], np.cumsum(PIECE_END[words.data])])
    begins = np.flatnonzero(np.diff(ends_before[words.starts], prepend=-1))  # first words of pieces
    left = np.repeat(np.append(begins[1:], len(words.starts)), np.diff(np.append(begins, len(words.starts)))) - np.arange(len(words.starts))
    names = piece.column("lang").dictionary_encode()
    salts = np.array([xxh64_intdigest(x) for x in names.dictionary.to_pylist()], np.uint64)

    def lengths() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        single = mix(words.hashes() + salts[np.repeat(names.indices.to_numpy(), words.counts)]) if len(left) else np.zeros(0, np.uint64)
        keys = single
        for length in range(1, longest + 1):
            if length > 1:
                keys = keys.copy()
                keys[: 1 - length] = mix(keys[: 1 - length] * _EXTEND + single[length - 1 :])
            yield length, left >= length, keys

    return words, lengths()


def _frequent(texts: DataFrame, longest: int, least: int, proposed: np.ndarray | None, counted: np.ndarray | None) -> DataFrame:
    """Keys of phrases that occur ``least`` times, of those whose parts are proposed.

    What the last pass has counted, by the bitmap ``counted`` of what was proposed then, is left out.
    """

    def tally(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for piece in slices(batch, "text", SCANNED):
                for length, fits, keys in _phrases(piece, longest)[1]:
                    if length == 1:
                        chosen = fits if counted is None else np.zeros(len(fits), dtype=bool)
                    else:  # both phrases that are one word shorter
                        chosen = fits & parts & np.append(parts[1:], False)
                        if counted is not None:
                            chosen &= ~(old & np.append(old[1:], False))
                    held.append(keys[chosen])
                    size += len(held[-1])
                    parts, old = fits & _marked(proposed, keys), fits & _marked(counted, keys)
                if size > HELD:
                    yield tally(held)
                    held, size = [np.zeros(0, np.uint64)], 0
        yield tally(held)

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("key")


class _Names:
    """Phrases of one task by key: their language, text and count."""

    def __init__(self) -> None:
        self.known, self.tallies, self.named = np.zeros(0, np.uint64), [], []

    def add(self, keys: np.ndarray, rows: np.ndarray, langs: pa.Array, text: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Count occurrences, each with its row and its place in the text."""
        found, first, n = np.unique(keys, return_index=True, return_counts=True)
        self.tallies.append((found, n))
        new = ~np.isin(found, self.known, assume_unique=True)
        first = first[new]
        phrases = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        self.named.append((found[new], langs.take(pa.array(rows[first])), pa.array(phrases, pa.binary()).cast(pa.string())))
        self.known = np.sort(np.concatenate([self.known, found[new]]), kind="stable")

    def batch(self) -> pa.RecordBatch:
        totals = np.zeros(len(self.known), np.int64)
        for found, n in self.tallies:
            totals[np.searchsorted(self.known, found)] += n
        keys, langs, phrases = zip(*self.named, strict=True)
        counts = totals[np.searchsorted(self.known, np.concatenate(keys))]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(langs), pa.concat_arrays(phrases), pa.array(counts)], names=["lang", "phrase", "n"])


def _counts(texts: DataFrame, longest: int, wanted: np.ndarray) -> DataFrame:
    """How often each wanted phrase occurs per language; the phrase null stands for all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _Names()
        for batch in batches:
            for piece in slices(batch, "text", SCANNED):
                words, lengths = _phrases(piece, longest)
                langs, rows = piece.column("lang"), words.rows
                yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(piece), pa.string()), pa.array(words.counts)], names=["lang", "phrase", "n"])
                text, starts, ends = words.joined()
                for length, fits, keys in lengths:
                    places = np.flatnonzero(fits & _marked(wanted, keys))
                    names.add(keys[places], rows[places], langs, text, starts[places], ends[places + length - 1])
                if len(names.known) > HELD:
                    yield names.batch()
                    names = _Names()
        if names.named:
            yield names.batch()

    return texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase and n of all phrases of up to ``longest`` words that occur ``least`` times in a language.

    ``texts`` has the columns text and lang. The phrase null has the number of all words.
    """
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    proposed, counted = _bitmap(_frequent(sample, longest, PROPOSED, None, None)), None
    wanted = np.zeros_like(proposed)
    while True:
        frequent = _bitmap(_frequent(texts, longest, least, proposed, counted))
        wanted |= frequent
        counted, proposed = proposed, proposed | frequent
        if (counted == proposed).all():  # the border held
            break
    return materialize(_counts(texts, longest, wanted).where((F.col("n") >= least) | F.col("phrase").isNull()), "phrase-counts")


def collocations(
    documents: DataFrame, text: str = "text", language: str = "lang", top: int = 2000, longest: int = 3, least: int = 10
) -> DataFrame:
    """Each language's ``top`` phrases by how much more often their parts occur together than apart.

    A phrase has 2 to ``longest`` words of one piece of text, and a >= ``least`` occurrences. A cut
    into two parts with l and r occurrences scores 1000000 a a / (l r), rounded down; the lowest
    score counts, and of equal ones the first cut. Phrases drop out that lie in a longer frequent one
    with at least half their occurrences. Ties go to the more frequent phrase, then by its bytes.

    Columns: lang, rank, phrase, a, l, r, n (words of the language) and score. Rows without a
    language form the language ``und``; null texts have no words. Repeated rows count again.
    """
    texts = documents.select(
        F.col(quoted(text)).cast("string").alias("text"), F.coalesce(F.col(quoted(language)).cast("string"), F.lit("und")).alias("lang")
    )
    counts = frequent_phrases(texts, longest, least)
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("phrase").isNotNull()).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    # The longer phrases around each, by the places that a shorter one can have in them.
    spots = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: part(start, length)),
    )))
    around = phrases.where("size > 2").select("lang", spots.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    candidates = phrases.where("size > 1").join(around, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    cuts = candidates.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("size")).alias("rest"))
    known = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000) div ({exact('l')} * {exact('r')})").alias("score")
    scored = cuts.join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"]).select("lang", "phrase", "a", score, "cut", "l", "r")
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    ranked = lowest.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase")))
    totals = counts.where(F.col("phrase").isNull()).select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score"
    )
